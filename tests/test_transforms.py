"""Path transforms: worked vectors, SQL functions and properties against Python models."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from journey_attribution.functions import paths as P


def py_trim(p, n):
    return p[-n:] if n > 0 and len(p) > n else p


def py_exposure(p):
    return [x for i, x in enumerate(p) if i == 0 or x != p[i - 1]]


def py_first(p):
    out = []
    for x in p:
        if x not in out:
            out.append(x)
    return out


def py_frequency(p):
    return [f"{x}({p.count(x)})" for x in py_first(p)]


def py_remove_if_not_all(p, t):
    return p if all(x == t for x in p) else [x for x in p if x != t]


def py_remove_if_last_and_not_all(p, t):
    if all(x == t for x in p):
        return p
    out = list(p)
    while out and out[-1] == t:
        out.pop()
    return out


VECTORS = [
    ("unique", None, "S,S,E,M,E,E", "S,S,E,M,E,E"),
    ("exposure", None, "S,S,E,M,E,E", "S,E,M,E"),
    ("first", None, "S,S,E,M,E,E", "S,E,M"),
    ("frequency", None, "S,S,E,M,E,E", "S(2),E(3),M(1)"),
    ("trim", 2, "A,B,C", "B,C"),
    ("trim", 5, "A,B,C", "A,B,C"),
    ("trim", 0, "A,B,C", "A,B,C"),
    ("trim", -1, "A,B,C", "A,B,C"),
    ("remove_if_not_all", "A", "A,B,A,B", "B,B"),
    ("remove_if_not_all", "A", "A,A", "A,A"),
    ("remove_if_not_all", "a", "A,B", "A,B"),
    ("remove_if_not_all", None, "A,B", "A,B"),
    ("remove_if_last_and_not_all", "A", "A,B,A,A", "A,B"),
    ("remove_if_last_and_not_all", "A", "A,B", "A,B"),
    ("remove_if_last_and_not_all", "A", "A,A", "A,A"),
]


def _split(text):
    return text.split(",") if text else []


def test_worked_vectors(spark):
    rows = [(k, _split(inp)) for k, (_, _, inp, _) in enumerate(VECTORS)]
    df = spark.createDataFrame(rows, "k int, p array<string>")
    cols = [P.apply_step(F.col("p"), name, arg).alias(f"r{k}") for k, (name, arg, _, _) in enumerate(VECTORS)]
    got = {r["k"]: r for r in df.select("k", *cols).collect()}
    for k, (name, arg, _, want) in enumerate(VECTORS):
        assert got[k][f"r{k}"] == _split(want), (name, arg)


def test_empty_path_stays_empty(spark):
    df = spark.createDataFrame([([],)], "p array<string>")
    for name, arg in [("trim", 2), ("unique", None), ("exposure", None), ("first", None), ("frequency", None),
                      ("remove_if_not_all", "A"), ("remove_if_last_and_not_all", "A")]:
        assert df.select(P.apply_step(F.col("p"), name, arg).alias("r")).first()["r"] == []


def test_chain_order_matters(spark):
    df = spark.createDataFrame([(["A", "B", "A"],)], "p array<string>")
    a = P.apply_chain(df, "p", "out", [("remove_if_not_all", "B"), ("exposure", None)]).first()["out"]
    b = P.apply_chain(df, "p", "out", [("exposure", None), ("remove_if_not_all", "B")]).first()["out"]
    assert a == ["A"] and b == ["A", "A"]
    assert P.apply_chain(df, "p", "out", []).first()["out"] == ["A", "B", "A"]


def test_render_and_parse(spark):
    df = spark.createDataFrame([(["A", "B"],), ([],)], "p array<string>")
    rendered = df.select(P.path_render("p").alias("s"))
    assert sorted(r["s"] for r in rendered.collect()) == ["", "A > B"]
    back = rendered.select(P.path_parse("s").alias("p")).collect()
    assert sorted(map(tuple, (r["p"] for r in back))) == [(), ("A", "B")]


paths_strategy = st.lists(st.lists(st.sampled_from(["A", "B", "C"]), max_size=7), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(paths_strategy, st.integers(min_value=-1, max_value=5))
def test_transforms_match_python_models(spark, batch, n):
    df = spark.createDataFrame([(k, p) for k, p in enumerate(batch)], "k int, p array<string>")
    out = df.select("k", P.path_trim("p", n).alias("trim"), P.path_unique("p").alias("unique"),
                    P.path_exposure("p").alias("exposure"), P.path_first("p").alias("first"),
                    P.path_frequency("p").alias("frequency"),
                    P.path_remove_if_not_all("p", "A").alias("rna"),
                    P.path_remove_if_last_and_not_all("p", "A").alias("rla")).collect()
    for r in out:
        p = batch[r["k"]]
        assert r["trim"] == py_trim(p, n)
        assert r["unique"] == p
        assert r["exposure"] == py_exposure(p)
        assert r["first"] == py_first(p)
        assert r["frequency"] == py_frequency(p)
        assert sum(int(x.split("(")[1][:-1]) for x in r["frequency"]) == len(p)
        assert r["rna"] == py_remove_if_not_all(p, "A")
        assert r["rla"] == py_remove_if_last_and_not_all(p, "A")
        if p:
            assert r["rna"] and r["rla"] and r["exposure"] and r["first"]


def test_sql_functions_match_columns(spark):
    P.register_sql_functions(spark)
    rows = [(["D", "A", "B", "B", "C", "D", "C", "C"],), (["Direct", "A", "Direct", "Direct"],), ([],),
            (["Direct", "Direct"],)]
    spark.createDataFrame(rows, "p array<string>").createOrReplaceTempView("transform_cases")
    got = spark.sql("""SELECT p, path_trim(p, 3) t, path_unique(p) u, path_exposure(p) e, path_first(p) f,
                              path_frequency(p) q, path_remove_if_not_all(p, 'Direct') r,
                              path_remove_if_last_and_not_all(p, 'Direct') l FROM transform_cases""").collect()
    for r in got:
        p = list(r["p"])
        assert r["t"] == py_trim(p, 3) and r["u"] == p and r["e"] == py_exposure(p)
        assert r["f"] == py_first(p) and r["q"] == py_frequency(p)
        assert r["r"] == py_remove_if_not_all(p, "Direct")
        assert r["l"] == py_remove_if_last_and_not_all(p, "Direct")
