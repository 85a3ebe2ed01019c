"""Path transforms over ``array<string>`` columns.

Each transform is a native higher-order expression, evaluated in the JVM.
``apply_chain`` gives every step its own projection so a long chain does
not repeat the work of earlier steps, and ``register_sql_functions`` makes
the same transforms callable from SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATH_SEPARATOR = " > "


def _col(p: Column | str) -> Column:
    return F.col(p) if isinstance(p, str) else p


def path_trim(p: Column | str, n: int | Column) -> Column:
    """The last ``n`` steps; the whole path when ``n`` <= 0 or it is shorter."""
    p, n = _col(p), F.lit(n) if isinstance(n, int) else n
    return F.when((n > 0) & (F.size(p) > n), F.slice(p, -n, n)).otherwise(p)


def path_unique(p: Column | str) -> Column:
    """The identity: repeated channels are kept."""
    return _col(p)


def path_exposure(p: Column | str) -> Column:
    """Collapse each run of equal consecutive channels to one."""
    p = _col(p)
    return F.filter(p, lambda x, i: (i == 0) | ~x.eqNullSafe(F.get(p, i - 1)))


def path_first(p: Column | str) -> Column:
    """Each channel's first occurrence, in order of first appearance."""
    return F.array_distinct(_col(p))


def path_frequency(p: Column | str) -> Column:
    """Distinct channels in order of first appearance, each tagged with its count."""
    p = _col(p)
    return F.transform(
        F.array_distinct(p),
        lambda x: F.concat(x, F.lit("("), F.size(F.filter(p, lambda y: y.eqNullSafe(x))).cast("string"), F.lit(")")),
    )


def path_remove_if_not_all(p: Column | str, target: str | None | Column) -> Column:
    """Drop every ``target`` step, unless every step is ``target``."""
    p = _col(p)
    t = target if isinstance(target, Column) else F.lit(target).cast("string")
    return F.when(F.forall(p, lambda x: x.eqNullSafe(t)), p).otherwise(F.filter(p, lambda x: ~x.eqNullSafe(t)))


def path_remove_if_last_and_not_all(p: Column | str, target: str | None | Column) -> Column:
    """Drop the trailing run of ``target`` steps, unless it is the whole path."""
    p = _col(p)
    t = target if isinstance(target, Column) else F.lit(target).cast("string")
    # 1-based position of the last step that differs from the target, from
    # the end; 0 when every step equals it.
    first_other_from_end = F.array_position(F.transform(F.reverse(p), lambda x: x.eqNullSafe(t)), F.lit(False))
    trailing = F.greatest(first_other_from_end.cast("int") - 1, F.lit(0))
    return F.slice(p, 1, F.size(p) - trailing)


def path_render(p: Column | str) -> Column:
    """Join steps with ' > '; the empty path renders as ''."""
    return F.array_join(_col(p), PATH_SEPARATOR)


def path_parse(s: Column | str) -> Column:
    """Inverse of :func:`path_render`: '' gives the empty path."""
    s = _col(s)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, PATH_SEPARATOR, -1))


def apply_step(p: Column, name: str, arg: object = None) -> Column:
    """One named transform."""
    if name == "trim":
        return path_trim(p, int(arg))
    if name == "unique":
        return path_unique(p)
    if name == "exposure":
        return path_exposure(p)
    if name == "first":
        return path_first(p)
    if name == "frequency":
        return path_frequency(p)
    if name == "remove_if_not_all":
        return path_remove_if_not_all(p, arg)
    if name == "remove_if_last_and_not_all":
        return path_remove_if_last_and_not_all(p, arg)
    raise ValueError(f"unknown path transform {name!r}")


def apply_chain(df: DataFrame, source: str, target: str, chain: Sequence[tuple[str, object]]) -> DataFrame:
    """Apply transforms in list order, the first innermost.

    Each step is materialised as its own column so that a transform that
    mentions the path several times reads a computed array rather than
    re-evaluating the previous steps.
    """
    current = source
    for k, (name, arg) in enumerate(chain):
        step_col = f"__path_step_{k}"
        df = df.withColumn(step_col, apply_step(F.col(current), name, arg))
        if current != source:
            df = df.drop(current)
        current = step_col
    if current == source:
        return df.withColumn(target, F.col(source))
    return df.withColumnRenamed(current, target)


# SQL bodies of the path functions, one per transform; ``p`` is the path
# and ``n`` or ``t`` the argument.
SQL_FUNCTION_BODIES = {
    "path_trim": ("p ARRAY<STRING>, n INT",
                  "IF(n > 0 AND size(p) > n, slice(p, -n, n), p)"),
    "path_unique": ("p ARRAY<STRING>", "p"),
    "path_exposure": ("p ARRAY<STRING>",
                      "filter(p, (x, i) -> i = 0 OR NOT (x <=> get(p, i - 1)))"),
    "path_first": ("p ARRAY<STRING>", "array_distinct(p)"),
    "path_frequency": ("p ARRAY<STRING>",
                       "transform(array_distinct(p), x -> concat(x, '(', "
                       "CAST(size(filter(p, y -> y <=> x)) AS STRING), ')'))"),
    "path_remove_if_not_all": ("p ARRAY<STRING>, t STRING",
                               "IF(forall(p, x -> x <=> t), p, filter(p, x -> NOT (x <=> t)))"),
    "path_remove_if_last_and_not_all": (
        "p ARRAY<STRING>, t STRING",
        "slice(p, 1, size(p) - greatest(CAST(array_position(transform(reverse(p), x -> x <=> t), false) AS INT) - 1, 0))"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the seven path functions as temporary SQL functions.

    The ``path_`` prefix matters: a function called ``first`` would be
    shadowed by the built-in aggregate of that name.
    """
    for name, (params, body) in SQL_FUNCTION_BODIES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS ARRAY<STRING> RETURN {body}")
    return list(SQL_FUNCTION_BODIES)
