"""Quality rules for documents: fixed limits, then a robust outlier test.

Documents that pass fixed limits on length and repetition are compared with
the other documents of their language and source. Five statistics are
transformed to be roughly symmetric. The minimum-covariance-determinant
estimate takes centre and covariance from the half of a group that lies
closest together, so outliers cannot hide themselves by moving the average.
Documents far from the centre, in Mahalanobis distance, are rejected.
Everything is built from Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_attribution.session import shared_dir

MIN_WORDS = 50
#: Largest share of words, in percent, that may lie in repeated runs of three words.
MAX_REPEATED = 50
#: Squared Mahalanobis distance from which a document is an outlier. Text
#: statistics have heavier tails than a normal distribution, so the limit lies
#: well above the usual quantiles for five statistics.
MAX_DISTANCE = 45.0
#: Refinements of the closest half; none of them raises the covariance determinant.
STEPS = 4
#: For normal data, the closest half of the rows has 1 / 1.92 of the covariance of all of them.
HALF_TO_ALL = 1.92
#: Transformed statistics as SQL, and the spread that each has at least: a
#: group of nearly equal documents then has a usable covariance too.
STATISTICS = {
    "length": ("ln(1 + n_words)", 0.3),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / n_words)", 0.1),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.3),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.1),
}

_WORDS = r"filter(split(text, '[ \\t\\n\\x0B\\f\\r]+'), w -> w != '')"

#: Words in runs of three that occur at least twice. The runs' hashes are sorted
#: with their positions in the low bits, which brings equal runs together;
#: neighbours are then compared word by word. ``transform(array(x), y -> ...)``
#: computes x once for all uses of y.
_REPEATED_WORDS = """
CASE WHEN size(words) < 4 THEN 0L ELSE element_at(transform(
  array(named_struct('w', words, 'low', shiftleft(1L, CAST(ceil(log2(size(words))) AS INT)) - 1L)), t ->
  element_at(transform(array(sort_array(transform(sequence(0, size(t.w) - 3), i ->
      (xxhash64(t.w[i], t.w[i + 1], t.w[i + 2]) & ~t.low) | i))), s ->
    aggregate(
      sort_array(transform(filter(s, (x, k) ->
          (k > 0 AND (x & ~t.low) = (s[k - 1] & ~t.low)
            AND t.w[CAST(x & t.low AS INT)] = t.w[CAST(s[k - 1] & t.low AS INT)]
            AND t.w[CAST(x & t.low AS INT) + 1] = t.w[CAST(s[k - 1] & t.low AS INT) + 1]
            AND t.w[CAST(x & t.low AS INT) + 2] = t.w[CAST(s[k - 1] & t.low AS INT) + 2])
          OR (k < size(s) - 1 AND (x & ~t.low) = (s[k + 1] & ~t.low)
            AND t.w[CAST(x & t.low AS INT)] = t.w[CAST(s[k + 1] & t.low AS INT)]
            AND t.w[CAST(x & t.low AS INT) + 1] = t.w[CAST(s[k + 1] & t.low AS INT) + 1]
            AND t.w[CAST(x & t.low AS INT) + 2] = t.w[CAST(s[k + 1] & t.low AS INT) + 2])),
        x -> x & t.low)),
      named_struct('n', 0L, 'last', -3L),
      (a, x) -> named_struct('n', a.n + least(3L, x - a.last), 'last', x),
      a -> a.n)), 1)), 1) END"""


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use, of every whole text; a null text has no words.

    n_words: runs of characters other than ASCII white space; word_chars: code
    points in them; n_symbols: characters of ``#*$%&|<>``; n_dup_lines: lines
    with a word that equal an earlier line; n_repeat_words: words in runs of
    three that occur twice or more, the first occurrence included.
    """
    texts = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.withColumn("words", F.expr(_WORDS)).select(
        "doc_id", "lang", "source",
        F.expr("CAST(size(words) AS BIGINT)").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        F.expr("CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS BIGINT)").alias("n_symbols"),
        F.expr(r"""element_at(transform(array(filter(split(text, '\n'), x -> x RLIKE '[^ \\t\\x0B\\f\\r]')),
                   lines -> CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)), 1)""").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _distance(centre: str) -> Column:
    """Squared Mahalanobis distance of the row's statistics from ``centre`` (means m_i,
    and the lower Cholesky factor l_i_j of the covariance), by forward substitution."""
    names = list(STATISTICS)
    solved = "cast(array() as array<double>)"
    for i, name in enumerate(names):
        row = ", ".join(f"{centre}.l_{i}_{j}" for j in range(i))
        known = f"aggregate(zip_with(y, array({row}), (a, b) -> a * b), 0D, (a, b) -> a + b)" if i else "0D"
        solved = (f"element_at(transform(array({solved}), y -> concat(y, array(({name} - {centre}.m_{i} - {known})"
                  f" / {centre}.l_{i}_{i}))), 1)")
    return F.expr(f"aggregate({solved}, 0D, (a, y) -> a + y * y)")


def _factored(groups: DataFrame) -> DataFrame:
    """Cholesky factors l_i_j of the groups' covariances c_i_j, with the least spread added to the diagonal."""
    spread = [least for _, least in STATISTICS.values()]
    for j in range(len(spread)):
        inner = " - ".join(["", *(f"l_{j}_{k} * l_{j}_{k}" for k in range(j))])
        groups = groups.withColumn(f"l_{j}_{j}", F.expr(
            f"sqrt(greatest(coalesce(c_{j}_{j}, 0D) * {HALF_TO_ALL} + {spread[j] ** 2} {inner}, 1e-6D))"))
        below = {}
        for i in range(j + 1, len(spread)):
            inner = " - ".join(["", *(f"l_{i}_{k} * l_{j}_{k}" for k in range(j))])
            below[f"l_{i}_{j}"] = F.expr(f"(coalesce(c_{j}_{i}, 0D) * {HALF_TO_ALL} {inner}) / l_{j}_{j}")
        groups = groups.withColumns(below) if below else groups
    sizes = range(len(spread))
    return groups.select("lang", "source", F.struct(
        *(f"m_{i}" for i in sizes), *(f"l_{i}_{j}" for i in sizes for j in range(i + 1))).alias("centre"))


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add what is known of a row's group; null languages and sources are groups like others."""
    groups = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = rows["lang"].eqNullSafe(groups["_lang"]) & rows["source"].eqNullSafe(groups["_source"])
    return rows.join(groups, same, "left").drop("_lang", "_source")


def robust_centres(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate of every language and source.

    ``rows`` has the transformed statistics. The first half is the one closest
    to the medians; every step then takes centre and covariance of the closest
    half and finds the closest half anew. Only sums per group are shuffled, and
    the groups' few numbers are checkpointed after each step.
    """
    names, group = list(STATISTICS), ["lang", "source"]
    medians = rows.groupBy(*group).agg(*(F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(names)))
    spread = [F.lit(None).cast("double").alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i, len(names))]
    groups = _factored(medians.select("*", *spread)).checkpoint()
    for _ in range(STEPS):
        placed = _with_group(rows, groups).withColumn("distance", _distance("centre"))
        half = placed.groupBy(*group).agg(F.percentile_approx("distance", 0.5, 1000).alias("half")).checkpoint()
        close = _with_group(placed, half).where("distance <= half")
        groups = _factored(close.groupBy(*group).agg(
            *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)),
            *(F.covar_pop(a, names[j]).alias(f"c_{i}_{j}") for i, a in enumerate(names) for j in range(i, len(names)))
        )).checkpoint()
    return groups


def judged_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts and verdict of every document.

    Returns doc_id, the counts of ``text_counts``, base_failed, distance (null
    where base_failed) and kept. Null and empty texts fail the fixed limits.
    Rows are judged one by one, so repeated rows stay and get equal verdicts.
    Columns other than doc_id, text, lang and source are not used.
    """
    shared_dir(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    rows = counts.withColumns({
        name: F.when(~F.col("base_failed"), F.expr(sql)) for name, (sql, _) in STATISTICS.items()})
    centres = robust_centres(rows.where("NOT base_failed"))
    distance = F.when(~F.col("base_failed"), _distance("centre"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(False))
    return (_with_group(rows, centres).withColumn("distance", distance).withColumn("kept", kept)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "distance", "kept"))
