"""Removal of lines that stood in the corpus before.

Each text is cut into lines, each line is normalised and hashed, and the
digests are grouped over the whole corpus. The earliest line of a group, by
document id and place, stays; all later ones are removed. Neighbouring removed
lines form a run. On request, runs with few words stay, for corpora whose short
lines recur by nature (greetings, headings, licence notes).

A copied passage often begins or ends inside a line, whose hash then differs.
Sentences are therefore compared in the same way, and neighbouring repeated
ones are removed too if they have enough words together. Short sentences recur
by chance, so each is compared together with those that follow it, up to a
number of words.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from itertools import chain, product

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words of neighbouring repeated sentences from which they are removed from within lines.
PASSAGE_WORDS = 20
#: Words that a sentence is compared by at least, with those of the sentences after it.
SENTENCE_WORDS = 8
_UNITS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
          "sentence": re.compile(r"\n|(?<=[.!?…])[^\S\n]+|(?<=[。！？])")}


def normalised(unit: str) -> str:
    """The unit as it is compared: compatible characters unified, case and white space levelled."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _joined_units(text: str, cut: re.Pattern, least: int) -> Iterator[tuple[int, int, int, int, str]]:
    """Every unit with a word, and as many after it as make up ``least`` words: start, end, words before, words, and
    what is compared. Those at the end of a text that don't reach ``least`` are left out."""
    waiting: deque[tuple[int, int, int, str]] = deque()
    start = before = 0
    for end, after in chain(((m.start(), m.end()) for m in cut.finditer(text)), [(len(text), len(text))]):
        if plain := normalised(text[start:end]):
            waiting.append((start, end, before, plain))
            before += plain.count(" ") + 1
            while waiting and before - waiting[0][2] >= least:
                yield waiting[0][0], end, waiting[0][2], before - waiting[0][2], "\n".join(unit[3] for unit in waiting)
                waiting.popleft()
        start = after


def units(docs: DataFrame, *kinds: str) -> DataFrame:
    """One row per line, paragraph or sentence with a word, for each of ``kinds``: doc_id, a hash of the whole
    text, the kind's place in ``kinds``, the unit's number, the place and length in characters in the original
    text, the words before it and in it, and a 128-bit digest. Short sentences include those that follow."""
    cuts = [_UNITS[kind] for kind in kinds]
    schema = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("kind", pa.int32()), ("unit", pa.int64()),
                        ("start", pa.int64()), ("length", pa.int64()), ("word", pa.int64()), ("words", pa.int64()),
                        ("digest", pa.binary())])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            texts = zip(*(batch[c].to_pylist() for c in ("doc_id", "version", "text")))
            for (doc_id, version, text), (kind, cut) in product(texts, enumerate(cuts)):
                least = SENTENCE_WORDS if kinds[kind] == "sentence" else 1
                for k, (start, end, word, words, plain) in enumerate(_joined_units(text, cut, least)):
                    digest = hashlib.blake2b(plain.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                    rows.append((doc_id, version, kind, k, start, end - start, word, words, digest))
                    if len(rows) >= 50_000:
                        yield as_batch(rows)
                        rows = []
            if rows:
                yield as_batch(rows)

    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
            .mapInArrow(split, "doc_id long, version long, kind int, unit long, start long, length long, "
                             "word long, words long, digest binary"))


def repeated_runs(all_units: DataFrame, *min_words: int) -> DataFrame:
    """Per text, the runs of units to remove: doc_id, version and ``removed``, an
    ordered array of (start, length) in characters of the original text. Runs of
    different kinds may overlap. ``min_words`` has the fewest words of a run for each kind."""
    # Places are ranked, not counted: rows that repeat a whole document share the first place.
    places = Window.partitionBy("kind", "digest").orderBy("doc_id", "unit")
    later = all_units.withColumn("place", F.rank().over(places)).where("place > 1")
    # Rows that repeat a whole document bring every line again. Each line counts once, and
    # neighbouring lines share the difference between their number and their rank.
    order = Window.partitionBy("doc_id", "version", "kind").orderBy("unit")
    runs = (later.select("*", F.lag("unit").over(order).alias("previous"), (F.col("unit") - F.dense_rank().over(order)).alias("run"))
            .where("previous IS NULL OR previous < unit")
            .groupBy("doc_id", "version", "kind", "run")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("stop"),
                 (F.max(F.col("word") + F.col("words")) - F.min("word")).alias("words"))
            .where(F.col("words") >= F.get(F.array(*map(F.lit, min_words)), "kind")))
    span = F.struct("start", (F.col("stop") - F.col("start")).alias("length"))
    return runs.groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(span)).alias("removed"))


def _joined(spans: list[dict]) -> list[dict]:
    """Ordered spans, with those that overlap made one."""
    out: list[dict] = []
    for span in spans:
        if out and span["start"] <= (end := out[-1]["start"] + out[-1]["length"]):
            out[-1]["length"] += max(0, span["start"] + span["length"] - end)
        else:
            out.append(span)
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the removed spans out of each text in one pass."""
    for batch in batches:
        texts, counts, spans = [], [], []
        for text, removed in zip(batch["text"].to_pylist(), map(_joined, batch["removed"].to_pylist())):
            if removed:
                starts = [0, *(r["start"] + r["length"] for r in removed)]
                text = "".join(text[a:b] for a, b in zip(starts, [*(r["start"] for r in removed), len(text)]))
            texts.append(text)
            counts.append(sum(r["length"] for r in removed))
            spans.append(removed)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                          pa.array(spans, batch["removed"].type)], names=["doc_id", "text", "n_removed", "removed"])


def without_repeated_lines(docs: DataFrame, unit: str = "line", min_run_words: int = 0,
                           min_passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Documents without the lines that repeat an earlier line, and without repeated passages inside lines.

    With ``min_run_words``, neighbouring repeated lines stay if they have fewer words together.
    Neighbouring repeated sentences go wherever they have ``min_passage_words`` together.
    Returns doc_id, text (what is left), n_removed (characters) and removed
    (their places in the original text). A null or empty text stays as it is.
    Rows without a doc_id have no rank: they are returned untouched and no other
    row is compared with them. Rows that share a doc_id count as one document
    for ranking, and each loses lines of its own text only. Other columns of
    ``docs`` are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    spans = repeated_runs(units(docs, unit, "sentence"), min_run_words, min_passage_words)
    none = F.array().cast("array<struct<start: bigint, length: bigint>>")
    return (docs.join(spans, ["doc_id", "version"], "left").select("doc_id", "text", F.coalesce("removed", none).alias("removed"))
            .mapInArrow(_cut, "doc_id long, text string, n_removed long, removed array<struct<start: bigint, length: bigint>>"))
