"""Removal of every long byte string that stood in the corpus before.

A string of LENGTH bytes is a repeat if it also starts earlier: in a document
with a smaller id, or sooner in the same one. Prefix doubling finds repeats as
a suffix array does: positions are named by what follows them, names of doubled
length come from pairs of names, and a position leaves as soon as its name is
unique. To keep pairs local, Spark first brings together the positions that can
be equal at all. Every window of LENGTH bytes is filed under the smallest hash
of the 20-byte strings in it, which equal windows share; neighbouring windows
mostly have it in common, so they travel as one stretch of text. Stretches
whose key occurs only once stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journey_attribution.llm.documents import has_repeated_ids, one_text_per_id, with_ids
from journey_attribution.llm.words import mix
from journey_attribution.session import shared_dir

LENGTH = 100
KEY_BYTES = 20
#: A key with more stretches than this is split among several tasks.
CROWDED = 20_000
#: The filter of repeated keys takes at most 2^28 bits, 32 MB. On a corpus that
#: fills it, it lets single keys through too, which costs time but changes no result.
MOST_BITS = 28
#: Bytes of text that a task compares at a time; a single key's stretches are never separated.
CHUNK = 1_000_000
SPAN = "doc_id long, start long, stop long"


def _joined(names: np.ndarray, step: int) -> np.ndarray:
    """Names of strings that are ``step`` bytes longer, from pairs of names ``step`` apart."""
    return mix(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:])


def _stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window and key of every run of windows with the same key, and
    whether the key's string stands in it more than once, so that it may repeat itself."""
    names, length = data.astype(np.uint64), 1
    while length < KEY_BYTES:
        step = min(length, KEY_BYTES - length)
        names, length = names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:], length + step
        names ^= names >> np.uint64(32)
    names = mix(names)
    keys, width = names, 1
    while width < LENGTH - KEY_BYTES + 1:
        step = min(width, LENGTH - KEY_BYTES + 1 - width)
        keys, width = np.minimum(keys[:-step], keys[step:]), width + step
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    # In a run that repeats itself, some window begins with the key's string, and a later string ends a window.
    window, reach = np.arange(len(keys)), LENGTH - KEY_BYTES
    first = np.minimum.reduceat(np.where(names[:len(keys)] == keys, window, len(data)), starts)
    last = np.maximum.reduceat(np.where(names[reach:] == keys, window + reach, 0), starts)
    return starts, keys[starts], last > first


def _bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def _key_counts(docs: DataFrame) -> DataFrame:
    """How many stretches have a key, for keys with more than one."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in map(_bytes, batch["text"].to_pylist()):
                if len(data) >= LENGTH:
                    _, key, repeats = _stretches(np.frombuffer(data, np.uint8))
                    found += [key, key[repeats]]
            if found:
                values, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["key", "n"])

    return (docs.select("text").mapInArrow(keys, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))


class KeyFilter:
    """A set of keys as bits; it may hold a few keys too many."""

    def __init__(self, keys: DataFrame):
        self.bits = min(MOST_BITS, max(15, (16 * keys.count()).bit_length()))
        place = F.col("key").bitwiseAND(F.lit((1 << self.bits) - 1)) + 1  # buckets and positions count from 1
        parts = (keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
        self.data = np.zeros(1 << (self.bits - 3), np.uint8)
        for part in parts:
            at = (part["part"] - 1) * len(part["bits"])
            self.data[at:at + len(part["bits"])] = np.frombuffer(part["bits"], np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64((1 << self.bits) - 1)
        return self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _shared_stretches(docs: DataFrame, repeated: KeyFilter, crowded: KeyFilter | None, parts: int) -> DataFrame:
    """Text of the stretches with repeated keys; those of crowded keys are dealt to ``parts`` parts."""
    filters = docs.sparkSession.sparkContext.broadcast((repeated, crowded))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_repeated, is_crowded = filters.value
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = _bytes(text.as_py())
                if len(data) < LENGTH:
                    continue
                starts, keys, _ = _stretches(np.frombuffer(data, np.uint8))
                stops = np.append(starts[1:], len(data) - LENGTH + 1) + LENGTH - 1
                chosen = np.flatnonzero(is_repeated(keys))
                part = np.full(len(chosen), -1)
                if is_crowded:
                    part[is_crowded(keys[chosen])] = doc_id % parts
                begins = starts[chosen].tolist()
                for column, new in zip(columns, (
                        keys[chosen].view(np.int64).tolist(), part.tolist(), [doc_id] * len(chosen), begins,
                        [data[a:b] for a, b in zip(begins, stops[chosen].tolist())])):
                    column += new
                if len(columns[0]) > 50_000:
                    yield made(columns)
                    columns = [[], [], [], [], []]
            yield made(columns)

    def made(columns: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
            ["key", "part", "doc_id", "start", "data"])

    return docs.mapInArrow(cut, "key long, part long, doc_id long, start long, data binary")


def repeated_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix doubling over all windows of LENGTH bytes in the texts.

    Returns, for the windows whose string occurs more than once, text and place
    in it, the string's name, and whether an earlier window has the same string.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    windows = sizes - LENGTH + 1
    text = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(sizes) - sizes)[text] + place
    names, length = data.astype(np.uint64), 1
    later = np.zeros(0, bool)
    while length < LENGTH:
        step = min(length, LENGTH - length)
        names, length = _joined(names, step), length + step
        if length < 32:
            continue  # short strings are hardly ever unique
        own = names[at]
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        again, more = np.append(False, same), np.append(same, False)
        keep = np.zeros(len(own), bool)
        keep[order[again | more]] = True
        later = np.zeros(len(own), bool)
        later[order[again]] = True
        text, place, at, later = text[keep], place[keep], at[keep], later[keep]
    return text, place, names[at], later


def _spans(stretches: DataFrame) -> DataFrame:
    """Repeats within every key and part: (doc_id, start, stop, name). Of crowded keys, the
    first window of every repeated or single string comes too, with its name, to be compared between parts."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0], r[2], r[3]))  # parts of a key may meet here
        ids, starts = np.array([r[2] for r in rows], np.int64), np.array([r[3] for r in rows], np.int64)
        split = np.array([r[1] >= 0 for r in rows], bool)
        text, place, _, later = repeated_windows([r[4] for r in rows])
        text, place = text[later], place[later]
        first = np.append(True, (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1))[:len(text)]
        last = np.append(first[1:], True)[:len(text)]
        doc_id, start, stop = ids[text[first]], starts[text[first]] + place[first], starts[text[last]] + place[last] + LENGTH
        name = np.zeros(len(doc_id), np.int64)
        if split.any():
            removed = set(zip(text.tolist(), place.tolist()))
            kept = [(k, p) for k in np.flatnonzero(split).tolist() for p in range(len(rows[k][4]) - LENGTH + 1)
                    if (k, p) not in removed]
            names = _names([rows[k][4][p:p + LENGTH] for k, p in kept])
            at = np.array(kept, np.int64).reshape(-1, 2)
            doc_id, name = np.append(doc_id, ids[at[:, 0]]), np.append(name, names)
            start, stop = np.append(start, starts[at[:, 0]] + at[:, 1]), np.append(stop, starts[at[:, 0]] + at[:, 1] + LENGTH)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_id, start, stop, name)], ["doc_id", "start", "stop", "name"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > CHUNK and row[:2] != waiting[-1][:2]:
                    yield compare(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield compare(waiting)

    return (stretches.repartition("key", "part").sortWithinPartitions("key", "part", "doc_id", "start")
            .mapInArrow(search, SPAN + ", name long"))


def _names(strings: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(s) | 1 for s in strings), np.uint64, len(strings)).view(np.int64)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop) in bytes of repeats; the spans of a document may overlap. Ids must be unique and texts differ."""
    counts = _key_counts(docs).checkpoint()
    crowded = counts.where(F.col("n") > CROWDED)
    most = crowded.agg(F.max("n")).first()[0]
    parts = -(-(most or 0) // CROWDED)
    found = _spans(_shared_stretches(docs, KeyFilter(counts), KeyFilter(crowded) if most else None, parts))
    if not most:
        return found.drop("name")
    found = found.checkpoint()
    # At most `parts` windows are left of any string, so no name gathers many rows.
    firsts = found.where("name <> 0")
    earliest = firsts.groupBy("name").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("n"))
    between = (firsts.join(earliest.where("n > 1"), "name").where(F.struct("doc_id", "start") > F.col("earliest")))
    return found.where("name = 0").drop("name").unionByName(between.select("doc_id", "start", "stop"))


def without_repeats(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Documents without the bytes that an earlier string of LENGTH bytes repeats.

    Returns doc_id, n_bytes, removed (an ordered array of (start, length) in
    bytes of the UTF-8 text), kept (the remaining bytes) and document (a struct
    of all columns given but text). ``as_text`` makes kept a string and leaves
    out characters that were cut through. Repeats are judged on the given
    texts, not on what is left of them. A null text is an empty one. Rows
    without doc_id keep their text and are compared with nothing. Rows that
    share a doc_id are one document with the first of their texts in order, and
    all get its result.
    """
    shared_dir(docs.sparkSession)
    others = F.struct(*(F.col(c) for c in docs.columns if c.lower() != "text")).alias("document")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others)
    unique = docs.select("doc_id", "text")
    if has_repeated_ids(docs):
        unique = one_text_per_id(unique)
        named = unique.where("doc_id IS NOT NULL")
        docs = docs.where("doc_id IS NULL").unionByName(docs.drop("text").join(named, "doc_id"))
    # Of equal texts, only the first is searched; the others go as a whole.
    texts = unique.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}").select(
        "doc_id", F.octet_length("text").alias("size"), F.struct(F.xxhash64("text"), F.md5("text")).alias("digest"))
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first")).checkpoint()
    copies = (texts.join(firsts, "digest").where("doc_id <> first")
              .select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("stop")))
    spans = (repeated_spans(with_ids(unique, firsts.select(F.col("first").alias("doc_id")))).unionByName(copies)
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["spans"]):
                data, runs = _bytes(text.as_py()), []
                for span in found.as_py() or ():
                    if runs and span["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span["stop"])
                    else:
                        runs.append([span["start"], span["stop"]])
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                sizes.append(len(data))
                removed.append([{"start": a, "length": b - a} for a, b in runs])
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
                 pa.array(kept, pa.string() if as_text else pa.binary()), batch["document"]],
                ["doc_id", "n_bytes", "removed", "kept", "document"])

    kind = "string" if as_text else "binary"
    schema = StructType.fromDDL(
        f"doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept {kind}").add(docs.schema["document"])
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans", "document").mapInArrow(cut, schema)
