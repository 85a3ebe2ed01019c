"""Compression of vectors to short codes, in whole numbers throughout.

Components are scaled and rounded down to integers, vectors are cut into equal
parts, and every part is replaced by the number of its nearest codebook entry.
Codebooks are fitted by k-means over all vectors. Squared distances need the dot
products of parts and entries, which float64 matrix multiplication yields
fastest. It is exact only below 2^53, so integers are broken into limbs small
enough for that and the products of limbs are put together again in int64. The
same table thus gives the same codes on every machine, in whatever order its rows
come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors whose distances a task has in memory at a time.
BLOCK = 4096


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as float64 digits to the base 2^bits, lowest first; only the highest can be negative."""
    parts, mask = [], (1 << bits) - 1
    while values.size and (values.max() > mask or values.min() < -mask):
        parts.append((values & mask).astype(np.float64))
        values = values >> bits
    return [*parts, values.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices by float64 products, exact while the results fit in 64 bits."""
    bits = (53 - int(a.shape[1]).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            if bits * (i + j) < 64:
                total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry, the first of equals, and its squared distance, for every row of ``parts``."""
    # |part|^2 is the same for all entries, so the choice can do without it.
    relative = (book * book).sum(axis=1) - 2 * dot_products(parts, book)
    chosen = relative.argmin(axis=1)
    return chosen, relative[np.arange(len(parts)), chosen] + (parts * parts).sum(axis=1)


def usable(vectors: DataFrame) -> DataFrame:
    """The vectors whose components are all finite numbers. A null vector is not, and neither is an empty one."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))


class Codebooks:
    """``entries`` has int64 axes part, entry and position within the part."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale
        #: Below this, no squared distance of two parts exceeds 64 bits.
        self.largest = int((2 ** 63 / (4 * max(1, entries.shape[2]))) ** 0.5)

    @property
    def size(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def blocks(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """First row and integer parts, by part, of every block of rows in a batch."""
        values = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        if len(values) != self.size * len(batch):
            raise ValueError(f"vectors must have {self.size} components")
        whole = np.floor(values * self.scale)
        if len(whole) and np.abs(whole).max() > self.largest:
            raise ValueError(f"components must stay within {self.largest / self.scale:g}")
        whole = whole.astype(np.int64).reshape(len(batch), len(self.entries), -1)
        for start in range(0, len(batch), BLOCK):
            yield start, whole[start:start + BLOCK].transpose(1, 0, 2)

    def integers(self) -> list[int]:
        """All entries' components by part, entry and position."""
        return self.entries.reshape(-1).tolist()


def first_codebooks(vectors: DataFrame, parts: int, entries: int, scale: int) -> Codebooks:
    """The parts of the vectors with the smallest ids; equal ids go by their components, missing ones come last."""
    first = (vectors.select(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "embedding")
             .orderBy("unnamed", "vec_id", "embedding").limit(entries).collect())
    values = np.array([row["embedding"] for row in first], np.float64)
    if not len(first):
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    if values.shape[1] % parts:
        raise ValueError(f"vectors of {values.shape[1]} components can't be cut into {parts} equal parts")
    whole = np.floor(values * scale).astype(np.int64)
    return Codebooks(np.ascontiguousarray(whole.reshape(len(first), parts, -1).transpose(1, 0, 2)), scale)


def improved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with every entry at the mean, rounded down, of the parts nearest to it. Unused ones stay.

    A task adds up its vectors first and sends one row per part and entry.
    """
    parts, entries, width = books.entries.shape
    names = ["part", "entry", "n", *(f"s{k}" for k in range(width))]
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for _, whole in books.blocks(batch):
                for p in range(parts):
                    chosen, _ = nearest(whole[p], books.entries[p])
                    order = np.argsort(chosen, kind="stable")
                    used, starts = np.unique(chosen[order], return_index=True)
                    sums[p, used] += np.add.reduceat(whole[p][order], starts)
                    counts[p] += np.bincount(chosen, minlength=entries)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    added = (vectors.select("embedding").mapInArrow(add_up, ", ".join(f"{n} long" for n in names))
             .groupBy("part", "entry").agg(*(F.sum(n).alias(n) for n in names[2:])))
    entries_now = books.entries.copy()
    for part, entry, n, *total in added.collect():  # a row per codebook entry at most
        entries_now[part, entry] = [s // n for s in total]
    return Codebooks(entries_now, books.scale)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> Codebooks:
    """Codebooks fitted to all usable vectors, starting from those with the smallest ids.

    ``vectors`` has vec_id and embedding. All vectors must have the same number
    of components, which ``parts`` divides. With fewer vectors than ``entries``,
    codebooks have an entry for each; without any, none.
    """
    vectors = usable(vectors)
    books = first_codebooks(vectors, parts, entries, scale)
    for _ in range(rounds if books.size else 0):
        books = improved(vectors, books)
    return books


def with_codes(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error) of every usable vector.

    ``code`` has the number of the nearest entry for every part, ``error`` is the
    sum of the squared distances in scaled units. Rows with a null or repeated
    vec_id are coded like all others; null vectors and those with a null or
    non-finite component are left out. Other columns are not used.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            for start, whole in books.blocks(batch):
                found = [nearest(part, book) for part, book in zip(whole, books.entries)]
                codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.int32)
                rows = batch.slice(start, len(codes))
                yield pa.RecordBatch.from_arrays(
                    [rows["vec_id"], rows["label"],
                     pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1], codes.reshape(-1)),
                     pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    rows = usable(vectors).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    return rows.mapInArrow(encode, "vec_id long, label long, code array<int>, error long")
