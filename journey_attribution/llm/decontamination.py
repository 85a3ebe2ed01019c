"""Detection of benchmark items in training documents, edited copies included.

All word n-grams of a benchmark item are seeds. Where a document holds a seed,
the words around it are aligned with the item by the Smith-Waterman method, and
the alignment's score, as a share of what a full copy would score, tells how
much of the item is there in spite of changed, missing or added words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.llm.words import ngram_hashes, word_hashes

WORDS = re.compile(r"\w+")
SEED_WORDS = 3
#: Least score of a reported copy.
MIN_SCORE = 0.5
#: A changed word costs as much as half a matching word gains; so does a missing or added one.
COST = 0.5
#: Benchmark items that are searched for in one pass over the documents; more take more passes.
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22


def text_words(text: str | None) -> list[str]:
    return WORDS.findall(text.lower()) if text else []


def _hashes(words: list[str]) -> np.ndarray:
    return word_hashes([w.encode("utf-8", "surrogatepass") for w in words])


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Highest local alignment score, and where it ends (exclusive) in item and passage."""
    steps = COST * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), (0.0, 0, 0)
    for i, word in enumerate(item, 1):
        reached = np.zeros_like(row)
        reached[1:] = np.maximum(row[:-1] + np.where(passage == word, 1.0, -COST), row[1:] - COST)
        # A gap in the item may follow any earlier place of this row.
        row = np.maximum(np.maximum.accumulate(np.maximum(reached, 0) + steps) - steps, 0)
        j = int(row.argmax())
        if row[j] > best[0]:
            best = (float(row[j]), i, j)
    return best


def aligned_span(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Score as a share of a full copy's, and the aligned words of the passage (from, to)."""
    score, i, j = best_alignment(item, passage)
    if not i:
        return 0.0, 0, 0
    back = best_alignment(item[:i][::-1], passage[:j][::-1])
    return score / len(item), j - back[2], j


class Seeds:
    """Benchmark items with a lookup of their seeds."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.ids = [i for i, _ in items]
        self.words = [_hashes(words) for _, words in items]
        ngrams = [ngram_hashes(words, SEED_WORDS) for words in self.words]
        seeds = np.concatenate([np.empty(0, np.uint64), *ngrams])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.owners = np.repeat(np.arange(len(items)), [len(n) for n in ngrams])[order]
        self.places = np.concatenate([np.empty(0, np.int64), *(np.arange(len(n)) for n in ngrams)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[seeds & np.uint64(len(self.filter) - 1)] = True

    def windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, from, to): stretches of a document's words in which an item may lie."""
        ngrams = ngram_hashes(hashes, SEED_WORDS)
        hits = defaultdict(list)
        likely = np.flatnonzero(self.filter[ngrams & np.uint64(len(self.filter) - 1)])
        first, last = (np.searchsorted(self.seeds, ngrams[likely], side) for side in ("left", "right"))
        found = first < last
        for at, a, b in zip(likely[found].tolist(), first[found].tolist(), last[found].tolist()):
            for k, p in zip(self.owners[a:b].tolist(), self.places[a:b].tolist()):
                slack = len(self.words[k]) // 2 + 2
                hits[k].append((max(0, at - p - slack), min(len(hashes), at - p + len(self.words[k]) + slack)))
        for k, spans in hits.items():
            start, stop = spans[0]
            for a, b in sorted(spans):
                # Nearly equal stretches are one; a longer one is cut, so that no alignment grows with the text.
                if a > stop or b - start > 4 * len(self.words[k]) + 8:
                    yield k, start, stop
                    start = a
                stop = b
            yield k, start, stop


def _found(docs: DataFrame, items: list[tuple[int, list[str]]], min_score: float) -> DataFrame:
    seeds = docs.sparkSession.sparkContext.broadcast(Seeds(items))
    schema = "doc_id long, item_id long, score double, start long, length long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = seeds.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = (text.as_py() or "").lower()
                hashes = _hashes(WORDS.findall(text))
                best: dict[int, tuple[float, int, int]] = {}
                for k, start, stop in known.windows(hashes):
                    item, passage = known.words[k], hashes[start:stop]
                    # The score is at most the share of the item's words that the passage has.
                    if np.isin(item, passage).sum() / len(item) < min_score:
                        continue
                    score, a, b = aligned_span(item, passage)
                    if score >= min_score and score > best.get(k, (0,))[0]:
                        best[k] = score, start + a, start + b
                if best:
                    spans = [m.span() for m in WORDS.finditer(text)]
                    rows += [(doc_id, known.ids[k], score, spans[a][0], spans[b - 1][1] - spans[a][0])
                             for k, (score, a, b) in sorted(best.items())]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.float64() if k == 2 else pa.int64()) for k, c in enumerate(columns)],
                ["doc_id", "item_id", "score", "start", "length"])

    return docs.mapInArrow(search, schema)


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """(doc_id, item_id, score, start, length) of every benchmark item found in a document.

    score is 1 for a full copy; start and length give the best copy's place in
    the lower-case text, in characters. Items of fewer than three words, null
    and empty texts are never found. Repeated documents give repeated rows; a
    repeated item is searched for once. Columns other than doc_id, item_id and
    text are not used.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = (benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
             .orderBy("item_id", "text"))
    blocks: list[DataFrame] = []
    block: list[tuple[int, list[str]]] = []
    for row in items.toLocalIterator():
        words = text_words(row["text"])
        if len(words) >= SEED_WORDS:
            block.append((row["item_id"], words))
        if len(block) == BLOCK_ITEMS:
            blocks.append(_found(docs, block, min_score))
            block = []
    if block or not blocks:
        blocks.append(_found(docs, block, min_score))
    return reduce(DataFrame.unionByName, blocks)
