"""Similarity join of documents on their sets of word n-grams.

Two documents are linked if the Jaccard similarity of their n-gram sets
reaches a threshold. All links between different sets count, and the result
names the groups that links connect.

1. Documents with equal sets form one class and are handled once.
2. A class stays only if enough of its n-grams occur in other classes. This is
   tested on a prefix of every set first, in an order by hash, which clears
   away most of a corpus at a fraction of its n-grams.
3. The remaining sets are ordered by frequency, rare n-grams first. Linked sets
   share an n-gram in a short prefix of this order. Each such n-gram names the
   smallest class that has it in its prefix, its leader; linked classes thus
   meet at a leader.
4. At a leader, sets are stored in a prefix tree, frequent n-grams first, so
   that similar sets share most of their path. One walk serves a whole block of
   sets: the overlaps gathered on a shared path are kept, and a path is left
   when what remains of it is too short to reach the threshold. A first round
   compares each class with its leader only. The second compares the classes
   that the leader doesn't link with all others there.

Large groups are cut into blocks of bounded size at every step, and only links
that join something new are kept, so no group is written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_attribution.llm.documents import has_repeated_ids, one_text_per_id, with_ids
from journey_attribution.llm.words import ascii_words, ngram_hashes, word_hashes
from journey_attribution.operators.components import connected_components
from journey_attribution.session import shared_dir

WORDS = 5
#: Least similarity of linked documents, in percent.
SIMILARITY = 80
#: Share of a set, in percent, by which the first test's prefix is longer than it has to be; more makes the test stricter.
EXTRA = 10
#: A block of sets at a leader has about so many sets and n-grams.
BLOCK_SETS = 256
BLOCK_NGRAMS = 200_000
ROWS = 500_000


def ngram_set(text: str | None, n: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct n-grams. A text of fewer words has one, the whole of it."""
    hashes = word_hashes(ascii_words(text))
    if 0 < len(hashes) < n:
        return ngram_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(ngram_hashes(hashes, n))


def _least_overlap(n: int, percent: int) -> int:
    """Smallest overlap that a set of n elements has with one it is linked with."""
    return -(-n * percent // 100)


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, size of the set and a 128-bit digest of it."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for text in batch["text"]:
                found = ngram_set(text.as_py(), n)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())],
                                             ["doc_id", "n", "digest"])

    return docs.mapInArrow(describe, "doc_id long, n long, digest binary")


def _ngrams(docs: DataFrame, n: int, percent: int | None) -> DataFrame:
    """(ngram, doc_id, n) for the n-grams of every document; with ``percent``, only the
    first ones by hash, of which linked documents share at least EXTRA percent of the smaller set."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            lengths = [len(p) for p in parts]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts).view(np.int64)), pa.array(np.repeat(ids, lengths)),
                 pa.array(np.repeat(sizes, lengths))], ["ngram", "doc_id", "n"])

        for batch in batches:
            parts, ids, sizes, waiting = [], [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = ngram_set(text.as_py(), n)
                size = len(found)
                if percent:
                    found = found[:size - _least_overlap(size, percent) + max(1, size * EXTRA // 100)]
                parts.append(found)
                ids.append(doc_id)
                sizes.append(size)
                waiting += len(found)
                if waiting >= ROWS:
                    yield made()
                    parts, ids, sizes, waiting = [], [], [], 0
            if parts:
                yield made()

    return docs.mapInArrow(rows, "ngram long, doc_id long, n long")


def _candidates(classes: DataFrame, n: int, percent: int) -> DataFrame:
    """Ids of the classes that pass the first test."""
    ngrams = _ngrams(classes, n, percent)
    shared = ngrams.groupBy("ngram").count().where("count > 1").select("ngram")
    # A partner may be smaller, down to `percent` of the size, and its prefix has fewer extra n-grams.
    least = F.expr(f"greatest(1, (n * {percent} + 99) div 100 * {EXTRA} div 100)")
    return (ngrams.join(shared, "ngram").groupBy("doc_id", "n").count().where(F.col("count") >= least).select("doc_id"))


def _ordered(classes: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n and ``ngrams``: those that other classes have too, rare ones first, of every class with enough of them."""
    ngrams = _ngrams(classes, n, None)
    frequency = ngrams.groupBy("ngram").agg(F.count("*").alias("classes")).where("classes > 1")
    return (ngrams.join(frequency, "ngram").groupBy("doc_id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("classes", "ngram"))).alias("ngrams"))
            .where(f"size(ngrams) >= (n * {percent} + 99) div 100")
            .select("doc_id", "n", F.col("ngrams.ngram").alias("ngrams")))


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """(leader, doc_id) for every class and every leader it shares a prefix n-gram with."""
    # N-grams of this class alone come first in the order, so they take up part of the prefix.
    rest = F.expr(f"CAST(size(ngrams) - (n * {percent} + 99) div 100 + 1 AS INT)")
    prefix = sets.select("doc_id", F.explode(F.slice("ngrams", F.lit(1), rest)).alias("ngram"))
    leaders = prefix.groupBy("ngram").agg(F.min("doc_id").alias("leader"), F.count("*").alias("classes")).where("classes > 1")
    return prefix.join(leaders, "ngram").select("leader", "doc_id").distinct()


def tree_links(stored: list[np.ndarray], stored_sizes: np.ndarray, probes: list[np.ndarray], probe_sizes: np.ndarray,
               percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For stored sets, the numbers of the probes that are similar enough.

    The arrays list a set's shared n-grams, frequent ones first, by numbers that
    follow this order; sizes count the whole sets.
    """
    width = 1 + max((int(s.max(initial=-1)) for s in [*stored, *probes]), default=-1)
    has = np.zeros((width, len(probes)), np.uint8)
    for k, probe in enumerate(probes):
        has[probe, k] = 1
    order = sorted(range(len(stored)), key=lambda k: stored[k].astype(">u4").tobytes())

    def common(a: np.ndarray, b: np.ndarray) -> int:
        m = min(len(a), len(b))
        differ = np.flatnonzero(a[:m] != b[:m])
        return int(differ[0]) if len(differ) else m

    # Nodes on the current path at which other paths branch off: depth, and each probe's overlap up to there.
    path = [(0, np.zeros(len(probes), np.int64))]
    for place, k in enumerate(order):
        items = stored[k]
        branch = common(items, stored[order[place + 1]]) if place + 1 < len(order) else 0
        depth, overlap = path[-1]
        need = -(-percent * (stored_sizes[k] + probe_sizes) // (100 + percent))
        if branch > depth:
            overlap = overlap + has[items[depth:branch]].sum(axis=0, dtype=np.int64)
            depth = branch
            path.append((depth, overlap))
        open_probes = np.flatnonzero(overlap + (len(items) - depth) >= need)
        if len(open_probes):
            tail = has[items[depth:]]
            total = overlap[open_probes] + (tail if len(open_probes) == len(probes) else tail[:, open_probes]).sum(
                axis=0, dtype=np.int64)
            similar = open_probes[total >= need[open_probes]]
            if len(similar):
                yield k, similar
        while path[-1][0] > branch:
            path.pop()


def _block_links(percent: int):
    """Links in one block: of its stored sets with its probes, as far as they join something new."""
    def links(rows: pa.Table) -> pa.Table:
        ids, probe = rows["doc_id"].to_numpy(), rows["probe"].to_numpy()
        sizes, column = rows["n"].to_numpy(), rows["ngrams"].combine_chunks()
        ends = column.offsets.to_numpy()
        values, place, seen = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, -seen))] = np.arange(len(values))
        numbers = rank[place]
        sets = [np.sort(numbers[a - ends[0]:b - ends[0]]) for a, b in zip(ends, ends[1:])]
        stored, probes = np.flatnonzero(~probe), np.flatnonzero(probe)
        root = {i: i for i in ids.tolist()}

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        found = []
        for k, similar in tree_links([sets[i] for i in stored], sizes[stored], [sets[i] for i in probes], sizes[probes], percent):
            a = int(ids[stored[k]])
            for b in ids[probes[similar]].tolist():
                x, y = find(a), find(b)
                if x != y:
                    root[max(x, y)] = min(x, y)
                    found.append((a, b))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    return links


def _links(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all classes which links connect."""
    link = "a long, b long"
    members = (meetings.join(sets.select("doc_id", "n", F.size("ngrams").alias("width")), "doc_id")
               .where("width > 0"))
    blocks = members.groupBy("leader").agg(
        F.count("*").alias("members"),
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("width") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    members = members.join(blocks, "leader").drop("width", "n").checkpoint()
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")

    # First round: every block of classes with their leader as the only probe.
    stored = members.where("doc_id <> leader").select("leader", "doc_id", block.alias("block"), F.lit(False).alias("probe"))
    leaders = stored.select("leader", "block").distinct().select(
        "leader", F.col("leader").alias("doc_id"), "block", F.lit(True).alias("probe"))
    first = (stored.unionByName(leaders).join(sets, "doc_id").groupBy("leader", "block")
             .applyInArrow(_block_links(percent), link).checkpoint())

    # Second round: the classes their leader is not linked with, against all classes there.
    linked = first.select(F.least("a", "b").alias("leader"), F.greatest("a", "b").alias("doc_id"))
    others = members.where("doc_id <> leader AND members > 2").join(linked, ["leader", "doc_id"], "left_anti")
    counts = others.groupBy("leader").agg(F.count("*").alias("others"))
    members = members.join(counts, "leader")
    probe_blocks = F.ceil(F.col("others") / BLOCK_SETS).cast("int")
    stored = members.select("leader", "doc_id", block.alias("block"), F.explode(F.sequence(F.lit(0), probe_blocks - 1)).alias("part"),
                            F.lit(False).alias("probe"))
    probes = others.join(counts, "leader").select(
        "leader", "doc_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("doc_id", F.lit(1)), probe_blocks).cast("int").alias("part"), F.lit(True).alias("probe"))
    second = (stored.unionByName(probes).join(sets, "doc_id").groupBy("leader", "block", "part")
              .applyInArrow(_block_links(percent), link))
    return first.unionByName(second)


def similar_documents(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Size of every document's n-gram set, and the group that similar documents connect it with.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the
    group. Null and empty texts have no n-grams and are linked with nothing; nor
    are rows without doc_id, whose component is null. Rows that share a doc_id
    are one document with the first of their texts in order, and all get its
    result. Columns other than doc_id and text are not used.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.select("doc_id").dropna()
    repeated = has_repeated_ids(docs)
    if repeated:
        docs = one_text_per_id(docs)
    described = _sets(docs, words).checkpoint()
    classes = (described.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("class")))
    firsts = with_ids(docs, classes.select(F.col("class").alias("doc_id")))
    candidates = _candidates(firsts, words, similarity).checkpoint()
    sets = _ordered(with_ids(docs, candidates), words, similarity).checkpoint()
    groups = connected_components(_links(_meetings(sets, similarity), sets, similarity))
    found = (described.join(classes, "digest", "left").join(groups, F.col("class") == F.col("node"), "left")
             .select("doc_id", F.col("n").alias("n_shingles"),
                     F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class", "doc_id")).alias("component_id")))
    return rows.join(found, "doc_id").unionByName(found.where("doc_id IS NULL")) if repeated else found
