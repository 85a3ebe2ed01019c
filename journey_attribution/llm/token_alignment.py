"""Alignment of the tokens that two tokenizers make of the same text.

Every token of a byte-level tokenizer and of a sentence-piece model with byte
fallback stands for certain bytes. Where the tokens of a side joined together
give the text, their sizes tell which bytes of it each one covers, also where
several tokens share a character. Places where tokens of both sides end cut a
text into groups, the smallest parts that both tokenizers spell out; tokens
whose bytes overlap are linked.

Links also tell which tokens of the two vocabularies correspond: a pair that many
documents hold linked is a translation. Documents are kept in blocks of about a
megabyte, and a block asks only for the pairs that occur in it, so no worker
needs the whole table of pairs. A block lists its different pairs once, the most
frequent first, and its documents hold small numbers in place of their links.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from journey_attribution.llm.byte_pairs import WORDS, word_chunks
from journey_attribution.llm.token_counts import byte_letters

#: Different words that a task remembers before it starts afresh, about 400 bytes each.
REMEMBERED = 200_000
#: Characters of text after which a block of documents ends.
BLOCK_CHARS = 1_000_000
#: Words and blanks for which the encoder of short strings takes too long: its time grows with their length squared.
_LONG = re.compile(r"\S{1000}|\s{1000}")


class Alignment(NamedTuple):
    """Token ids of a text by both tokenizers, each group's number of tokens, and the ids of linked tokens.

    ``ends`` has the bytes at which the items of these arrays end, in the same order.
    """

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    ends: tuple[np.ndarray, ...]


class Aligner:
    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self._json = tokenizer_json
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        model = json.loads(tokenizer_json)["model"]
        vocabulary = model["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(letter in letters for letter in token):
                self.a_bytes[i] = bytes(map(letters.__getitem__, token))
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        #: The same vocabulary in an encoder that is faster on short strings, if ids follow the order of merges.
        self.short = tiktoken.Encoding("short", pat_str=WORDS, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.a_bytes) if len(token) == 1 or token and i <= merged[-1]
        }) if merged and merged == sorted(merged) else None
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = list(map(self.b.id_to_piece, range(self.b.vocab_size())))
        if any("\u2581" in piece.lstrip("\u2581") for piece in pieces):
            raise ValueError("a piece reaches from one word into the next")
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, tokens))) for tokens in (self.a_bytes, self.b_bytes))
        #: Every id as text, followed by each of the signs that may stand after it.
        self.ids = max(len(self.a_bytes), len(self.b_bytes))
        self.signed = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(self.ids)])
        none = np.zeros(0, np.int32)
        self.nothing = Alignment(*[none] * 6, (none,) * 6)

    @cached_property
    def a(self) -> Tokenizer:
        """The byte-level tokenizer itself, which few texts need and which takes some 30 MB."""
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def align(self, words: list[str]) -> Alignment:
        """Alignment of words that begin with a space each, put together.

        It is empty if either side's tokens don't spell them out.
        """
        text = "".join(words)
        if self.short is None or _LONG.search(text):
            ours = self.a.encode(text, add_special_tokens=False).ids
        else:
            ours = self.short.encode_ordinary(text)
        # The model puts a space before every text itself.
        theirs = list(chain.from_iterable(self.b.encode([word[1:] for word in words], num_threads=1)))
        if not (text.encode() == b"".join(map(self.a_bytes.__getitem__, ours)) == b"".join(map(self.b_bytes.__getitem__, theirs))):
            return self.nothing
        a, b = np.array(ours, np.int32), np.array(theirs, np.int32)
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.sort(np.concatenate([ends_a, ends_b]), kind="stable")
        ends = ends[np.append(True, ends[1:] != ends[:-1])]
        # Between two neighbouring ends lies one token of each side, and no other stretch has the same two.
        i, j = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        both = (ends_a[i] == ends) & (ends_b[j] == ends)
        return Alignment(a, b, np.diff(i[both] + 1, prepend=0), np.diff(j[both] + 1, prepend=0), a[i], b[j],
                         (ends_a, ends_b, ends[both], ends[both], ends, ends))

    def spelled(self, found: Alignment, stops: np.ndarray) -> pa.Array:
        """Groups as text, for words whose tokens of both sides together end at ``stops``."""
        after_a, after_b = np.cumsum(found.a_sizes), np.cumsum(found.b_sizes)
        # A group's tokens of side a come after all of b's before it, and those of b after its own of a.
        place_a = np.arange(len(found.a)) + np.repeat(after_b - found.b_sizes, found.a_sizes)
        place_b = np.arange(len(found.b)) + np.repeat(after_a, found.b_sizes)
        tokens, signs = np.zeros((2, len(found.a) + len(found.b)), np.int64)
        tokens[place_a], tokens[place_b] = found.a, found.b
        signs[place_a[after_a - 1]], signs[place_b[after_b - 1]] = 1, 2
        signs[stops[stops > 0] - 1] = 3
        return pc.binary_join(_lists(self.signed.take(pa.array(tokens + signs * self.ids)), np.diff(stops, prepend=0)), "")


class Lists:
    """Many short lists of integers, one after the other."""

    def __init__(self) -> None:
        self.values, self.stops = array("i"), array("q", [0])

    def extend(self, values: np.ndarray, stops: np.ndarray) -> None:
        """Add the lists that end at ``stops`` in ``values``."""
        self.stops.frombytes((stops + len(self.values)).astype(np.int64).tobytes())
        self.values.frombytes(values.astype(np.int32).tobytes())

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the given lists, and each list's length."""
        values, stops = np.frombuffer(self.values, np.int32), np.frombuffer(self.stops, np.int64)
        sizes = stops[rows + 1] - stops[rows]
        place = np.arange(sizes.sum()) + np.repeat(stops[rows] - np.cumsum(sizes) + sizes, sizes)
        return values[place], sizes


class Words:
    """Alignments of the words that a task has met.

    No token of either side reaches from one word into the next, so unknown
    words are put together into one text and aligned all at once.
    """

    def __init__(self, aligner: Aligner):
        self.aligner = aligner
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        #: Groups of every word as text; empty where the tokens don't spell it out.
        self.groups = [pa.array([], pa.string())]
        #: Tokens of both sides and groups of every word.
        self.sizes = array("q")
        self.links = Lists(), Lists()

    def _learn(self, words: list[str]) -> None:
        found = self.aligner.align(words)
        if len(words) > 1 and not len(found.a):
            # Look for the words that the tokens don't spell out.
            self._learn(words[:len(words) // 2])
            self._learn(words[len(words) // 2:])
            return
        ends = np.cumsum([len(word.encode()) for word in words])
        stops = [np.searchsorted(at, ends, "right") for at in found.ends]
        self.sizes.frombytes(np.diff(np.stack(stops[:3], axis=1), axis=0, prepend=0).astype(np.int64).tobytes())
        for one, k in zip(self.links, (4, 5)):
            one.extend(found[k], stops[k])
        self.groups.append(self.aligner.spelled(found, stops[0] + stops[1]))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))

    def columns(self, texts: list[str]) -> list[pa.Array]:
        """Tokens of both sides, groups, groups as text, and both sides of the links of every text."""
        if len(self.numbers) > REMEMBERED:
            self._clear()
        cut = []
        for text in texts:
            first, *rest = word_chunks(text)
            cut.append([" " + first, *rest] if text else [])
        new = set(chain.from_iterable(cut)).difference(self.numbers)
        # A blank at a word's end would meet the space before the next one.
        loose = [word for word in new if word[-1].isspace()]
        if joined := list(new.difference(loose)):
            self._learn(joined)
        for word in loose:
            self._learn([word])
        self.groups = [pa.concat_arrays(self.groups)]
        rows = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(cut)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, cut)))
        all_sizes = np.frombuffer(self.sizes, np.int64).reshape(-1, 3)
        # One word without tokens leaves its whole text without any.
        spelled = np.bincount(text, all_sizes[rows, 0] == 0, len(texts))[text] == 0
        rows, text = rows[spelled], text[spelled]

        def per_text(sizes: np.ndarray) -> np.ndarray:
            return np.bincount(text, sizes, len(texts)).astype(np.int64)

        groups = pc.binary_join(_lists(self.groups[0].take(pa.array(rows)), np.bincount(text, minlength=len(texts))), ";")
        links = (one.take(rows) for one in self.links)
        return [*(pa.array(per_text(column)) for column in all_sizes[rows].T), groups,
                *(_lists(pa.array(values), per_text(n)) for values, n in links)]


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def aligned(docs: DataFrame, tokenizer_json: str, piece_model: bytes, packed: bool = False) -> DataFrame:
    """Groups and links of both tokenizers' tokens in every document.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file, and
    ``piece_model`` that of a sentence-piece model with byte fallback. Both
    tokenize the text with a space before it, and take strings of special tokens
    for plain text. Returns doc_id, the numbers n_a and n_b of tokens, n_groups,
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of both sides in order),
    ``link_a`` and ``link_b`` (ids of the tokens that overlap, in parallel) and
    ``block``, which numbers neighbouring documents of some BLOCK_CHARS together. A text that is
    null or empty, or that the tokens of one side don't spell out, has no groups
    and no links. Repeated and missing ids stay as they are; other columns are
    not used.

    With ``packed``, columns ``links`` and ``pairs`` stand in place of link_a and
    link_b. They hold the same links without their order in far less space, for
    tables that are stored before ``with_pair_counts`` reads them.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "groups", "link_a", "link_b", "block"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, blocks = Words(Aligner(tokenizer_json, piece_model)), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            start, texts, waiting = 0, [], 0
            for k, value in enumerate(batch["text"]):
                texts.append(value.as_py() or "")
                waiting += len(texts[-1])
                if waiting > BLOCK_CHARS or k + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"][start:k + 1], *words.columns(texts), pa.array([next(blocks)] * len(texts))], names)
                    start, texts, waiting = k + 1, [], 0
            # Workers live on and serve other stages.
            pa.default_memory_pool().release_unused()

    found = "doc_id long, n_a long, n_b long, n_groups long, groups string"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if packed:
        return docs.mapInArrow(lambda batches: _pack(align(batches)), f"{found}, {_PACKED}")
    return docs.mapInArrow(align, f"{found}, link_a array<int>, link_b array<int>, block long")


_PACKED = "block long, links binary, pairs array<struct<pair: bigint, n: bigint>>"
_PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put ``links`` and ``pairs`` in place of link_a and link_b, and number blocks anew.

    The first row of a block has its different pairs, the most frequent first, each with the
    number of rows that hold it. ``links`` has the places of a row's links in that list, in
    ascending order, each as a 32-bit difference from the one before.
    """
    blocks = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        of_row = batch["block"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(of_row)) + 1).tolist(), len(batch)]
        for start, stop in zip(edges, edges[1:]):
            if start == stop:
                continue
            rows = batch.slice(start, stop - start)
            a, b = rows["link_a"], rows["link_b"]
            row = np.repeat(np.arange(len(a)), np.diff(a.offsets.to_numpy()))
            pairs, place = np.unique(a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), return_inverse=True)
            order = np.argsort(-np.bincount(place, minlength=len(pairs)), kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            links = np.sort(row * len(pairs) + rank[place])
            new = np.append(True, links[1:] != links[:-1])[:len(links)]
            # Rows keep their number of links, so ``row`` fits the sorted links too.
            links -= row * len(pairs)
            holders = np.bincount(links[new], minlength=len(pairs))
            stops = np.searchsorted(row, np.arange(len(rows) + 1))
            steps = np.diff(links, prepend=0)
            first = stops[:-1][stops[:-1] < stops[1:]]
            steps[first] = links[first]
            listed = pa.StructArray.from_arrays([pa.array(pairs[order]), pa.array(holders)], ["pair", "n"])
            kept = [name for name in batch.schema.names if name not in ("link_a", "link_b", "block")]
            yield pa.RecordBatch.from_arrays([
                *(rows[name] for name in kept), pa.array(np.full(len(rows), next(blocks))),
                pa.Array.from_buffers(pa.binary(), len(rows), [
                    None, pa.py_buffer((stops * 4).astype(np.int32)), pa.py_buffer(steps.astype(np.int32))]),
                pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), listed).cast(_PAIRS),
                                  pa.nulls(len(rows) - 1, _PAIRS)]),
            ], [*kept, "block", "links", "pairs"])
        pa.default_memory_pool().release_unused()


def with_pair_counts(links: DataFrame) -> DataFrame:
    """Add to every row what the corpus says about its links.

    ``links`` is a stored table with the links and blocks that ``aligned`` returns,
    packed or not. The count of a pair is the number of rows that hold it linked.
    ``n_links`` is the number of a row's links, ``count_sum`` adds up their counts,
    and ``n_best`` is the number of links whose count is the highest that their token
    of side a has anywhere. The columns of the links and blocks go. Links that aren't
    packed are packed first, for which the session needs a checkpoint folder.
    """
    kept = [f for f in links.schema.fields if f.name not in ("link_a", "link_b", "block", "links", "pairs", "n_links")]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    if "links" not in links.columns:
        links = (links.select(*(f"`{f.name}`" for f in kept), "link_a", "link_b", "block")
                 .mapInArrow(_pack, ", ".join([*columns, _PACKED])).checkpoint())

    of_block = (links.select(F.col("block").alias("asker"), F.posexplode("pairs").alias("place", "found"))
                .select("asker", "place", "found.pair", "found.n"))
    total = of_block.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 32))
    best = total.groupBy("a").agg(F.max("n").alias("most"))
    total = total.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    asked = of_block.select("asker", "place", "pair").join(total, "pair").select("asker", "place", "n", "best")

    def look_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("place")
        stops = np.append(0, np.cumsum(pc.binary_length(rows["links"]).to_numpy() // 4))
        places = np.cumsum(np.frombuffer(b"".join(rows["links"].to_pylist()), np.int32), dtype=np.int64)
        places -= np.repeat(np.append(0, places)[stops[:-1]], np.diff(stops))
        sums = []
        for column in ("best", "n"):
            # Counts added up as integers, row by row.
            so_far = np.append(0, np.cumsum(known[column].to_numpy().astype(np.int64)[places]))
            sums.append(so_far[stops[1:]] - so_far[stops[:-1]])
        return pa.table([*(rows[f.name] for f in kept), *map(pa.array, (np.diff(stops), *sums))],
                        [*(f.name for f in kept), "n_links", "n_best", "count_sum"])

    return (links.drop("pairs").groupBy("block").cogroup(asked.groupBy("asker"))
            .applyInArrow(look_up, ", ".join([*columns, "n_links long, n_best long, count_sum long"])))
