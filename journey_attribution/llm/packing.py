"""Packing of tokenised documents into training sequences.

Every sequence has several capacities: tokens, documents, and attention cost
(the sum of squared lengths, which attention within documents grows with). Each
piece of a document goes where it fits best under all of them, judged by the
weighted dot product of its sizes with what a sequence has left, or by how
little it would leave. Only lengths are shuffled, never texts or tokens.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from journey_attribution.llm.token_counts import byte_letters

#: Documents whose pieces are packed together, on average. More leave fewer
#: gaps, which matter little at this size, and take longer.
GROUP_DOCUMENTS = 20_000
#: Different chunks that a worker remembers before it starts afresh.
REMEMBERED = 800_000
#: Byte-level tokenizers first cut a text into contractions, words, numbers, other signs, and blanks.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANK_AFTER_SPACE = re.compile(r" (?:\s|\Z)")


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and the weight that each has in the choice."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25)
    rule: str = "residual_norm"  # or "dot_product"

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"not a capacity: {self}")
        if (self.documents or 1) < 1 or (self.attention or 1) < 1:
            raise ValueError("capacities must be positive")

    def limits(self) -> np.ndarray:
        """Without a limit of its own, a dimension gets one that tokens reach first."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)

    def longest_piece(self) -> int:
        """Longest piece that an empty sequence can take."""
        return min(self.tokens, int(self.attention ** 0.5) if self.attention else self.tokens)


class ChunkTokenizer:
    """Token ids of texts, remembering those of chunks between spaces.

    Byte-level tokenizers cut a text before every single space that a
    non-blank character follows, whatever stands around it, so chunks that
    begin with such a space can be tokenised alone. Texts in which a space
    stands before another blank or at the end are tokenised as a whole.
    Chunks go through an encoder with the same vocabulary that is faster on
    short strings; it needs ids that follow the order of merges.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items()
                 if all(letter in byte_of for letter in token)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merged = [model["vocab"][a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow its merges")
        self.encoder = tiktoken.Encoding("chunks", pat_str=_PRE_TOKENS, mergeable_ranks={
            t: i for t, i in ranks.items() if len(t) == 1 or i <= merged[-1]}, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        if not text:
            return b""
        if _BLANK_AFTER_SPACE.search(text) or "<|" in text:
            return self._whole(text)
        first, *rest = text.split(" ")
        known, encode = self.known, self.encoder.encode_ordinary
        if len(known) > REMEMBERED:
            known.clear()
        for chunk in set(rest).difference(known):
            known[chunk] = array("I", encode(" " + chunk)).tobytes()
        return array("I", encode(first)).tobytes() + b"".join(map(known.__getitem__, rest))


def pieces(docs: DataFrame, tokenizer_json: str, end_id: int, longest: int) -> DataFrame:
    """Cut every document's ids, with ``end_id`` after them, into pieces of at most ``longest``.

    Only the first piece of a longer document may be shorter. Returns doc_id,
    piece, start, length and ids_crc32, the checksum of the little-endian ids.
    A null text counts as empty; its one piece holds just the end id.
    """
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32")]).insert(1, pa.field("piece", pa.int32()))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ChunkTokenizer(tokenizer_json)  # for this task alone: workers live on and serve other stages
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokens.ids(text.as_py() or "") + end
                n = len(ids) // 4
                stops = range((n - 1) % longest + 1, n + 1, longest)
                for k, stop in enumerate(stops):
                    start = max(0, stop - longest) if k else 0
                    rows.append((doc_id, k, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """Sequence number of every piece; pieces should come longest first.

    A piece goes to an open sequence that can take it in every dimension, or to
    a new one. Sequences with equal room are alike, so the choice is made among
    the different amounts of room.
    """
    limits, weights = capacity.limits(), np.asarray(capacity.weights)
    chosen = np.empty(len(lengths), np.int64)
    room = np.empty((1024, 3))  # different amounts of room, in use where stacks[k] is not empty
    stacks: list[list[int]] = []
    places: dict[tuple[float, ...], int] = {}
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        size = np.array([length, 1, length * length], float)
        left = room[:len(stacks)]
        fits = np.flatnonzero((left >= size).all(axis=1))
        if len(fits):
            if capacity.rule == "dot_product":
                best = fits[np.argmax((left[fits] / limits * (size / limits)) @ weights)]
            else:
                best = fits[np.argmin((((left[fits] - size) / limits) ** 2) @ weights)]
            number, after = stacks[best].pop(), left[best] - size
            if not stacks[best]:
                room[best] = -1
        else:
            number, after = opened, limits - size
            opened += 1
        chosen[i] = number
        if after[0] < 1 or after[1] < 1 or after[2] < 1:
            continue
        key = tuple(after.tolist())
        place = places.get(key)
        if place is None:
            place = places[key] = len(stacks)
            stacks.append([])
            if len(stacks) > len(room):
                room = np.vstack([room, np.empty_like(room)])
        stacks[place].append(number)
        room[place] = after
    return chosen


def packed(cut: DataFrame, capacity: Capacity = Capacity(), groups: int = 1) -> DataFrame:
    """Add sequence_id and offset to pieces: their sequence and their place in it, without gaps from 0.

    Pieces are dealt by hash to ``groups`` groups of about equal size, and every
    group fills its own sequences. The hash includes a row number, so that rows
    with equal or missing ids spread too; pieces are written first, which keeps
    the numbers. A group's order is fixed by its rows, so a repeated task gives
    the same sequences.
    """
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True],
                                ignore_index=True)
        number = best_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = (int(key[0]) << 32) + number
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="group")

    row = F.monotonically_increasing_id()
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", row), F.lit(groups)).alias("group")
    return cut.checkpoint().select("*", group).groupBy("group").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: Capacity = Capacity()) -> DataFrame:
    """Pack whole documents into as few sequences as possible.

    Documents that no empty sequence can take are cut; all others stay whole.
    Repeated rows are packed as often as they occur, and rows without doc_id
    like others. An empty table gives no sequences. Columns other than doc_id
    and text are not used.
    """
    groups = max(1, round(docs.count() / GROUP_DOCUMENTS))
    return packed(pieces(docs, tokenizer_json, end_id, capacity.longest_piece()), capacity, groups)
