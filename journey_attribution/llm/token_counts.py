"""Word-piece counts of texts by a longest-match automaton.

Greedy tokenisation takes, again and again, the longest vocabulary entry that
the rest of a word begins with. Only the number of pieces is wanted here, so a
trie over the vocabulary gets for each node the number of pieces that are
settled once no child fits, and the node that stands for what is left of the
match. Each character of a word is then looked at a constant number of times
on average, and no piece is ever built.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, runs of letters, single digits, and runs of anything else but white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: How the vocabulary marks a piece that ends a word.
WORD_END = "</w>"
#: Different words whose counts a worker remembers before it starts afresh.
REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    itself if it is printable, else the next free one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class PieceCounter:
    """Counts the pieces into which greedy longest match cuts a string."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        is_piece = [False]
        for piece in vocabulary:
            node = 0
            for char in piece:
                node = self.children[node].setdefault(char, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    is_piece.append(False)
            is_piece[node] = node > 0
        # settled[v] pieces are cut off the front of the string at v; rest[v] is
        # the node of what remains, or None where no piece fits at all.
        self.settled = [0] * len(self.children)
        self.rest: list[int | None] = [None] * len(self.children)
        level = [0]
        while level:
            following = []
            for parent in level:
                for char, node in self.children[parent].items():
                    following.append(node)
                    if is_piece[node]:
                        self.settled[node], self.rest[node] = 1, 0
                        continue
                    count, at = self.settled[parent], self.rest[parent]
                    while at is not None and char not in self.children[at]:
                        count, at = count + self.settled[at], self.rest[at]
                    if at is not None:
                        self.settled[node], self.rest[node] = count, self.children[at][char]
            level = following

    def count(self, string: str) -> int:
        """Number of pieces; 1, for an unknown word, if none fits somewhere."""
        pieces, node = 0, 0
        for char in string:
            while char not in self.children[node]:
                pieces, node = pieces + self.settled[node], self.rest[node]
                if node is None:
                    return 1
            node = self.children[node][char]
        while node:
            pieces, node = pieces + self.settled[node], self.rest[node]
            if node is None:
                return 1
        return pieces


class _Remembered(dict):
    """Piece counts by chunk of text without white space."""

    def __init__(self, vocabulary: Iterable[str]):
        end = "\n"  # one character in place of the mark; byte letters never give it
        self.letters = byte_letters()
        self.end = end
        self.counter = PieceCounter(p[:-len(WORD_END)] + end if p.endswith(WORD_END) else p for p in vocabulary)

    def __missing__(self, chunk: str) -> int:
        letters, count, end = self.letters, self.counter.count, self.end
        text = unicodedata.normalize("NFC", chunk).lower()
        n = sum(count("".join([letters[b] for b in word.encode("utf-8", "surrogatepass")]) + end)
                for word in WORDS.findall(text))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(chunk) < 100:
            self[chunk] = n
        return n


@lru_cache(maxsize=2)
def _remembered(tokenizer_json: str) -> _Remembered:
    return _Remembered(json.loads(tokenizer_json)["model"]["vocab"])


def with_token_counts(docs: DataFrame, tokenizer_json: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of word pieces of every whole text.

    tokenizer_json: content of a tokenizer file whose vocabulary marks word
    ends with ``</w>`` and writes bytes as printable letters. Null and empty
    texts have 0 pieces. Rows are neither dropped nor joined, so repeated rows
    stay, and other columns pass through; a column already named ``to`` is
    replaced.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        pieces = _remembered(tokenizer_json).__getitem__
        return pd.Series([sum(map(pieces, t.split())) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(to, count(F.col(text)))
