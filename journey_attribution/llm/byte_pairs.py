"""Byte-pair encoding and decoding as finite-state transducers.

Two tokens can stand side by side in an encoding just if merging their joined
bytes gives the two again, and a sequence whose neighbours all can is the
encoding. A transducer can therefore read a text once: it guesses at every byte
that a token begins there and keeps the guesses that may still end as one. The
set of live guesses is the state of the determinised transducer. It is named by
the longest of them, since that one's bytes tell which others live, so there are no
more states than beginnings of tokens; each is made when a text first leads to it.
Of the tokens that may end at a byte, exactly one fits the token before it.
Once all live guesses have the same tokens before them, these are emitted, which
happens within the length of a few tokens. The work thus grows with the text
alone, however long a word is. Words new to a task are mostly short, so many of
them go through the transducer side by side, one byte of each at a time.

Decoding is the other way round: the bytes of the tokens drive an incremental
UTF-8 decoder, which holds back a character until its last byte has come.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pairs of neighbours that an encoder remembers before it starts afresh, about 100 bytes each.
MOST_NEIGHBOURS = 500_000
#: Bytes after which the tokens that are certain are emitted.
LOOKAHEAD = 512
#: Different words after which a task forgets those that it hasn't met since as many words before.
REMEMBERED = 150_000
#: Characters of text whose new words are encoded together, and those of the longest word among them.
TOGETHER, SHORT = 2_000_000, 64
#: Contractions, words, numbers, other signs, and blanks: the pattern that GPT-2's vocabulary goes with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 62
_UNEVEN = re.compile(r"\s \S|  |\A | \Z")
_CUT = re.compile(r"(?<=\S)(?= [\s\S])")


class Neighbours(dict[bytes, bool]):
    """Whether a token may follow another one, found out when first asked."""

    def __init__(self, encoder: Encoder, token: bytes):
        super().__init__()
        self.encoder, self.token = encoder, token

    def __missing__(self, left: bytes) -> bool:
        self.encoder.make_room()
        fits = self[left] = not left or self.encoder.adjacent(left, self.token)
        return fits


class State(dict[int, tuple["State", list[tuple[int, bytes, Neighbours]]]]):
    """Places where tokens may have begun, named by the bytes since the first of them.

    Holds, for every byte seen in this state, the next state and the tokens that
    may end with the byte, longest first, with their lengths.
    """

    def __init__(self, encoder: Encoder, name: bytes):
        super().__init__()
        self.encoder, self.name = encoder, name

    def __missing__(self, byte: int) -> tuple[State, list[tuple[int, bytes, Neighbours]]]:
        move = self[byte] = self.encoder.move(self.name + bytes((byte,)))
        return move


class Encoder:
    """Token ids of byte strings by the ranks of a byte-pair vocabulary.

    ``ranks`` maps tokens to ids; the pair whose joined token has the lowest id
    merges first, the leftmost one of equals. Every single byte needs an id.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))} | {b""}
        self.states = {b"": State(self, b"")}
        self.neighbours: dict[bytes, Neighbours] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.remembered = 0

    def move(self, data: bytes) -> tuple[State, list[tuple[int, bytes, Neighbours]]]:
        """What a state's name and one more byte lead to."""
        endings = [data[k:] for k in range(len(data) + 1)]
        name = next(e for e in endings if e in self.beginnings)
        # A token that merging never makes ends nowhere.
        tokens = [(len(e), e, self.neighbours.setdefault(e, Neighbours(self, e)))
                  for e in endings if e in self.ranks and self.merged(e) == [e]]
        return self.states.setdefault(name, State(self, name)), tokens

    def make_room(self) -> None:
        if self.remembered == MOST_NEIGHBOURS:
            for known in self.neighbours.values():
                known.clear()
            self.remembered = 0
        self.remembered += 1

    def merged(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """``data`` merged pair by pair, until no pair merges or ``down_to`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > down_to:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], _NEVER), i) for i in range(len(parts) - 1))
            if rank == _NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: bytes, end: int) -> list[tuple[bytes, int]]:
        """What stands at the first (0) or last (-1) place of a token while it is merged, with the rank that made it."""
        found = self.edges.get((token, end))
        if found is None:
            found = [(token, self.ranks[token])]
            while len(found[-1][0]) > 1:
                part = self.merged(found[-1][0], 2)[end]
                found.append((part, self.ranks[part]))
            found.reverse()
            self.edges[token, end] = found
        return found

    def adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether no merge reaches from one token into the other while both are made."""
        a, b, i, j = self._edge(left, -1), self._edge(right, 0), 0, 0
        while True:
            next_left = a[i + 1][1] if i + 1 < len(a) else _NEVER
            next_right = b[j + 1][1] if j + 1 < len(b) else _NEVER
            across = self.ranks.get(a[i][0] + b[j][0], _NEVER)
            # Of equal merges the leftmost goes first: one inside the left token, then this one.
            if across < next_left and across <= next_right and across < _NEVER:
                return False
            if next_left == next_right == _NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        ids: list[int] = []
        state, last = self.states[b""], [b""]  # the last token before every place that isn't certain yet
        for start in range(0, len(data), LOOKAHEAD):
            if start:
                certain = self._certain(state, last)
                ids += self._ids(last[:certain + 1])
                last = last[certain:]
            for byte in data[start:start + LOOKAHEAD]:
                state, tokens = state[byte]
                for size, token, follows in tokens:
                    if follows[last[-size]]:
                        last.append(token)
                        break
        return ids + self._ids(last)

    def _certain(self, state: State, last: list[bytes]) -> int:
        """The latest place where a token ends whatever the text goes on with."""
        live = {len(last) - 1 - k for k in range(len(state.name) + 1) if state.name[len(state.name) - k:] in self.beginnings}
        while len(live) > 1:
            latest = max(live)
            live.remove(latest)
            live.add(latest - len(last[latest]))
        return live.pop()

    def _ids(self, last: list[bytes]) -> list[int]:
        """Ids of the tokens that lead to the last place."""
        ids, place = [], len(last) - 1
        while place > 0:
            ids.append(self.ranks[last[place]])
            place -= len(last[place])
        return ids[::-1]


class Lanes:
    """An encoder's transducer for many short words at once.

    States and moves that words have met are numbered and kept in arrays.
    Answers about neighbours lie in a table with one place for several pairs;
    a pair that lost its place is asked for again.
    """

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.tokens = {i: token for token, i in encoder.ranks.items()} | {-1: b""}
        self.states, self.numbers = [encoder.states[b""]], {b"": 0}
        self.moves = np.zeros((len(encoder.beginnings), 256), np.int32)  # 0: not met yet
        self.targets, self.firsts = np.zeros(1, np.int32), np.zeros(1, np.int32)
        self.endings, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.pairs, self.fitting = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def meet(self, moves: list[int]) -> None:
        """Number new moves, each given as 256 times its state plus its byte."""
        targets, firsts, endings, sizes = [], [], [], []
        for number, move in enumerate(moves, len(self.targets)):
            state, tokens = self.states[move >> 8][move & 255]
            if state.name not in self.numbers:
                self.numbers[state.name] = len(self.states)
                self.states.append(state)
            self.moves[move >> 8, move & 255] = number
            targets.append(self.numbers[state.name])
            firsts.append(len(self.endings) + len(endings))
            endings += [self.encoder.ranks[token] for _, token, _ in tokens]
            sizes += [size for size, _, _ in tokens]
        self.targets, self.firsts, self.endings, self.sizes = (
            np.concatenate([old, np.array(new, np.int32)]) for old, new in
            ((self.targets, targets), (self.firsts, firsts), (self.endings, endings), (self.sizes, sizes)))

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each token of ``right`` may follow the one of ``left``; -1 is the start of a word."""
        pairs = (left.astype(np.int64) + 1 << 32) + right
        places = (pairs ^ pairs >> 32) * 0x9E3779B1 >> 12 & len(self.pairs) - 1
        fits = self.fitting[places]
        new = np.flatnonzero(self.pairs[places] != pairs)
        if len(new):
            asked, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            follows = self.encoder.neighbours
            answers = np.array([follows[self.tokens[b]][self.tokens[a]] for a, b in zip(
                left[new[first]].tolist(), right[new[first]].tolist())], bool)
            fits[new] = answers[back]
            # One after the other, so that a place never has the answer of another pair.
            for place, pair, answer in zip(places[new[first]].tolist(), asked.tolist(), answers.tolist()):
                self.pairs[place], self.fitting[place] = pair, answer
        return fits

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        data, starts = np.frombuffer(b"".join(words), np.uint8), (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        live = len(words) - np.cumsum(np.bincount(lengths, minlength=longest + 1))  # words longer than so many bytes
        last = np.empty((longest + 1, len(words)), np.int32)  # the token that ends at a place, and its size
        size = np.empty((longest + 1, len(words)), np.int32)
        last[0], state = -1, np.zeros(len(words), np.int32)
        for place in range(1, longest + 1):
            n = live[place - 1]
            state, byte = state[:n], data[starts[:n] + place - 1]
            move = self.moves[state, byte]
            if not move.all():
                new = move == 0
                self.meet(np.unique(state[new].astype(np.int64) * 256 + byte[new]).tolist())
                move = self.moves[state, byte]
            state, ending, undecided = self.targets[move], self.firsts[move], np.arange(n)
            while len(undecided):
                token, width = self.endings[ending], self.sizes[ending]
                fits = self.fit(last[place - width, undecided], token)
                decided = undecided[fits]
                last[place, decided], size[place, decided] = token[fits], width[fits]
                undecided, ending = undecided[~fits], ending[~fits] + 1
        # A word that is a token stays whole, even if merging doesn't make it.
        whole = np.fromiter((self.encoder.ranks.get(word, -1) for word in words), np.int32, len(words))[order]
        place, lane = lengths[order], np.arange(len(words))
        known = np.flatnonzero(whole >= 0)
        last[place[known], known], size[place[known], known] = whole[known], place[known]
        counts, steps = np.zeros(len(words), np.int64), []
        while len(lane := lane[place > 0]):
            place = place[place > 0]
            steps.append((order[lane], last[place, lane]))
            counts[order[lane]] += 1
            place = place - size[place, lane]
        ends = np.cumsum(counts)
        ids = np.empty(counts.sum(), np.int32)
        for back, (word, token) in enumerate(steps, 1):
            ids[ends[word] - back] = token
        return ids, ends


class StreamDecoder:
    """Text of token ids that arrive bit by bit.

    A character whose bytes are spread over several tokens comes with the last
    of them. Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def end(self) -> str:
        """What is left of a text that stops inside a character; the next text may begin."""
        return self.characters.decode(b"", True)


def word_chunks(text: str) -> list[str]:
    """The text in parts, cut before every space that stands between a non-blank character and another one.

    Tokenizers that keep a word together with the space before it give the
    same tokens for the parts as for the whole. Most parts are single words, so
    their tokens can be remembered. A text of blanks alone is one part.
    """
    if _UNEVEN.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Ranks from the content of a file with a base64 token and its rank on every line."""
    return {codecs.decode(token, "base64"): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def _lanes(ranks: bytes) -> Lanes:
    return Lanes(Encoder(parse_ranks(ranks)))


def _portions(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The texts' chunks, in portions of some ``TOGETHER`` characters."""
    portion, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        portion.append(word_chunks(text))
        size += len(text)
        if size >= TOGETHER:
            yield portion
            portion, size = [], 0
    yield portion


def _chunk_ids(chunks: list[str], lanes: Lanes, match: regex.Pattern) -> Iterator[tuple[str, bytes]]:
    """Every chunk with its ids, as the bytes of 32-bit integers."""
    short, words, ends = [], [], [0]
    for chunk in chunks:
        if len(chunk) > SHORT:
            yield chunk, array("i", [i for part in match.findall(chunk) for i in lanes.encoder.encode(part.encode())]).tobytes()
        else:
            short.append(chunk)
            words += match.findall(chunk)
            ends.append(len(words))
    ids, stops = lanes.encode([word.encode() for word in words])
    data, cuts = ids.tobytes(), (4 * np.concatenate([[0], stops])[ends]).tolist()
    for chunk, start, stop in zip(short, cuts, cuts[1:]):
        yield chunk, data[start:stop]


def _encoded(batches: Iterator[pa.Array], ranks: bytes, pattern: str) -> Iterator[pa.ListArray]:
    match, lanes = regex.compile(pattern), _lanes(ranks)
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}
    for batch in batches:
        found, sizes = [], [0]
        for portion in _portions(batch):
            if len(known) > REMEMBERED:
                known, older = {}, known
            new = set().union(*portion).difference(known)
            again = new.intersection(older)
            known.update((chunk, older[chunk]) for chunk in again)
            known.update(_chunk_ids(list(new - again), lanes, match))
            for chunks in portion:
                found.append(b"".join(map(known.__getitem__, chunks)))
                sizes.append(len(found[-1]) // 4)
        yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _decoded(batches: Iterator[pa.Array], ranks: bytes) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Every batch of ids with its texts."""
    stream = StreamDecoder({i: token for token, i in parse_ranks(ranks).items()})
    for batch in batches:
        yield batch, pa.array([_text(stream, row.values) for row in batch], pa.string())


def _text(stream: StreamDecoder, ids: pa.Array | None) -> str | None:
    if ids is None:
        return None
    try:
        return stream.feed(ids.to_numpy().tolist()) + stream.end()
    except KeyError:
        stream.end()
        return None


def encoded(text: Column, ranks: bytes, pattern: str = WORDS) -> Column:
    """Token ids of a text as an array; a null or empty text has none.

    ``pattern`` cuts the text, and every match is encoded by itself. It must not
    match a blank after a non-blank character. ``ranks`` is the content of a rank
    file. Text that looks like a special token is encoded like any other.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(batches, ranks, pattern)

    return encode(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """Text of an array of token ids. A null array gives null, as does an id that the vocabulary lacks."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in _decoded(batches, ranks):
            yield texts

    return decode(ids)


def round_trip(text: Column, ranks: bytes, pattern: str = WORDS) -> Column:
    """``ids`` of a text and the ``text`` that they decode to, by one set of Python workers."""
    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pair in _decoded(_encoded(batches, ranks, pattern), ranks):
            yield pa.StructArray.from_arrays(pair, ["ids", "text"])

    return both(text)
