import os
import random

import regex
import tiktoken
from pyspark.sql import functions as F

from journey_attribution.llm import byte_pairs


def trained(rng, letters, merges):
    """Ranks as training makes them: every new token joins the two commonest neighbours."""
    ranks = {bytes([b]): b for b in range(256)}
    words = [[bytes([b]) for b in rng.choices(letters, k=rng.randint(3, 30))] for _ in range(20)]
    for _ in range(merges):
        pairs = [pair for word in words for pair in zip(word, word[1:])]
        a, b = max(pairs, key=lambda pair: (pairs.count(pair), pair), default=(b"", b""))
        if a + b in ranks or not a:
            break
        ranks[a + b] = len(ranks)
        for word in words:
            i = 0
            while i < len(word) - 1:
                if word[i:i + 2] == [a, b]:
                    word[i:i + 2] = [a + b]
                i += 1
    return ranks


def test_encoder_equals_plain_merging():
    rng = random.Random(11)
    for letters in (b"ab", b"abc", b"abcde") * 15:
        ranks = trained(rng, letters, rng.randint(2, 30))
        encoder = byte_pairs.Encoder(ranks)
        for _ in range(40):
            data = bytes(rng.choices(b"abcdef", k=rng.randint(1, 40)))
            assert encoder.encode(data) == [ranks[t] for t in encoder.merged(data)], (ranks, data)


def test_words_side_by_side_equal_single_ones():
    rng = random.Random(12)
    for letters in (b"ab", b"abc", b"abcde") * 10:
        # The last token is one that merging never makes.
        ranks = trained(rng, letters, rng.randint(2, 30))
        ranks[b"fafbfc"] = len(ranks)
        lanes = byte_pairs.Lanes(byte_pairs.Encoder(ranks))
        lanes.pairs, lanes.fitting = lanes.pairs[:4], lanes.fitting[:4]
        for count in (0, 1, 200):
            words = [bytes(rng.choices(b"abcdef", k=rng.randint(0, 40))) for _ in range(count)] + [b"fafbfc", b"", b"fafbfca"]
            ids, ends = lanes.encode(words)
            assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [lanes.encoder.encode(w) for w in words]


def test_long_texts_and_little_memory_change_nothing(monkeypatch):
    ranks = trained(random.Random(1), b"abc", 30)
    texts = [bytes(random.Random(k).choices(b"abc", k=300)) for k in range(20)]
    whole = [byte_pairs.Encoder(ranks).encode(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "MOST_NEIGHBOURS", 10)
    monkeypatch.setattr(byte_pairs, "LOOKAHEAD", 7)
    encoder = byte_pairs.Encoder(ranks)
    assert [encoder.encode(t) for t in texts] == whole == [[ranks[t] for t in encoder.merged(text)] for text in texts]


def test_tokens_decode_as_they_arrive():
    stream = byte_pairs.StreamDecoder({b: bytes([b]) for b in range(256)})
    assert [stream.feed([b]) for b in "aé€🎉".encode()] == ["a", "", "é", "", "", "€", "", "", "", "🎉"]
    # Bytes that are no text, made up for the test.
    assert stream.feed(b"\xff\xe2\x82") + stream.end() == "��"
    assert stream.feed(b"ok") + stream.end() == "ok"


def test_round_trip_of_texts(spark, documents, prose):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    texts = [prose(300, 1), "It's  12\n o'clock!! \t", "ÉTÉ 日本 🎉🎉", "", None, "x" * 100_000, " ", "<|endoftext|> a", "\x1c a\x85 b\xa0 c"]
    library = tiktoken.Encoding("test", pat_str=byte_pairs.WORDS, mergeable_ranks=byte_pairs.parse_ranks(ranks), special_tokens={})
    rows = (documents([*enumerate(texts), (0, texts[0])]).withColumn("ids", byte_pairs.encoded(F.col("text"), ranks))
            .withColumn("again", byte_pairs.decoded(F.col("ids"), ranks))
            .withColumn("both", byte_pairs.round_trip(F.col("text"), ranks)).collect())
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.again == (row.text or "")
        assert tuple(row.both) == (row.ids, row.again)
    assert documents([]).select(byte_pairs.encoded(F.col("text"), ranks)).count() == 0
    unknown = spark.createDataFrame([([5_000_000],), (None,)], "ids array<int>")
    assert [r[0] for r in unknown.select(byte_pairs.decoded(F.col("ids"), ranks)).collect()] == [None, None]


def test_chunks_are_cut_before_words_only():
    assert byte_pairs.word_chunks("a bc  d\n e ") == ["a", " bc", "  d\n e "]
    assert byte_pairs.word_chunks("a bc d") == ["a", " bc", " d"]
    for text in ("", " ", " a", "a ", "a \n b c"):
        chunks = byte_pairs.word_chunks(text)
        assert "".join(chunks) == text
        words = regex.compile(byte_pairs.WORDS)
        assert [w for c in chunks for w in words.findall(c)] == words.findall(text)
