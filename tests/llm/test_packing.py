import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from journey_attribution.llm import packing


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_chunks_give_the_library_ids(tokenizer_json):
    library, chunks = Tokenizer.from_str(tokenizer_json), packing.ChunkTokenizer(tokenizer_json)
    rng = random.Random(4)
    parts = [" ", " ", "\n", "\t", "a", "Cd", "'s", "'", " 12", ".", "é", " ", "　", "!!", "\r\n", "<|endoftext|>", "日本", "\x1c"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert chunks.ids(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_every_token_has_one_place(documents, prose, tokenizer_json):
    texts = [prose(random.Random(k).choice([3, 50, 400]), k) for k in range(60)] + [None, "", prose(3000, 1)]
    rows = packing.packed_documents(documents(texts), tokenizer_json).collect()
    library = Tokenizer.from_str(tokenizer_json)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[k], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in pieces[1:])
        at = 0
        for r in pieces:
            assert r.start == at and r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= sum(r.length for r in rows) / 1024 + 2


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_all_capacities_hold(rule):
    lengths = np.sort(np.random.default_rng(5).integers(1, 60, 500))[::-1]
    capacity = packing.Capacity(tokens=100, documents=4, attention=4000, rule=rule)
    number = packing.best_fit(lengths, capacity)
    assert np.bincount(number, lengths).max() <= 100
    assert np.bincount(number).max() <= 4
    assert np.bincount(number, lengths ** 2).max() <= 4000
    assert capacity.longest_piece() == 63


def test_repeated_rows_and_empty_table(documents, tokenizer_json):
    assert packing.packed_documents(documents([(1, "a"), (1, "a"), (None, "b")]), tokenizer_json).count() == 3
    assert packing.packed_documents(documents([]), tokenizer_json).count() == 0


def test_rows_without_ids_spread_over_all_groups(spark):
    rows = [(None, 0, 0, 100, 5)] * 400
    cut = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    found = packing.packed(cut, groups=4).collect()
    assert len(found) == 400
    sizes = np.bincount([r.sequence_id >> 32 for r in found], minlength=4)
    assert sizes.min() > 50
