"""Removal of repeated strings against a search through all earlier ones."""

import random

import pytest

from journey_attribution.llm import repeated_spans


def expected(texts):
    seen, result = set(), {}
    for i, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"x" * 100
            seen.add(data[p:p + 100])
        result[i] = bytes(c for c, g in zip(data, gone) if not g)
    return result


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_same_bytes_as_plain_search(documents, prose, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    rng = random.Random(3)
    shared = [prose(60, k) for k in range(3)]
    texts = [prose(20, 10 + k) + rng.choice(shared)[rng.randint(0, 90):] + prose(20, 50 + k) for k in range(40)]
    texts += [texts[0], texts[0] + "é" * 120, "ab " * 60, "aaaa" * 30, None, "", "short", "x" * 99, "x" * 99, "ü" * 51, "ü" * 50]
    texts = list(enumerate(texts))
    found = repeated_spans.without_repeats(documents(texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected(texts)
    for r in found:
        assert r.n_bytes == len(r.kept) + sum(s.length for s in r.removed)
        assert r.document.source == "made"


def test_cut_characters_and_repeated_ids(documents, prose):
    text = prose(40, 5)
    rows = [(1, text), (2, "é" + text + "é"), (3, "z"), (3, "z"), (None, text)]
    found = repeated_spans.without_repeats(documents(rows), as_text=True).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, text), (1, text), (2, "éé"), (3, "z"), (3, "z")]
    assert repeated_spans.without_repeats(documents([])).count() == 0
