"""The join against all pairs compared one by one."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from journey_attribution.llm import ngram_join


def ngrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words)} if 0 < len(words) < 5 else set(zip(*(words[k:] for k in range(5))))


def components(texts):
    sets = {i: ngrams(t) for i, t in texts}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [256, 3])
def test_same_groups_as_all_pairs(documents, prose, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rng = random.Random(1)
    texts = []
    for family in range(6):
        words = prose(rng.choice([30, 80, 200]), family).split()
        for _ in range(7):
            copy = words[:]
            for _ in range(rng.randint(0, len(words) // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d e f", "É b", "é b", prose(4000, 99)]
    texts = list(enumerate(texts))
    rng.shuffle(texts)
    found = ngram_join.similar_documents(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(texts)


def test_repeated_missing_and_no_ids(documents, prose):
    text = prose(40, 1)
    found = ngram_join.similar_documents(documents([(7, text), (7, text), (None, text), (9, text), (8, "")])).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in found) == [
        (-1, 36, None), (7, 36, 7), (7, 36, 7), (8, 0, 8), (9, 36, 7)]
    assert ngram_join.similar_documents(documents([])).count() == 0


def test_tree_links_equal_plain_overlaps():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 30, rng.integers(1, 25))) for _ in range(60)]
    sizes = np.array([len(s) + rng.integers(0, 3) for s in sets])
    found = defaultdict(set)
    for k, probes in ngram_join.tree_links(sets, sizes, sets, sizes, 80):
        found[k] |= set(probes.tolist())
    for a, s in enumerate(sets):
        assert found[a] == {b for b, t in enumerate(sets)
                            if 180 * len(np.intersect1d(s, t)) >= 80 * (sizes[a] + sizes[b])}
