import os
import tracemalloc
from collections import Counter

import pytest

from journey_attribution.llm import token_alignment
from journey_attribution.sources.store import TableStore


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def byte_by_byte(aligner, text):
    """Groups and links by looking at which two tokens hold every byte."""
    if not text:
        return [], []
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if not b"".join(aligner.a_bytes[i] for i in a) == b"".join(aligner.b_bytes[i] for i in b) == (" " + text).encode():
        return [], []
    owners = list(zip([k for k, i in enumerate(a) for _ in aligner.a_bytes[i]], [k for k, i in enumerate(b) for _ in aligner.b_bytes[i]]))
    groups = [(set(), set())]
    for here, after in zip(owners, [*owners[1:], (None, None)]):
        groups[-1][0].add(here[0])
        groups[-1][1].add(here[1])
        if here[0] != after[0] and here[1] != after[1]:
            groups.append((set(), set()))
    return ([([a[i] for i in sorted(x)], [b[j] for j in sorted(y)]) for x, y in groups[:-1]],
            sorted((a[i], b[j]) for i, j in set(owners)))


def test_alignment_and_counts(spark, documents, prose, tokenizers):
    texts = ["Hé 漢\n\x00x  a 🎉🎉é", "", None, "a▁b", "  x  y ", "<|endoftext|> <s> ﷽", " ", "x" * 20_000, *(prose(60, k) for k in range(5)),
             prose(60, 1)]
    aligner = token_alignment.Aligner(*tokenizers)
    want = {k: byte_by_byte(aligner, t) for k, t in enumerate(texts)}
    found = token_alignment.aligned(documents([*enumerate(texts), (4, texts[4])]), *tokenizers)
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        groups = [tuple([int(i) for i in side.split(",")] for side in g.split("|")) for g in row.groups.split(";") if g]
        assert (groups, sorted(zip(row.link_a, row.link_b))) == want[row.doc_id], texts[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))

    holders = Counter(pair for row in rows for pair in set(zip(row.link_a, row.link_b)))
    most = {}
    for (a, _), n in holders.items():
        most[a] = max(n, most.get(a, 0))
    store = TableStore(spark, f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/alignment")
    counted = token_alignment.with_pair_counts(spark.read.parquet(store.write("links", found.drop("groups")))).collect()
    assert len(counted) == len(rows)
    for row in counted:
        links = want[row.doc_id][1]
        assert row.count_sum == sum(holders[pair] for pair in links)
        assert row.n_best == sum(holders[pair] == most[pair[0]] for pair in links)


def test_blocks_change_nothing(spark, documents, prose, tokenizers):
    docs = documents([prose(50, k % 4) for k in range(40)]).repartition(5).checkpoint()
    found = token_alignment.aligned(docs, *tokenizers).drop("groups").checkpoint()
    whole = token_alignment.with_pair_counts(found.selectExpr("doc_id", "link_a", "link_b", "0L AS block"))
    split = token_alignment.with_pair_counts(found.selectExpr("doc_id", "link_a", "link_b", "doc_id % 7 AS block"))
    assert sorted(whole.collect()) == sorted(split.collect())


def test_packed_links_give_the_same_in_less_space(spark, documents, prose, tokenizers):
    docs = documents([*(prose(400, k % 30) for k in range(60)), "", None, "a▁b"]).coalesce(2).checkpoint()
    store = TableStore(spark, f"{spark.sparkContext.getConf().get('spark.checkpoint.dir')}/packed")
    rows, sizes = [], []
    for packed in (False, True):
        folder = store.write(f"links_{packed}", token_alignment.aligned(docs, *tokenizers, packed=packed).drop("groups"))
        stored = spark.read.parquet(folder)
        sizes.append(sum(os.path.getsize(name.removeprefix("file://")) for name in stored.inputFiles()))
        rows.append(sorted(token_alignment.with_pair_counts(stored).collect()))
    assert rows[0] == rows[1] and len(rows[0]) == 63
    assert sizes[1] < sizes[0] / 2


def test_new_words_take_little_memory(tokenizers):
    words = token_alignment.Words(token_alignment.Aligner(*tokenizers))
    text = " ".join(f"w{k * 7919:x}é" for k in range(20_000))
    tracemalloc.start()
    try:
        n_a = words.columns([text])[0].to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_a[0] > 20_000
    assert peak < 170 * len(text.encode())


def test_empty_table(documents, tokenizers):
    found = token_alignment.aligned(documents([]), *tokenizers)
    assert found.count() == 0
    assert token_alignment.with_pair_counts(found.drop("groups")).count() == 0
