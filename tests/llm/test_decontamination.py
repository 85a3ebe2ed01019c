import random

from journey_attribution.llm import decontamination


def test_whole_and_edited_items_are_found(spark, documents, prose):
    items = [(k, prose(40, 100 + k)) for k in range(10)]
    benchmark = spark.createDataFrame([*items, items[0], (50, None), (51, "too short"), (None, items[1][1])],
                                      "item_id long, text string")
    rng = random.Random(8)

    def edited(text):
        words = text.split()
        for k in rng.sample(range(len(words)), 5):
            words[k] = rng.choice(["", "new", "two words"])
        return " ".join(words)

    texts = [f"{prose(30, k)}. {edited(item).title()} {prose(30, 50 + k)}" for k, item in items]
    texts += [prose(200, 300 + k) for k in range(20)] + [None, "", items[3][1]]
    found = decontamination.benchmark_copies(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((k, k) for k, _ in items), (32, 3)]
    for r in found:
        assert 0.5 <= r.score <= 1
        assert len(texts[r.doc_id][r.start:r.start + r.length].split()) >= 30
    assert next(r for r in found if r.doc_id == 32).score == 1


def test_copies_without_the_rare_words_are_found(spark, documents):
    # Made-up words; every fourth one of the item is rare, and the copy has others in their place.
    common = [f"common{k}" for k in range(30)]
    item, copy = ([f"{kind}{k}" if k % 4 == 3 else common[k - k // 4] for k in range(40)] for kind in ("rare", "new"))
    rng = random.Random(3)
    texts = [" ".join(copy), *(" ".join(rng.sample(common, 30)) for _ in range(50))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.benchmark_copies(documents(texts), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 7)]


def test_blocks_of_items_and_empty_tables(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 2)
    items = [(k, prose(20, k)) for k in range(5)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_copies(documents([(9, " ".join(t for _, t in items)), (9, None)]), benchmark)
    assert sorted(r.item_id for r in found.collect()) == list(range(5))
    assert decontamination.benchmark_copies(documents([]), benchmark).count() == 0
    assert decontamination.benchmark_copies(documents(["a b c d"]), benchmark.limit(0)).count() == 0
