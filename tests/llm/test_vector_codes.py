import math
import random

import numpy as np
import pytest

from journey_attribution.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_products_are_exact():
    rng = np.random.default_rng(13)
    for largest in (3, 2 ** 11, 2 ** 24, 2 ** 25, 2 ** 28):
        width = int(rng.integers(1, 40))
        a, b = rng.integers(-largest, largest + 1, (5, width)), rng.integers(-largest, largest + 1, (6, width))
        assert vector_codes.dot_products(a, b).tolist() == [[sum(x * y for x, y in zip(r, s)) for s in b.tolist()] for r in a.tolist()]


def plainly(vectors, parts, entries, rounds):
    """Codebooks and codes by loops over Python integers."""
    whole = [[math.floor(1024 * x) for x in v] for _, v in sorted(vectors)]
    width = len(whole[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut:
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for m, entry in zip(members, book)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    return books, {i: ([k for _, k in f], sum(d for d, _ in f)) for (i, _), f in zip(sorted(vectors), found)}


def test_codes_against_loops(spark):
    rng = random.Random(5)
    vectors = [(i, [np.float32(rng.choice([rng.gauss(0, 1), 0.5, -0.5])).item() for _ in range(8)]) for i in range(120)]
    vectors += [(200 + i, vectors[i][1]) for i in range(30)]  # repeated vectors lead to ties
    odd = [(-1, None, 1), (-2, [None] * 8, 1), (-3, [math.nan] * 8, 1), (-4, [math.inf] * 8, 1), (-5, [], 1)]
    table = spark.createDataFrame([(i, v, i % 3) for i, v in vectors] + odd, SCHEMA).repartition(7)
    books = vector_codes.fit_codebooks(table, parts=4, entries=16, rounds=3)
    want_books, want = plainly(vectors, 4, 16, 3)
    assert books.entries.tolist() == want_books
    rows = vector_codes.with_codes(table, books).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == want and len(rows) == len(vectors)


def test_few_unnamed_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], None), (7, [3.0, 4.0], 1), (7, [3.0, 4.0], 1)], SCHEMA)
    books = vector_codes.fit_codebooks(table, parts=2)
    assert books.entries.shape == (2, 3, 1)
    assert [(r.code, r.error) for r in vector_codes.with_codes(table, books).orderBy("vec_id").collect()] == [([2, 2], 0), ([0, 0], 0), ([0, 0], 0)]
    empty = table.where("false")
    assert vector_codes.with_codes(empty, vector_codes.fit_codebooks(empty)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(table, parts=4)
