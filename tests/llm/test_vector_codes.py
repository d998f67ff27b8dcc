import hashlib
import math
import os

import numpy as np
import pytest

from regimewatch.llm import vector_codes as codes


def expected(rows, parts=16, entries=64, rounds=2):
    """{vec_id: (code, error, label_error)} and all entries, in plain Python over (vec_id, vector, label)."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for _, v, _ in kept:
                held.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(held[k]) for c in zip(*held[k])] if k in held else e for k, e in enumerate(book)]
    found, errors = {}, {}
    for i, v, label in kept:
        best = [near(cut(v, p), books[p]) for p in range(parts)]
        found[i] = "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label
        errors[label] = errors.get(label, 0) + found[i][1]
    return {i: (c, e, errors[label]) for i, (c, e, label) in found.items()}, [x for book in books for e in book for x in e]


def test_search_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(1)
    for width, spread, entries in ((1, 3, 64), (4, 2, 64), (4, 500, 64), (2, 10, 5), (3, 1, 1)):
        book, part = rng.integers(-spread, spread + 1, (entries, width)), rng.integers(-2 * spread, 2 * spread + 1, (3000, width))
        every = codes.squared_distances(part[:, None], book[None])
        best, distance = codes.nearest_entries(part, book)
        assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()


@pytest.mark.parametrize("folder", ("sf0.01", "odd"))
def test_stored_embeddings(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want, entries = expected(rows)
    found = codes.coded_embeddings(spark, folder).collect()
    digest = hashlib.sha256(",".join(map(str, entries)).encode()).hexdigest()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == want
    assert {r.codebooks_sha256 for r in found} == {digest}


def test_rare_and_frequent_labels(spark):
    rows = [(k, 1 if k % 3 else None) for k in range(3000)] + [(k, k) for k in range(3000, 3100)]
    df = spark.createDataFrame(rows, "error long, label long")
    totals = {}
    for value, label in rows:
        totals[label] = totals.get(label, 0) + value
    found = codes.with_group_total(df, "label", "error", "total").collect()
    assert sorted((r.error, r.total) for r in found) == sorted((value, totals[label]) for value, label in rows)


def test_odd_vectors(spark):
    schema = "vec_id long, vector array<float>, code string"
    none = spark.createDataFrame([(1, None, "x"), (2, [None] * 16, "x"), (3, [float("nan")] * 16, "x")], schema)
    kept = codes.whole_vectors(none)
    books = codes.fit_codebooks(kept)
    assert books.entries.size == 0 and codes.encode(kept.drop("code"), books).count() == 0
    few = spark.createDataFrame([(1, [-0.001] * 32, "x"), (1, [-0.001] * 32, "x"), (2, [1.0] * 32, "x")], schema)
    found = codes.encode(few.drop("code"), codes.fit_codebooks(few)).collect()
    assert [(r.code, r.error) for r in found] == [("00" * 16, 0), ("00" * 16, 0), ("02" * 16, 0)]
    with pytest.raises(ValueError):
        codes.fit_codebooks(spark.createDataFrame([(1, [1.0] * 17, "x")], schema))
