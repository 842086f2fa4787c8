import hashlib
import os

import numpy as np

from ledgerlens.llm import jobs
from ledgerlens.llm.vector_codes import CoverTree, compress_vectors, with_label_errors


def lloyd(rows, parts=16, entries=64, rounds=2):
    """Codes and codebooks by comparing every part with every entry; ``rows`` by id."""
    data = np.floor(np.array([v for _, v in rows], dtype=float) * 256).astype(int)
    data = data.reshape(len(rows), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        away = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for e in range(books.shape[1]):
                    own = data[codes[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(axis=0) // len(own)
    return codes, away.min(axis=2).sum(axis=1), books


def test_codes_equal_brute_force(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = [r for r in spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").collect() if r["embedding"] is not None]
    rows = [r for r in rows if all(x is not None and np.isfinite(x) for x in r["embedding"])]
    codes, errors, books = lloyd([(r["vec_id"], r["embedding"]) for r in rows])
    by_label = {}
    for r, e in zip(rows, errors, strict=True):
        by_label[r["label"]] = by_label.get(r["label"], 0) + e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = jobs.compressed_vectors(spark, tables).orderBy("vec_id").collect()
    expected = [(r["vec_id"], bytes(c.tolist()).hex(), e, by_label[r["label"]], digest) for r, c, e in zip(rows, codes, errors, strict=True)]
    assert [tuple(r) for r in found] == expected


def test_trees_assign_as_comparing_all_does():
    random = np.random.default_rng(3)
    for k in range(60):
        points = np.floor(random.normal(0, [2, 40, 4000][k % 3], (random.integers(1, 900), 1 + k % 4))).astype(np.int64)
        entries = np.floor(random.normal(0, [2, 40, 4000][k % 3], (random.integers(1, 64), 1 + k % 4))).astype(np.int64)
        tree = CoverTree.build(points)
        assert sorted(tree.order) == list(range(len(points))) and (tree.points == points[tree.order]).all()
        nearest = ((tree.points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        assert (tree.assign(entries) == nearest).all()
        counts, sums = tree.sums(entries)
        assert (counts == np.bincount(nearest, minlength=len(entries))).all()
        assert all((sums[e] == tree.points[nearest == e].sum(axis=0)).all() for e in range(len(entries)))
        for start, end, child, children, radius, *centre in tree.nodes:
            assert ((tree.points[start:end] - centre) ** 2).sum(axis=1).max() == radius
            if children:
                below = tree.nodes[child : child + children]
                assert below[0, 0] == start and below[-1, 1] == end and (below[1:, 0] == below[:-1, 1]).all()


def test_most_points_are_assigned_without_comparison(monkeypatch):
    from ledgerlens.llm import vector_codes

    random = np.random.default_rng(4)
    entries = random.integers(-5000, 5000, (20, 4))
    points = entries[random.integers(0, 20, 4000)] + random.integers(-30, 30, (4000, 4))
    compared = []
    measure = vector_codes._squared_distances
    monkeypatch.setattr(vector_codes, "_squared_distances", lambda p, e: compared.append(len(p)) or measure(p, e))
    CoverTree.build(points).assign(entries)
    assert sum(compared) < 400


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, 1), (2, [nan, 1.0], 1), (3, [inf], 1), (4, [1.0, None], 1), (5, [0.5, -0.5], None), (6, [], 2), (7, [1e300], None), (8, [0.5, -0.5], 2), (8, [0.5, -0.5], 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    codes, books = compress_vectors(vectors)
    found = with_label_errors(codes).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in found] == [5, 6, 7, 8, 8]
    assert {r["error"] for r in found} == {0} and found[0]["code"] == found[3]["code"] == found[4]["code"]
    assert books.shape == (16, 5, 1)
    empty, books = compress_vectors(vectors.where("vec_id = 1"))
    assert with_label_errors(empty).count() == 0 and books.size == 0
