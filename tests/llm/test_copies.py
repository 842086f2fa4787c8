import re

import numpy as np
import pytest

from ledgerlens.llm import fuse_filter, near_copies, near_vectors
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.exact_copies import exact_copies
from tests.llm.conftest import prose


def components(nodes, links):
    """Smallest reachable node of each, by repeated relabelling."""
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chain_star_and_ring(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components({x for link in links for x in link}, links)


def test_exact_copies(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").toPandas().fillna({"doc_id": -1})
    found = exact_copies(odd_docs).toPandas()
    bare = {d: re.sub(r"[\x20\x09-\x0D]", "", t or "") for d, t in zip(rows.doc_id, rows.text, strict=True)}
    assert len(found) == len(rows)
    for r in found[found.doc_id.notna()].itertuples():
        same = rows[[bare[d] == bare[r.doc_id] for d in rows.doc_id]]
        best = min(zip(same.doc_id, same.text, strict=True), key=lambda x: (-len(x[1] or ""), x[0]))
        assert (r.keep_id, r.group_size) == (best[0], len(same))
    assert found.groupby("text_sha256").kept.sum().eq(1).all()
    assert exact_copies(no_docs).count() == 0


def test_fuse_filter_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64))
    for n in (0, 1, 2, 7, len(keys) // 2):
        built = fuse_filter.build(keys[:n])
        assert fuse_filter.may_contain(built, keys[:n]).all()
        assert fuse_filter.may_contain(built, keys[n:]).mean() < 0.01


@pytest.mark.parametrize("crowd", [32, 2])  # with 2, most groups go through blocks
def test_near_copies_match_brute_force(spark, odd_docs, no_docs, monkeypatch, crowd):
    monkeypatch.setattr(near_copies, "LARGE_GROUP", crowd)
    monkeypatch.setattr(near_copies, "ROWS_PER_BLOCK", 4)
    texts = {}
    for i in range(60):  # ever more words of a common text change
        words = prose(i % 4 + 20, 80).split()
        for k in range(i // 4):
            words[(k * 17 + i) % 80] = f"new{i}"
        texts[1000 + i] = " ".join(words).upper() if i % 2 else "\n".join(words)
    more = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more)
    rows = docs.toPandas()
    sets = {}
    for d, t in zip(rows.doc_id, rows.text, strict=True):
        if d == d:
            w = (t or "").encode().lower().split()
            sets[int(d)] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_copies.near_copies(docs).toPandas()
    assert len(found) == len(rows)
    for r in found[found.doc_id.notna()].itertuples():
        assert (r.component_id, r.n_shingles) == (expected[r.doc_id], len(sets[r.doc_id]))
        assert r.kept == (r.doc_id == r.component_id)
    assert near_copies.near_copies(no_docs).count() == 0


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "ROWS_PER_BLOCK", 16)
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 8))
    vectors = [(i, [float(x) for x in centres[i % 6] + random.standard_normal(8) * 0.08], i % 2) for i in range(150)]
    vectors += [(200 + i, vectors[0][1], 0) for i in range(20)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8]
    vectors += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, vectors[0][1], None), (401, [1.0, 2.0], 0), (402, [2.0, 4.0], 0)]
    found = near_vectors.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).toPandas()
    good = [(i, np.array(v), y) for i, v, y in vectors if y is not None and i not in range(300, 306)]
    links = [
        (i, j) for i, v, y in good for j, w, z in good
        if i < j and y == z and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98
    ]
    expected = components([v[0] for v in vectors], links)
    assert dict(zip(found.vec_id, found.component_id, strict=True)) == expected
    assert dict(zip(found.vec_id, found.n_links, strict=True)) == {v[0]: sum(v[0] in x for x in links) for v in vectors}
