"""Compress vectors to short codes: one codebook entry for each part of a vector.

The codebooks come from a few rounds of Lloyd's method in whole numbers.  Each block
of vectors has a cover tree for every part, built once and stored.  In a round, a
node whose points must all be nearest to the same entry, by the triangle
inequality, is assigned as a whole, and cumulative sums give what its points add to
that entry.  Only the points of leaves that stay in doubt are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import bound_batches, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS = 256  # whole numbers for each unit of a component
LARGEST = 1 << 23  # so that squared distances are exact in double precision
BLOCK_ROWS = 2048
LEAF_POINTS = 8
SLACK = 1e-6  # over the rounding error of square roots
START, END, CHILD, CHILDREN, RADIUS, CENTRE = range(6)


@dataclass
class CoverTree:
    """Points in an order where those of each node stand together.

    A row of ``nodes`` holds the first place and the end of its points, its first
    child, the number of children, the squared distance of its farthest point, and
    the centre, which is one of its points.  Children of a node are centred within
    half its reach, and farther apart from each other than that.
    """

    order: np.ndarray
    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_POINTS) -> CoverTree:
        n = len(points)
        order = np.arange(n)
        farthest = int(((points - points[0]) ** 2).sum(axis=1).max())
        nodes = np.array([[0, n, 0, 0, farthest, *points[0]]], dtype=np.int64)
        reach, active = 1 << (farthest.bit_length() + 1) // 2, np.zeros(1, dtype=np.int64)
        while True:
            active = active[(nodes[active, RADIUS] > 0) & (nodes[active, END] - nodes[active, START] > leaf_points)]
            if not len(active):
                return cls(order, points[order], nodes)
            reach //= 2
            wide = nodes[active, RADIUS] > reach * reach
            parents, active = active[wide], active[~wide]
            if len(parents):
                made = cls._divide(points, order, nodes[parents], reach)
                counts = np.bincount(made[:, -1])
                nodes[parents, CHILD] = len(nodes) + np.r_[0, np.cumsum(counts)[:-1]]
                nodes[parents, CHILDREN] = counts
                active = np.r_[active, len(nodes) + np.arange(len(made))]
                nodes = np.concatenate([nodes, made[:, :-1]])

    @staticmethod
    def _divide(points: np.ndarray, order: np.ndarray, parents: np.ndarray, reach: int) -> np.ndarray:
        """Cover the points of each parent by centres, the parent's own first, and sort
        ``order`` by them.  Returns the new nodes, with the parent's number last."""
        sizes = parents[:, END] - parents[:, START]
        parent = np.repeat(np.arange(len(parents)), sizes)
        place = np.arange(len(parent)) + np.repeat(parents[:, START] - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        own = points[order[place]]
        child, away = np.zeros(len(own), dtype=np.int64), np.zeros(len(own), dtype=np.int64)
        centres, waiting, k = parents[:, CENTRE:].copy(), np.arange(len(own)), 0
        while len(waiting):
            if k:
                at = waiting[np.r_[True, parent[waiting[1:]] != parent[waiting[:-1]]]]
                centres[parent[at]] = own[at]
            distance = ((own[waiting] - centres[parent[waiting]]) ** 2).sum(axis=1)
            near = distance <= reach * reach
            child[waiting[near]], away[waiting[near]] = k, distance[near]
            waiting, k = waiting[~near], k + 1
        by = np.lexsort((away, child, parent))  # a centre comes first, being at distance 0
        order[place] = order[place][by]
        parent, child, away, own = parent[by], child[by], away[by], own[by]
        first = np.flatnonzero(np.r_[True, (parent[1:] != parent[:-1]) | (child[1:] != child[:-1])])
        end = np.r_[first[1:], len(own)]
        none = np.zeros(len(first), dtype=np.int64)
        return np.column_stack([place[first], place[end - 1] + 1, none, none, away[end - 1], own[first], parent[first]])

    def assign(self, entries: np.ndarray) -> np.ndarray:
        """The nearest entry of each point in the tree's order; ties go to the lower index."""
        found = np.zeros(len(self.points), dtype=np.int64)
        active = np.zeros(1, dtype=np.int64)
        while len(active):
            nodes = self.nodes[active]
            squares = _squared_distances(nodes[:, CENTRE:], entries)
            best = squares.argmin(axis=1)
            distance = np.sqrt(squares)
            nearest = distance[np.arange(len(best)), best]
            distance[np.arange(len(best)), best] = np.inf
            sure = (distance.min(axis=1) - nearest > 2 * np.sqrt(nodes[:, RADIUS]) + SLACK) | (nodes[:, RADIUS] == 0)
            _fill(found, nodes[sure], best[sure])
            doubtful = nodes[~sure]
            leaves = doubtful[doubtful[:, CHILDREN] == 0]
            places = _ranges(leaves[:, START], leaves[:, END])
            found[places] = _squared_distances(self.points[places], entries).argmin(axis=1) if len(places) else 0
            inner = doubtful[doubtful[:, CHILDREN] > 0]
            active = _ranges(inner[:, CHILD], inner[:, CHILD] + inner[:, CHILDREN])
        return found

    def sums(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many points go to each entry, and their sums."""
        found = self.assign(entries)
        until = np.concatenate([np.zeros((1, self.points.shape[1]), dtype=np.int64), np.cumsum(self.points, axis=0)])
        cuts = np.r_[0, np.flatnonzero(found[1:] != found[:-1]) + 1, len(found)]
        sums = np.zeros(entries.shape, dtype=np.int64)
        np.add.at(sums, found[cuts[:-1]], until[cuts[1:]] - until[cuts[:-1]])
        return np.bincount(found, minlength=len(entries)), sums


def _squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact, since all numbers are whole and small enough for double precision."""
    p, e = points.astype(np.float64), entries.astype(np.float64)
    return (p * p).sum(axis=1)[:, None] - 2 * (p @ e.T) + (e * e).sum(axis=1)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]][: len(sizes)], sizes)


def _fill(found: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> None:
    found[_ranges(nodes[:, START], nodes[:, END])] = np.repeat(values, nodes[:, END] - nodes[:, START])


def whole_numbers(vectors: list, width: int) -> np.ndarray:
    """Vectors as rows of ``PARTS`` parts of ``width`` whole numbers."""
    rows = np.zeros((len(vectors), PARTS * width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return np.clip(np.floor(rows * STEPS), -LARGEST, LARGEST).astype(np.int64).reshape(len(rows), PARTS, width)


def _forests(width: int, block_rows: int):
    """Blocks of vectors, each with the tree of every part."""

    def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        parts = whole_numbers(table["embedding"].to_numpy(), width)
        trees = [CoverTree.build(parts[:, p]) for p in range(PARTS)]
        columns = {name: pa.ListArray.from_arrays([0, len(table)], table[name].chunk(0)) for name in ("vec_id", "label")}
        for name, kind in (("order", np.int32), ("points", np.int32), ("nodes", np.int64)):
            columns[name] = pa.array([[getattr(t, name).astype(kind).tobytes() for t in trees]], pa.list_(pa.binary()))
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                piece = batch.slice(at, block_rows)
                if n + piece.num_rows > block_rows:
                    yield block(held)
                    held, n = [], 0
                held.append(piece)
                n += piece.num_rows
        if n:
            yield block(held)

    return run


def _trees(batch: pa.RecordBatch, row: int, width: int) -> Iterator[CoverTree]:
    order, points, nodes = (batch.column(c)[row].as_py() for c in ("order", "points", "nodes"))
    for o, p, m in zip(order, points, nodes, strict=True):
        yield CoverTree(
            np.frombuffer(o, dtype=np.int32), np.frombuffer(p, dtype=np.int32).reshape(-1, width).astype(np.int64),
            np.frombuffer(m, dtype=np.int64).reshape(-1, CENTRE + width),
        )


def _next_books(forests: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replace each entry by the rounded-down mean of its parts; unused ones stay."""
    width = books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], dtype=np.int64), np.zeros(books.shape, dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                for part, tree in enumerate(_trees(batch, row, width)):
                    n, added = tree.sums(books[part])
                    counts[part] += n
                    sums[part] += added
        part, entry = np.nonzero(counts)
        place = np.arange(width)
        yield pa.RecordBatch.from_pydict({
            "part": np.repeat(part, width), "entry": np.repeat(entry, width), "place": np.tile(place, len(part)),
            "n": np.repeat(counts[part, entry], width), "total": sums[part, entry].ravel(),
        })

    found = forests.select("order", "points", "nodes").mapInArrow(run, "part long, entry long, place long, n long, total long")
    found = found.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    new = books.copy()
    for r in found.collect():  # as many rows as the codebooks have numbers
        new[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    return new


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, number).

    The codes are ``vec_id``, ``label``, ``code`` (the indexes of the nearest entries,
    two hex digits each) and ``error`` (their squared distances, summed).  Vectors that
    are null or hold null or non-finite numbers are left out; repeated rows stay.
    Components become floor(256 * x), and those outside +-32,768 count as that.  Vectors
    shorter than the longest, rounded up to a multiple of 16, are filled up with zeros.
    The codebooks start from the vectors with the smallest ids; without vectors they
    are empty.
    """
    bound_batches(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)))
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    first = [r["embedding"] for r in rows.orderBy("vec_id", "embedding").limit(entries).collect()]
    books = whole_numbers(first, width).transpose(1, 0, 2)
    kept = "order array<binary>, points array<binary>, nodes array<binary>"
    label = rows.schema["label"].dataType.simpleString()
    forests = stored(rows.mapInArrow(_forests(width, block_rows), f"vec_id array<bigint>, label array<{label}>, {kept}"), "vector_forests")
    for _ in range(rounds if first else 0):
        books = _next_books(forests, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, labels = (batch.column(c)[row].values for c in ("vec_id", "label"))
                codes, error = np.zeros((len(ids), PARTS), dtype=np.uint8), np.zeros(len(ids), dtype=np.int64)
                for part, tree in enumerate(_trees(batch, row, width)):
                    found = tree.assign(books[part])
                    codes[tree.order, part] = found
                    error[tree.order] += ((tree.points - books[part][found]) ** 2).sum(axis=1)
                text = codes.tobytes().hex()
                size = 2 * PARTS
                code = [text[i : i + size] for i in range(0, len(text), size)]
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(code, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])

    return forests.mapInArrow(encode, f"vec_id bigint, label {label}, code string, error bigint"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the errors summed over equal labels, null ones together."""
    codes = stored(codes, "vector_codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
