"""Quality scores by votes of the most similar labelled documents.

Texts become counts of hashed terms: their words, the shapes of their words
(capitals, digits, trailing symbols) and how much they repeat themselves.  A
truncated singular-value decomposition of a labelled sample gives the latent
dimensions.  The sample's vectors are sent to every task, which computes the
cosine of each document with all of them, block by block; the nearest vote with
their similarity as weight.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, labelled_sample, map_texts
from ledgerlens.llm.words import WordCodes

SAMPLE_ROWS = 4_000
TERMS = 4_096
DIMENSIONS = 64
NEIGHBOURS = 15
_LETTERS = re.compile(r"[^\W\d_]+")
_SHAPE = re.compile(r"(?P<A>[^\W\d_]+)|(?P<d>\d+)|(?P<s>(.)\4*)", re.S)


def shape(word: str) -> str:
    """Runs of letters as A (capitals only), Aa or a; digits as 9; symbols as they are."""
    found = []
    for m in _SHAPE.finditer(word):
        run = m.group()
        if m.lastgroup == "A" or run.isalpha():
            found.append(("A" if run.isupper() and len(run) > 1 else "Aa") if run[0].isupper() else "a")
        else:
            found.append("9" if run.isdigit() else run[:2])
    return "".join(found)


def _term(kind: str, value: str) -> int:
    return zlib.crc32(f"{kind}{value}".encode()) % TERMS


def _codes(words: list[str]) -> list[bytes]:
    return [
        np.array([_term("w", w) for w in _LETTERS.findall(word.lower())] + [_term("s", shape(word))], dtype=np.uint16).tobytes()
        for word in words
    ]


def _repetition(text: str) -> list[int]:
    """Terms for the shares of repeated words, repeated neighbours and repeated lines."""
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    same = sum(map(str.__eq__, words, words[1:])) / n
    shares = (len(set(words)) / n, same, len(set(lines)) / len(lines), min(n, 1000) / 1000)
    return [_term(f"r{k}", str(round(8 * s))) for k, s in enumerate(shares)]


def term_weights(texts: list[str], codes: WordCodes) -> np.ndarray:
    """A row for each text: one plus the logarithm of each term's count."""
    rows = np.zeros((len(texts), TERMS), dtype=np.float32)
    for row, text, terms in zip(rows, texts, codes(texts), strict=True):
        row += np.bincount(terms, minlength=TERMS)
        row[_repetition(text)] += 20
    return np.log1p(rows)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_basis(rows: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Term weights to latent dimensions, by a randomised decomposition."""
    rarity = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + 0.1
    weighted = _unit(rows * rarity)
    probe = np.random.default_rng(1).standard_normal((TERMS, dimensions + 16)).astype(np.float32)
    for _ in range(3):
        probe = np.linalg.qr(weighted.T @ (weighted @ probe))[0]
    _, _, right = np.linalg.svd(weighted @ probe, full_matrices=False)
    return rarity[:, None] * (probe @ right[:dimensions].T)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    """The share of label 1 among the nearest labelled vectors, by similarity."""
    cosine = vectors @ known.T
    k = min(neighbours, len(known))
    nearest = np.argpartition(cosine, len(known) - k, axis=1)[:, len(known) - k :]
    weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6) ** 4
    return (weight * labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def quality_scores(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, sample_rows: int = SAMPLE_ROWS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each document; null counts as empty.

    At most ``sample_rows`` labelled documents are learned from, those for which
    ``may_learn`` (by ``doc_id``) holds.  Without any, every score is 0.5.
    """
    use = F.lit(True) if may_learn is None else may_learn

    def pack_rows():
        codes = WordCodes(_codes, np.uint16)

        def each(texts: list[str]) -> dict:
            rows = term_weights(texts, codes)
            return {"terms": [np.flatnonzero(r).astype(np.uint16).tobytes() for r in rows], "weights": [r[r > 0].tobytes() for r in rows]}

        return each

    sample = map_texts(labelled_sample(docs, labels, "quality", use, sample_rows), None, "terms binary, weights binary", pack_rows)
    learned = sample.orderBy("doc_id").collect()
    if not learned:
        return id_and_text(docs).select("doc_id", F.lit(0.5).alias("score"))
    rows = np.zeros((len(learned), TERMS), dtype=np.float32)
    for row, r in zip(rows, learned, strict=True):
        row[np.frombuffer(r["terms"], dtype=np.uint16)] = np.frombuffer(r["weights"], dtype=np.float32)
    basis = latent_basis(rows)
    model = (basis, _unit(rows @ basis), np.array([r["label"] for r in learned], dtype=np.float32))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        basis, known, marks = shared.value
        codes = WordCodes(_codes, np.uint16)
        return lambda texts: {"score": vote(_unit(term_weights(texts, codes) @ basis), known, marks, neighbours).astype(float)}

    return map_texts(id_and_text(docs), None, "score double", setup)
