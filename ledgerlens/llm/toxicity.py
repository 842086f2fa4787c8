"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned: words, and beginnings of words, that occur in toxic
documents of the training sample far more often than chance allows.  Features
are its density, its nearness to words that address the reader, and the rates
of capitals, exclamation marks, other punctuation and disguised words.  The
trees' scores are calibrated by isotonic regression on rows that they haven't
seen.
"""

from __future__ import annotations

import re
from math import log

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, labelled_sample, map_texts, stored
from ledgerlens.llm.words import WordCodes

SAMPLE_ROWS = 10_000
TREES = 20
NEAR = 5
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer sie "
    "tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
)
_LETTERS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][\d@$*#%&!+]+[^\W\d_]")
HIT, ADDRESS, DISGUISE = 1, 2, 4


def stems(word: str) -> tuple[str, ...]:
    """A word and its beginnings of four and five letters (marked by a hyphen)."""
    return tuple({word, word[:4] + "-", word[:5] + "-"}) if len(word) > 4 else (word,)


def _stems_of(text: Column) -> Column:
    """The distinct :func:`stems` of a text."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nl}\p{No}]+"), F.lit(0)))
    beginnings = F.flatten(F.transform(F.filter(words, lambda w: F.length(w) > 4), lambda w: F.array(*[F.concat(F.substring(w, 1, n), F.lit("-")) for n in (4, 5)])))
    return F.array_distinct(F.concat(words, beginnings))


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Stems whose share of toxic documents chance would not give to any stem."""
    n_toxic, n_all = sample.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    if not 0 < n_toxic < n_all:
        return frozenset()
    found = sample.select("label", F.explode(_stems_of(F.col("text"))).alias("stem"))
    found = found.groupBy("stem").agg(F.count("*").cast("double").alias("n"), F.count_if(F.col("label") == 1).cast("double").alias("t")).where("t > 0")
    counts = stored(found, "toxic_stems")
    share, bound = n_toxic / n_all, log(max(counts.count(), 1)) + 3
    n, t = F.col("n"), F.col("t")
    clean = F.when(n > t, (n - t) * F.log((n - t) / n / (1 - share))).otherwise(0)
    told = counts.where((t > n - t) & (t * F.log(t / n / share) + clean >= bound))
    return frozenset(r["stem"] for r in told.select("stem").collect())  # each is in several documents of a bounded sample


def _flags(lexicon: frozenset[str]) -> WordCodes:
    def encode(words: list[str]) -> list[bytes]:
        codes = []
        for word in words:
            flags = [
                HIT * (not lexicon.isdisjoint(stems(w))) + ADDRESS * (w in SECOND_PERSON)
                for w in _LETTERS.findall(word.lower())
            ]
            if flags and not word.isalpha() and _DISGUISED.search(word):
                flags[0] |= DISGUISE
            codes.append(bytes(flags))
        return codes

    return WordCodes(encode, np.uint8)


def dense_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``doc_id`` and ``features``; those of an empty text are zeros."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def setup():
        flags_of = _flags(shared.value)
        upper = np.zeros(256, dtype=bool)
        upper[65:91] = True
        letters = np.array([bytes([b]).isalpha() or b >= 0xC3 for b in range(256)])
        marks = np.array([32 < b < 127 and not bytes([b]).isalnum() for b in range(256)])

        def each(texts: list[str]) -> dict:
            rows = []
            for text, flags in zip(texts, flags_of(texts), strict=True):
                n = max(len(flags), 1)
                hits = np.flatnonzero(flags & HIT)
                spoken = np.flatnonzero(flags & ADDRESS)
                after = np.searchsorted(spoken, hits - NEAR)
                found = after < len(spoken)
                near = np.count_nonzero(spoken[after[found]] - hits[found] <= NEAR)
                chars = np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
                size = max(int(chars.sum()), 1)
                rows.append([
                    len(hits) / n, float(len(hits)), near / n, len(spoken) / n,
                    chars[upper].sum() / max(int(chars[letters].sum()), 1),
                    chars[33] / size, chars[marks].sum() / size,
                    np.count_nonzero(flags & DISGUISE) / n,
                ])
            return {"features": rows}

        return each

    return map_texts(id_and_text(docs), None, "features array<double>", setup)


def toxicity_scores(docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each document, null texts included.

    At most ``sample_rows`` labelled documents are learned from, those for which
    ``may_learn`` (by ``doc_id``) holds.  If they don't show both labels, every
    score is the share of toxic ones among them, or 0 without any.
    """
    use = F.lit(True) if may_learn is None else may_learn
    sample = stored(labelled_sample(docs, labels, "toxic", use, sample_rows), "toxicity_sample")
    seen = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(seen) < 2:
        return id_and_text(docs).select("doc_id", F.lit(float(1 in seen)).alias("score"))
    lexicon = learn_lexicon(sample)
    training = dense_features(sample, lexicon).join(F.broadcast(sample.select("doc_id", "label")), "doc_id")
    # Two thirds of either label are fitted; the others calibrate, if there are any.
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.crc32(F.col("doc_id").cast("string").cast("binary")), "doc_id"))
    training = stored(training.withColumns({"features": array_to_vector("features"), "fitted": turn % 3 > 0}).coalesce(1), "toxicity_training")
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=3, seed=1).fit(training.where("fitted"))
    chance = vector_to_array("probability")[1]
    features = dense_features(docs, lexicon).withColumn("features", array_to_vector("features"))
    scored = trees.transform(features).select("doc_id", chance.alias("chance"))
    if min(seen.values()) < 3:
        return scored.withColumnRenamed("chance", "score")
    unseen = trees.transform(training.where("not fitted")).select("label", chance.alias("chance"))
    steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="calibrated").fit(unseen)
    # A hundredth of the trees' own score orders documents on the same step.
    score = F.col("calibrated") * 0.99 + F.col("chance") * 0.01
    return steps.transform(scored).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))
