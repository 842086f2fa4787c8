import os
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerlens.llm import jobs
from ledgerlens.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, least=30, kept=2000, covered=80):
    """The same report from counts of all phrases, held in memory."""
    count, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                count[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    report = []
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= covered * f[p[i : i + k]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in gone:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:kept], 1):
            report.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(report)


def rows_of(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


def test_phrases_equal_brute_force(spark, data_root):
    for name in ("odd", "sf0.01"):
        tables = os.path.join(data_root, name)
        rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text").collect()]
        expected = brute_force(rows)
        assert len(expected) > 200
        assert rows_of(jobs.common_phrases(spark, tables)) == expected


def test_full_bitmap_and_small_limits_change_nothing(spark, odd_docs, no_docs):
    random = np.random.default_rng(2)
    words = np.array(["The", "the", "old", "Mill", "on", "river", "é\x1c", "a.b", "x\ty", "!\r\n", " "])
    rows = [(["en", None, "und", ""][i % 4], " ".join(words[random.integers(0, len(words), 60)])) for i in range(80)] + [("en", None), ("fr", ""), ("fr", " . ")]
    docs = spark.createDataFrame([(1, *r, 0) for r in rows], "doc_id long, lang string, text string, n int")
    for least, kept in ((2, 2000), (9, 7)):
        expected = brute_force(rows, least, kept)
        assert rows_of(collocations(docs, least, kept=kept)) == expected
        assert rows_of(collocations(docs, least, kept=kept, filter_bits=6)) == expected  # every bit is set
    assert rows_of(collocations(odd_docs, 5)) == brute_force([tuple(r) for r in odd_docs.select("lang", "text").collect()], 5)
    assert collocations(no_docs).count() == 0
