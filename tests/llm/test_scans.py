import re

import numpy as np

from ledgerlens.llm.licenses import NOTICES, license_scan
from ledgerlens.llm.secrets import CUES, SecretTagger, secret_spans, token_codes, train_tagger, without_secrets
from ledgerlens.llm.sharding import best_fit_decreasing, shard_documents
from tests.llm.conftest import prose

# Credentials in this file are made up for the tests.
HEX = "0123456789abcdef01234567"


def test_secret_patterns(spark, odd_docs, no_docs):
    texts = {
        50: f"x password = 'abc.def9' and AKIA{'Q7' * 8} or {HEX}",
        51: "token = token: abcdef",  # the first match is too short and takes the second word with it
        52: "ſecret=abcdefgh AKIA1234 ABCDEF0123456789ABCDEF01",
        53: f"é API_KEY:{HEX}",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] != "model"] for r in secret_spans(docs).collect()}
    assert found == {
        50: [("assign", 2, 22), ("access", 28, 48), ("hex", 52, 76)], 51: [], 52: [], 53: [("assign", 2, 34), ("hex", 10, 34)],
    }
    clean = {r["doc_id"]: r["text"] for r in without_secrets(docs).collect()}
    assert clean[53] == "é [secret]" and HEX not in clean[50]
    assert without_secrets(odd_docs).columns == odd_docs.columns
    assert sorted(map(str, without_secrets(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert secret_spans(no_docs).count() == 0


def test_tagger_finds_what_patterns_miss(spark):
    def secret(i: int) -> str:
        return f"{i * 7919 % 10**8:08x}{i * 104729 % 10**9:09x}9"

    texts = [(i, f"{prose(i, 20)} password={secret(i)} {prose(i + 1, 20)}") for i in range(300)]
    texts += [(1000 + i, f"{prose(i, 20)} password is {secret(500 + i)} {prose(i + 1, 20)}") for i in range(20)]
    texts += [(2000 + i, prose(i, 60)) for i in range(200)]
    found = secret_spans(spark.createDataFrame(texts, "doc_id long, text string")).toPandas()
    tagged = {r.doc_id for r in found.itertuples() if any(s["kind"] == "model" for s in r.spans)}
    assert len([d for d in tagged if 1000 <= d < 2000]) >= 12
    assert not [d for d in tagged if d >= 2000]


def test_decoding_finds_the_best_path():
    random = np.random.default_rng(5)
    for k in range(200):
        tagger = SecretTagger()
        tagger.shape = random.normal(0, 3, tagger.shape.shape) + [k % 5, 0, 0]
        tagger.step = random.normal(0, 2, (3, 3)) + np.diag([2, 0, 2])
        codes = random.integers(0, len(tagger.shape), 60) * (CUES + 1)
        assert tagger.decode(codes, 0).tolist() == tagger._viterbi(tagger.scores(codes, 0), False, False)
    # Two likely tokens hold many weak ones between them, since leaving a secret costs more.
    tagger = SecretTagger()
    tagger.shape[1], tagger.shape[2], tagger.shape[0] = [0, 30, 30], [1, 0, 0], [30, 0, 0]
    tagger.step[0, 1:] = tagger.step[1:, 0] = -10
    codes = np.array([0] * 5 + [1] + [2] * 9 + [1] + [0] * 5) * (CUES + 1)
    assert (tagger.decode(codes, 0) > 0).tolist() == [False] * 5 + [True] * 11 + [False] * 5


def test_secrets_are_masked_beyond_the_pattern(spark):
    texts = [(i, f'{prose(i, 20)} password = "Summer{i * 7919 % 90 + 10}!Xq{i % 10}#pp" {prose(i + 1, 20)}') for i in range(300)]
    texts += [(1000 + i, f"{prose(i, 20)} token: Zk-{HEX}-Wq{i % 10}!R7 {prose(i + 1, 20)}") for i in range(100)]
    texts += [(2000 + i, prose(i, 60)) for i in range(200)]
    clean = without_secrets(spark.createDataFrame(texts, "doc_id long, text string")).toPandas()
    assert not clean.text.str.contains("#pp|!R7").any()
    assert clean.text.str.count(re.escape("[secret]")).tolist() == [1] * 400 + [0] * 200


def test_plain_windows_are_spread_over_the_ids(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(SecretTagger, "fit", lambda self, codes, labels, level: learned.append(codes))
    texts = [(i, " ".join(["early" if i < 200 else "late"] * 20)) for i in range(400)]
    train_tagger(spark.createDataFrame(texts, "doc_id long, text string"), plain_windows=100)
    late = token_codes()(["late"])[0][0]
    assert len(learned[0]) == 100 and 30 <= (learned[0][:, 0] == late).sum() <= 70


def test_license_labels_and_similar_notices(spark, odd_docs, no_docs):
    mit = " ".join(NOTICES["mit-terms"].split())
    texts = {
        1: "Some text.\nThis work is licensed under the GNU General Public License, version 3.\nMIT license",
        2: mit.replace("copies of", "some") + " More words!",
        3: "the mit-License; apache  licenses",
        4: "permission to any person",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan(docs).collect()}
    assert (found[1]["base_labels"], found[1]["labels"]) == ("gpl,mit", "gpl,mit")
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (2, 8, 14)
    assert (found[2]["labels"], found[2]["n_base"], found[2]["first_word"]) == ("mit-terms", 0, None)
    assert 0.75 <= found[2]["score"] < 1
    assert (found[3]["labels"], found[3]["n_words"]) == ("mit", 5)
    assert (found[4]["labels"], found[4]["score"]) == ("", 0)
    words = {r["doc_id"]: r["n_words"] for r in license_scan(odd_docs).collect()}
    for d, text in odd_docs.select("doc_id", "text").collect():
        assert words[d] == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
    assert license_scan(no_docs).count() == 0


def test_short_notices_get_no_label_of_another_licence(spark):
    texts = [
        "Released under the BSD License", "Released under the Apache License", "It was released under the terms of the license",
        "Licensed under the EUPL License, Version 2.0",
    ]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == ["", "apache", "", ""]


def test_wrapped_notices(spark):
    mit = " ".join(NOTICES["mit-terms"].split())
    texts = {
        1: "A title\n\n" + NOTICES["cc0-notice"],
        2: "# " + mit.replace("to any ", "to any\r\n# ") + "\r\n#\r\n# More text",
        3: "/*\n * " + "\n * ".join(mit.split()) + "\n */",
        4: mit.replace("the rights ", "\n\nthe rights "),  # two paragraphs
    }
    found = {r["doc_id"]: (r["labels"], r["score"]) for r in license_scan(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: ("cc0-notice", 1), 2: ("mit-terms", 1), 3: ("mit-terms", 1), 4: ("", 0)}


def test_notices_equal_comparing_every_block_with_each(spark):
    random = np.random.default_rng(6)
    pool = [n.split() for n in NOTICES.values()]
    docs = []
    for i in range(400):
        blocks = []
        for _ in range(random.integers(1, 5)):
            words = [w for w in pool[random.integers(len(pool))] if random.random() < 0.85] + prose(i, int(random.integers(1, 30))).split()
            if random.random() < 0.3:
                random.shuffle(words)
            blocks.append("".join(w + ("\n" if random.random() < 0.1 else " ") for w in words).strip())
        docs.append((i, "\n\n".join(blocks)))
    sets = {label: set(re.findall(r"[a-z0-9]+", n.lower())) for label, n in NOTICES.items()}
    expected = {}
    for i, text in docs:
        shares = {label: max(len(own & set(re.findall(r"[a-z0-9]+", b.lower()))) / len(own) for b in text.split("\n\n")) for label, own in sets.items()}
        expected[i] = {label for label, share in shares.items() if share >= 0.75}
    found = {r["doc_id"]: set(r["labels"].split(",")) - {"", "apache", "gpl", "mit", "cc-by"} for r in license_scan(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == expected and sum(map(len, expected.values())) > 300


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, no_docs):
    rows = [(i, "x" * (i * 37 % 400)) for i in range(3000)]
    found = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5).toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert sums.max() <= 1.01 * sums.mean()
    assert found.groupby("text_crc32").shard.nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert shard_documents(odd_docs).count() == odd_docs.count()
    assert shard_documents(no_docs).count() == 0


def test_best_fit_opens_few_shards():
    sizes = [7, 3, 6, 4, 5, 5, 2, 8]
    placed = best_fit_decreasing(sizes, 10)
    assert max(placed) + 1 == 4
    assert all(sum(s for s, p in zip(sizes, placed, strict=True) if p == shard) <= 10 for shard in range(4))
