import os

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import jobs
from ledgerlens.llm.token_counts import TokenCounter, batches_of_chars, token_counts

# Texts whose tokens depend on white space and on strings of special tokens; made up for the test.
TRICKY = [
    "a  b", "  two   three \n\n four", "x<|endoftext|>y", "one  <|endoftext|>  <|endoftext|> two", "line\n <|endoftext|>", "it's  we'll ' s",
    "tab\t\tand \x85 odd \x1c spaces　wide  no-break", "é ü 漢字 😀 12 345", " lead", "trail ", "\n", "a" * 3000 + " " + "b c" * 2000,
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_whole_encoding(spark, odd_docs, no_docs, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(TRICKY)], "doc_id long, text string"), allowMissingColumns=True)
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in docs.collect())
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, tokenizer_file).collect())
    assert found == sorted((i, len(t.encode()), len(whole.encode(t, add_special_tokens=False).ids)) for i, t in texts)
    assert token_counts(no_docs, tokenizer_file).count() == 0


def test_long_texts_are_cut_where_tokens_end(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = TokenCounter(file.read(), batch_chars=7)
    for text in [*TRICKY, " ".join(TRICKY)]:
        parts = counter.parts(text)
        assert "".join(parts) == text
        assert sum(counter.lengths(parts)) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
    assert max(map(len, counter.parts("some words " * 50))) <= 14


def test_batches_hold_about_equal_bytes():
    strings = ["a" * (i * 7 % 90) for i in range(400)] + ["b" * 5000]
    found = list(batches_of_chars(strings, 1000))
    assert sum(found, []) == strings
    assert all(len("".join(b)) <= 1000 or len(b) == 1 for b in found)
    assert sum(len("".join(b)) > 900 for b in found) >= len(found) - 3


def test_over_limit(spark, data_root):
    tables = os.path.join(data_root, "odd")
    found = {r["doc_id"]: r for r in jobs.counted_documents(spark, tables).collect()}
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect():
        n = len(whole.encode(r["text"] or "", add_special_tokens=False).ids)
        assert (found[r["doc_id"]]["n_tokens"], found[r["doc_id"]]["over_limit"]) == (n, n > 512)
