import os

import pytest

WORDS = "river stone cloud market window garden paper silver engine forest bridge candle winter harbour meadow signal".split()


def prose(seed: int, n: int = 60) -> str:
    """Made-up text; each seed gives another order of words."""
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str((seed * i) % 13 or "") for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, short, repeated and long texts, and columns whose
    names the operators use themselves."""
    long_text = " ".join(prose(s, 200) for s in range(60))
    texts = [None, "", " \n\t ", "one two", prose(1), prose(1), prose(1).replace(" ", "  ") + "\n", prose(1) + " extra", prose(2), long_text, long_text]
    rows = [(i, t, "en", i, 0.5, "x") for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(3), "en", 1, 0.5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, score double, bucket string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
