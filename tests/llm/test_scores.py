import os

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import jobs
from ledgerlens.llm.quality import quality_scores
from ledgerlens.llm.toxicity import dense_features, toxicity_scores
from tests.llm.conftest import prose


def accuracy(found, labels, column):
    found = found[found.held_out].merge(labels.toPandas().dropna(), on="doc_id")
    return (found.predicted == found[column]).mean()


def test_held_out_accuracy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert accuracy(jobs.toxic_documents(spark, tables).toPandas(), labels, "toxic") > 0.93
    assert accuracy(jobs.document_quality(spark, tables).toPandas(), labels, "quality") > 0.93


def test_only_close_words_count_as_near(spark):
    gap = " ".join(["stone"] * 20)
    texts = [(0, f"you {gap} awful {gap} awful"), (1, f"awful {gap} you"), (2, f"you {gap} awful one two three four you {gap} awful"), (3, "awful"), (4, "you")]
    found = dense_features(spark.createDataFrame(texts, "doc_id long, text string"), frozenset({"awful"})).collect()
    words = {i: len(t.split()) for i, t in texts}
    assert {r["doc_id"]: round(r["features"][2] * words[r["doc_id"]]) for r in found} == {0: 0, 1: 0, 2: 1, 3: 0, 4: 0}


def test_scores_of_odd_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels = spark.createDataFrame([(4, 1, 0), (8, 0, 1), (8, None, None), (9, 1, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    for score in (toxicity_scores, quality_scores):
        for known in (none, labels.where("doc_id = 4")):
            found = score(odd_docs, known).toPandas()
            assert len(found) == odd_docs.count() and found.score.between(0, 1).all()
        assert score(no_docs, labels).count() == 0
    assert quality_scores(odd_docs, labels).toPandas().score.between(0, 1).all()


def test_toxicity_learns_from_few_labels(spark, odd_docs):
    docs = spark.createDataFrame([(i, f"{prose(i)} {'awful you' if i % 4 == 0 else ''}") for i in range(80)] + [(None, None), (90, "")], "doc_id long, text string")
    for n in (2, 3, 12, 80):
        labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(max(n - 12, 0), n)], "doc_id long, toxic int")
        found = toxicity_scores(docs, labels).toPandas()
        assert len(found) == 82 and found.score.between(0, 1).all()
    awful = found.doc_id % 4 == 0
    assert found[awful].score.min() > found[~awful].score.max()


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.unionByName(docs.limit(3)).selectExpr("*", "lang as clean_text", "doc_id as row_key", "source as _row_key")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[1:]:
        result = stage(spark, docs, tables)
        if name != "packing":
            docs = result
            assert docs.columns == columns
    assert docs.count() == docs.select("doc_id").distinct().count() < before
    kept = {i for r in result.select("doc_ids").collect() for i in r["doc_ids"]}
    assert kept == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_pipeline_decides_on_rows_not_ids(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = [(None, prose(1)), (None, prose(1)), (None, prose(2)), (7, prose(1)), (7, prose(3)), (7, prose(4)), (8, prose(3)), (9, prose(4) + " extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_exact_copies(spark, docs, tables)
    assert sorted(r["text"] for r in once.collect()) == sorted({t for _, t in rows})
    apart = corpus_pipeline.drop_near_copies(spark, once, tables)
    assert sorted(r["text"].removesuffix(" extra") for r in apart.collect()) == sorted(prose(i) for i in (1, 2, 3, 4))
    packed = corpus_pipeline.pack_sequences(spark, apart, tables).collect()
    assert sum(len(r["doc_ids"]) for r in packed) == 4


def test_pipeline_drops_toxic_rows_only(spark, data_root, monkeypatch):
    def scores(docs, labels):
        assert labels.count() == 2
        return docs.select("doc_id", F.col("text").startswith("bad").cast("double").alias("score"))

    monkeypatch.setattr(corpus_pipeline, "toxicity_scores", scores)
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda *_: spark.createDataFrame([(7, 1)], "doc_id long, toxic int"))
    docs = spark.createDataFrame([(None, "bad one"), (None, "fine"), (7, "bad two"), (7, "good")], "doc_id long, text string")
    assert sorted(r["text"] for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()) == ["fine", "good"]
