"""The corpus pipeline over a small made-up corpus, and over an empty one."""

import corpus_pipeline
from tests.llm.test_operators import LOWER, TEXTS, _text

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_columns_and_clean_documents(spark, work_dir):
    rows = [(i, t, "en", "s", 0) for i, t in TEXTS] + [(100 + k, _text(100 + k), "en", None, None) for k in range(30)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(100 + k, int(k % 3 > 0)) for k in range(30)], "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    docs = spark.read.parquet(f"{work_dir}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, work_dir).write.parquet(f"{work_dir}/stage-{number}")
        after = spark.read.parquet(f"{work_dir}/stage-{number}")
        assert number == 4 or after.columns == docs.columns
        docs = after
    kept = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    assert {100 + k for k in range(30)} <= kept and not kept & {1, 2, 3}
    assert len(kept & {9, 10}) == 1 and len(kept & {4, 5}) == 1 and 7 in kept


def test_stages_return_further_columns_unchanged(spark, work_dir):
    names = ["label", "id", "key", "score", "digest", "copies", "others", "lang_pred", "stays", "a.b"]
    rows = [(k, _text(k % 25), None if k % 2 else "en", *[f"{name}{k}" for name in names]) for k in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *names])
    spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, work_dir).write.parquet(f"{work_dir}/stage-{number}")
        docs = spark.read.parquet(f"{work_dir}/stage-{number}")
        found = docs.collect()
        assert docs.columns == ["doc_id", "text", "lang", *names] and found
        assert all(r[3 + k] == f"{name}{r.doc_id}" for r in found for k, name in enumerate(names))


def test_an_empty_corpus_passes_through(spark, work_dir):
    spark.createDataFrame([], DOCS).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{work_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, work_dir).count() == 0


def test_equal_texts_are_removed_with_one_shuffle_of_texts(spark, work_dir):
    rows = [*TEXTS, *TEXTS[:3], (None, "twice"), (None, "twice")]
    spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string").write.parquet(f"{work_dir}/texts")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if many rows had to go
    try:
        found = corpus_pipeline.keep_one_of_equal_texts(spark, spark.read.parquet(f"{work_dir}/texts"), work_dir)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        kept = [(r.text or "").translate(LOWER) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("text:string") == 1
    assert sorted(kept) == sorted({(t or "").translate(LOWER) for _, t in rows})
