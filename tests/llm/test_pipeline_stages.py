"""Stages of the corpus pipeline that depend on each other.  The credentials are made up for the test."""

import corpus_pipeline


def test_copied_example_keys_outlive_deduplication(spark, tmp_path):
    page = "Set password = example-password-1 as in the manual."
    rows = [(i, page, f"owner{i}/docs") for i in range(5)] + [(9, "token: only-one-owner-has-it", "owner9/app")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = corpus_pipeline.exact_dedup(spark, docs, str(tmp_path))
    assert left.count() == 2
    assert {r["text"] for r in corpus_pipeline.secret_scans(spark, left, str(tmp_path)).collect()} == {page, "<secret>"}
