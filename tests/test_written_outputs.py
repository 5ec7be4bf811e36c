"""Files that jobs write for others hold what the jobs return."""

from pyspark.sql import functions as F

from annolytics.plans import demographics, rater_features


def test_annotations_are_written_by_split(spark, sf001, tmp_path):
    out = demographics.ingest(spark, sf001, str(tmp_path / "annotations"))
    assert {p.name for p in (tmp_path / "annotations").glob("split=*")} == {"split=train", "split=dev", "split=test"}
    assert out.count() == demographics.all_rows(spark, sf001).count()


def test_rater_features_are_one_headered_file_per_split(spark, sf001, tmp_path):
    out = rater_features.export_rater_features(spark, sf001, str(tmp_path / "features"))
    for split in ("train", "dev", "test"):
        files = list((tmp_path / "features" / f"split={split}").glob("*.csv"))
        assert len(files) == 1
        lines = files[0].read_text().splitlines()
        assert lines[0].startswith("annotator_id,predicted_sexist_rate")
        assert len(lines) - 1 == out.filter(F.col("split") == split).count()
