"""The streaming vote equals the batch vote over the same rows, across several micro-batches and a restart."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from annolytics.operators import votes
from annolytics.streaming import votes as stream

# Made-up label events; the odd ones carry null, lower-case, padded and UNSURE labels, and one post ties.
EVENTS = [
    ("a", "YES"), ("a", "YES"), ("a", "NO"), ("b", "NO"), ("b", "no"), ("b", None), ("c", "YES"), ("c", "NO"),
    ("d", "UNSURE"), ("d", "yes"), ("e", "YES "), ("e", "NO"), ("e", "NO"), ("a", "no"), ("f", "YES"),
]


def _frame(spark, events, start):
    ts = datetime.datetime(2025, 1, 6)
    rows = [(start + i, 100 + ord(t[0]), t, "en", f"Annotator_{i % 3}", "F", "23-45", "other", "Doctorate", "Spain", lab, ts)
            for i, (t, lab) in enumerate(events)]
    return spark.createDataFrame(rows, stream.TRAIN_SCHEMA)


def _write_file(spark, events, start, path):
    pq.write_table(pa.Table.from_pandas(_frame(spark, events, start).toPandas(), preserve_index=False), str(path))


def _as_set(df):
    return {(r["text"], r["count_yes"], r["count_no"], r["annotator_count"], r["final_label"]) for r in df.collect()}


def test_stream_matches_batch_and_resumes(spark, tmp_path):
    source, state = tmp_path / "source", str(tmp_path / "state")
    source.mkdir()
    parts = [EVENTS[:5], EVENTS[5:10], EVENTS[10:]]
    for n, part in enumerate(parts[:2]):
        _write_file(spark, part, n * 100, source / f"part{n}.parquet")
    first = stream.stream_votes(spark, str(source), state_dir=state, file_name="*.parquet")
    want_first = votes.majority_vote(_frame(spark, EVENTS[:10], 0).withColumnRenamed("tweet", "text"), label="label_task1_1")
    assert _as_set(first) == _as_set(want_first)

    _write_file(spark, parts[2], 200, source / "part2.parquet")
    resumed = stream.stream_votes(spark, str(source), state_dir=state, file_name="*.parquet")
    want_all = votes.majority_vote(_frame(spark, EVENTS, 0).withColumnRenamed("tweet", "text"), label="label_task1_1")
    assert _as_set(resumed) == _as_set(want_all)


def test_table_in_a_folder_is_read_and_resumed(spark, tmp_path):
    table, state = tmp_path / "tweet_annotations.parquet", str(tmp_path / "state")
    table.mkdir()
    for n in range(2):
        _write_file(spark, EVENTS[n * 5:n * 5 + 5], n * 100, table / f"part-{n}.parquet")
    stream.annotation_stream_vote(spark, str(tmp_path), state)
    _write_file(spark, EVENTS[10:], 200, table / "part-2.parquet")
    resumed = stream.annotation_stream_vote(spark, str(tmp_path), state)
    want = votes.majority_vote(_frame(spark, EVENTS, 0).withColumnRenamed("tweet", "text"), label="label_task1_1")
    assert _as_set(resumed) == _as_set(want)
