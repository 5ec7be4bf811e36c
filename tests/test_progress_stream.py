"""Labelling progress counts every row once, in any order of arrival, across restarts.  The label events are made up."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from annolytics.streaming import progress, votes
from tests.oracle import assert_same

LABELS = ["YES", "no", " yes ", None, "UNSURE", "NO"]


def events():
    rng = random.Random(1)
    start = datetime.datetime(2025, 1, 6, 22)
    return [(i, 7, "a post", rng.choice(["en", "es", "EN"]), "r", "F", "46+", "other", "Doctorate", "Spain", rng.choice(LABELS),
             start + datetime.timedelta(hours=5 * (i % 17))) for i in range(120)]


def want(rows):
    days = {}
    for row in set(rows):
        label = (row[10] or "").strip(" ").lower()
        days.setdefault((row[11].date(), row[3]), []).append(label)
    return {key: (len(found), sum(x not in ("yes", "no") for x in found),
                  found.count("yes") / n if (n := found.count("yes") + found.count("no")) else None) for key, found in days.items()}


def deliver(path, rows):
    columns = [pa.array(c, pa.timestamp("us", "UTC") if f.name == "labelled_at" else None) for c, f in zip(zip(*rows), votes.TRAIN_SCHEMA)]
    pq.write_table(pa.table(columns, votes.TRAIN_SCHEMA.names), str(path))


def counted(table):
    return {(r["day"], r["lang"]): (r["labels"], r["unusable"], r["yes_rate"]) for r in table.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_a_restart(spark, tmp_path, seed):
    rows, source, state = events(), tmp_path / "tweet_annotations.parquet", str(tmp_path / "state")
    source.mkdir()
    arriving = rows + rows[::3]  # a third is delivered again, later and earlier ones mixed
    random.Random(seed).shuffle(arriving)
    deliver(source / "a.parquet", arriving[:90])
    deliver(source / "b.parquet", arriving[90:100])
    first = progress.stream_progress(spark, str(source), state)
    assert counted(first) == want(arriving[:100])
    deliver(source / "c.parquet", arriving[100:])
    assert counted(progress.labelling_progress_stream(spark, str(tmp_path), state)) == want(rows)
    # Nothing new has arrived.
    assert counted(progress.labelling_progress_stream(spark, str(tmp_path), state)) == want(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same(progress.labelling_progress_stream(spark, data), data, progress.LABELLING_PROGRESS_SQL)
