"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb

TABLES = [
    "tweet_annotations", "dev_annotations", "test_annotations", "sentiment_lexicon",
    "emotion_lexicon", "stop_words", "country_regions", "word_stems",
]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df, places):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, cols, places):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in data), key=_key)


def assert_same(df, data_dir, sql, places=6):
    cols, got = rows_of_spark(df, places)
    want = rows_of_duck(duck(data_dir), sql, cols, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 10 ** (-places + 1) * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
