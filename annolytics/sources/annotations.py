"""Reading the three annotation exports and bringing them to one schema.

The labelling tool exports one row per label event.  The training export and
the development/test exports name some columns differently; every reader here
returns the canonical names:

``split, row_id, item_id, text, annotator_id, gender, age, ethnicity,
education, country, label, label_value, labelled_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from annolytics.functions.labels import label_value

SPLIT_TABLES = {"train": "tweet_annotations", "dev": "dev_annotations", "test": "test_annotations"}
SPLIT_ORDER = {"train": 0, "dev": 1, "test": 2}

# Canonical column -> accepted export names, in order of preference.
ALIASES = {
    "row_id": ["row_id"],
    "item_id": ["id_exist", "item_id"],
    "text": ["tweet", "text"],
    "lang": ["lang"],
    "annotator_id": ["annotator_id", "annotator"],
    "gender": ["gender"],
    "age": ["age", "age_group"],
    "ethnicity": ["ethnicity"],
    "education": ["education", "study_level"],
    "country": ["country"],
    "label": ["label_task1_1", "sexist", "label"],
    "labelled_at": ["labelled_at"],
}
REQUIRED = ["row_id", "item_id", "text", "annotator_id", "gender", "age", "ethnicity", "education", "country"]
DEMOGRAPHICS = ["gender", "age", "ethnicity", "education", "country"]

# Explicit export schemas: every known export column and its type.
EXPORT_TYPES = {
    "row_id": T.LongType(),
    "id_exist": T.LongType(),
    "item_id": T.LongType(),
    "tweet": T.StringType(),
    "text": T.StringType(),
    "lang": T.StringType(),
    "annotator_id": T.StringType(),
    "annotator": T.StringType(),
    "gender": T.StringType(),
    "age": T.StringType(),
    "age_group": T.StringType(),
    "ethnicity": T.StringType(),
    "education": T.StringType(),
    "study_level": T.StringType(),
    "country": T.StringType(),
    "label_task1_1": T.StringType(),
    "sexist": T.StringType(),
    "label": T.StringType(),
    "labelled_at": T.TimestampType(),
}

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("annotator_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("ethnicity", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("label_value", T.IntegerType()),
        T.StructField("labelled_at", T.TimestampType()),
    ]
)


class MissingColumnError(ValueError):
    """A required column is absent under all of its accepted names."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def harmonize_columns(columns: list[str], required: list[str]) -> dict[str, str]:
    """Map canonical names to the export columns that carry them.

    Raises :class:`MissingColumnError` when a required column has none of its names.
    """
    present = set(columns)
    mapping = {}
    for canonical, names in ALIASES.items():
        for name in names:
            if name in present:
                mapping[canonical] = name
                break
    missing = [c for c in required if c not in mapping]
    if missing:
        raise MissingColumnError(f"missing required columns: {missing}")
    return mapping


def harmonize_schema(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Rename alias columns of an export to canonical names, failing on a missing one."""
    mapping = harmonize_columns(df.columns, REQUIRED if required is None else required)
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read one split with an explicit schema and return canonical columns.

    The label is lower-cased but not trimmed; ``label_value`` is 1 for ``yes``,
    0 for any other non-null label and null for a null label.  The test split
    has no label column, so both are null there.
    """
    path = table_path(data_dir, SPLIT_TABLES[split])
    present = spark.read.parquet(path).columns
    required = REQUIRED + ([] if split == "test" else ["label"])
    mapping = harmonize_columns(present, required)
    schema = T.StructType([T.StructField(c, EXPORT_TYPES.get(c, T.StringType())) for c in present])
    raw = spark.read.schema(schema).parquet(path)

    def pick(canonical, dtype=T.StringType()):
        if canonical in mapping:
            return F.col(mapping[canonical]).cast(dtype)
        return F.lit(None).cast(dtype)

    label = F.lower(pick("label"))
    return raw.select(
        F.lit(split).alias("split"),
        pick("row_id", T.LongType()).alias("row_id"),
        pick("item_id", T.LongType()).alias("item_id"),
        pick("text").alias("text"),
        pick("annotator_id").alias("annotator_id"),
        *[pick(c).alias(c) for c in DEMOGRAPHICS],
        label.alias("label"),
        label_value(label).alias("label_value"),
        pick("labelled_at", T.TimestampType()).alias("labelled_at"),
    )


def read_annotations(spark: SparkSession, data_dir: str, splits=("train", "dev", "test")) -> DataFrame:
    """All requested splits stacked in canonical form; repeated rows stay."""
    frames = [read_split(spark, data_dir, s) for s in splits]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def raw_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """One split with canonical names but its label column left as exported."""
    path = table_path(data_dir, SPLIT_TABLES[split])
    df = spark.read.parquet(path)
    required = REQUIRED + ([] if split == "test" else ["label"])
    mapping = harmonize_columns(df.columns, required)
    cols = [F.col(src).alias(dst) for dst, src in mapping.items()]
    if "label" not in mapping:
        cols.append(F.lit(None).cast("string").alias("label"))
    return df.select(F.lit(split).alias("split"), *cols)


def write_annotations(df: DataFrame, out_path: str) -> None:
    """Write the canonical table as Parquet partitioned by split."""
    df.write.mode("overwrite").partitionBy("split").parquet(out_path)


def write_csv(df: DataFrame, out_path: str, partition_by: list[str] | None = None) -> None:
    """Write a headered CSV folder; quoting lets texts keep commas and newlines."""
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", "NA")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(out_path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV folder written by :func:`write_csv`."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "NA")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
