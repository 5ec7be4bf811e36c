"""How rater demographics relate to labels: rates, contingency tables, tests,
panel composition, region lookup, rosters and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from annolytics.functions.stats import chi2_p_value, yates_chi2_term
from annolytics.operators.ordering import ordinal_ids
from annolytics.session import cut_lineage
from annolytics.sources.lookups import bounded_broadcast

ATTRIBUTES = ["gender", "age", "ethnicity", "education", "country"]
# Minimum annotations for a value to be reported, per attribute.
MIN_COUNTS = {"country": 20, "ethnicity": 10}
# Ordered age bands and their codes.
AGE_CODES = {"18-22": 1, "23-45": 2, "46+": 3}


def unpivot_attributes(df: DataFrame, attrs: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, attribute) with the attribute's value, in a single pass."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attrs])
    ).alias("_av")
    return df.select(*keep, stacked).select(*keep, "_av.attribute", "_av.value")


def group_label_rate(df: DataFrame, attrs: list[str] = ATTRIBUTES, min_counts: dict | None = None,
                     value_col: str = "y") -> DataFrame:
    """Annotation count and positive rate per non-null attribute value.

    Rows with a null label value are left out; values below the attribute's
    minimum count are dropped.
    """
    min_counts = MIN_COUNTS if min_counts is None else min_counts
    long = unpivot_attributes(df.filter(F.col(value_col).isNotNull()), attrs, [value_col])
    rates = long.filter(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("annotations"), F.avg(F.col(value_col).cast("double")).alias("positive_rate")
    )
    threshold = F.lit(0)
    for attr, n in min_counts.items():
        threshold = F.when(F.col("attribute") == attr, F.lit(n)).otherwise(threshold)
    return rates.filter(F.col("annotations") >= threshold)


def contingency_table(df: DataFrame, attrs: list[str] = ATTRIBUTES, label: str = "label") -> DataFrame:
    """Attribute value x label counts, zero cells included, rows with a null side excluded.

    The grid of each attribute is its observed values times its observed
    labels, joined on the attribute (both sides have one row per distinct value).
    """
    long = unpivot_attributes(df, attrs, [label]).filter(F.col("value").isNotNull() & F.col(label).isNotNull())
    counts = long.groupBy("attribute", "value", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    values = counts.select("attribute", "value").distinct()
    labels = counts.select("attribute", "label").distinct()
    grid = values.join(labels, "attribute")
    return grid.join(counts, ["attribute", "value", "label"], "left").select(
        "attribute", "value", "label", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def chi_square(table: DataFrame) -> DataFrame:
    """Pearson chi-square test per attribute over a full contingency grid.

    E = row total * column total / N; a 2 x 2 grid reduces each |O - E| by up
    to 0.5 (Yates).  With fewer than two values or labels the statistic, dof
    and p-value are null.
    """
    rows = table.groupBy("attribute", "value").agg(F.sum("count").alias("_rt"))
    cols = table.groupBy("attribute", "label").agg(F.sum("count").alias("_ct"))
    dims = table.groupBy("attribute").agg(
        F.sum("count").alias("_n"),
        F.count_distinct("value").alias("_r"),
        F.count_distinct("label").alias("_c"),
    )
    cells = table.join(rows, ["attribute", "value"]).join(cols, ["attribute", "label"]).join(F.broadcast(dims), "attribute")
    expected = F.col("_rt").cast("double") * F.col("_ct") / F.col("_n")
    yates = (F.col("_r") == 2) & (F.col("_c") == 2)
    cells = cells.withColumn("_term", yates_chi2_term(F.col("count").cast("double"), expected, yates))
    stat = cells.groupBy("attribute", "_r", "_c").agg(F.sum("_term").alias("_stat"))
    valid = (F.col("_r") >= 2) & (F.col("_c") >= 2)
    out = stat.select(
        "attribute",
        F.when(valid, F.col("_stat")).alias("statistic"),
        F.when(valid, (F.col("_r") - 1) * (F.col("_c") - 1)).cast("long").alias("dof"),
    )
    return out.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("dof")))


def panel_demographics(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per post: shares of raters aged 18-22, with a doctorate, from Algeria; any Middle Eastern rater.

    Each share is over rows whose attribute is known, null when none is.
    """

    def share(col, value):
        return F.avg(F.when(F.col(col).isNotNull(), (F.col(col) == value).cast("double")))

    return df.groupBy(*keys).agg(
        share("age", "18-22").alias("prop_age_18_22"),
        share("education", "Doctorate").alias("prop_doctorate"),
        share("country", "Algeria").alias("prop_algeria"),
        F.coalesce(F.max((F.col("ethnicity") == "Middle Eastern").cast("int")), F.lit(0)).alias("middle_eastern"),
    )


def panel_cluster_counts(df: DataFrame, key: str, cluster_col: str, k: int) -> DataFrame:
    """Rows of each post in each cluster 1..k as ``cluster_1..cluster_k``, zero-filled."""
    return df.groupBy(key).agg(
        *[F.count_if(F.col(cluster_col) == i).alias(f"cluster_{i}") for i in range(1, k + 1)]
    )


def panel_feature_means(df: DataFrame, raters: DataFrame, key: str | list[str], rater: str, cols: list[str],
                        prefix: str = "agg_") -> DataFrame:
    """Null-skipping mean per post of rater features joined onto its rows.

    The rater table has one row per rater and is stored and sent to every task, unless it is
    very large; so rows meet it where they are and an active rater's rows are not gathered.
    """
    keys = [key] if isinstance(key, str) else key
    joined = df.select(*keys, rater).join(bounded_broadcast(cut_lineage(raters.select(rater, *cols))), rater, "left")
    return joined.groupBy(*keys).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols])


def map_region(df: DataFrame, regions: DataFrame, country: str = "country", default: str = "Other") -> DataFrame:
    """Add ``region`` by matching trimmed, case-folded country names; unmatched becomes ``default``.

    The lookup is folded the same way; if two entries fold together the
    smallest region wins, so each row keeps exactly one region.
    """
    lookup = regions.groupBy(F.lower(F.trim("country")).alias("_ck")).agg(F.min("region").alias("_region"))
    staged = df.withColumn("_ck", F.lower(F.trim(F.col(country))))
    joined = staged.join(bounded_broadcast(lookup), "_ck", "left")
    return joined.withColumn("region", F.coalesce("_region", F.lit(default))).drop("_ck", "_region")


def rater_roster(df: DataFrame, split_order: dict[str, int], attrs: list[str] = ATTRIBUTES) -> DataFrame:
    """One profile per rater over all splits, with first appearance and position.

    Each attribute is the rater's most frequent non-null value, ties to the
    smallest by code point.  ``position`` numbers raters by (first split,
    smallest row id in it).
    """
    order = F.create_map(*[x for s, o in split_order.items() for x in (F.lit(s), F.lit(o))])
    staged = df.withColumn("_so", order[F.col("split")])
    long = unpivot_attributes(staged, attrs, ["annotator_id"]).filter(F.col("value").isNotNull())
    freq = long.groupBy("annotator_id", "attribute", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = freq.groupBy("annotator_id", "attribute").agg(F.min(F.struct((-F.col("_n")).alias("n"), "value")).alias("_b"))
    modes = best.groupBy("annotator_id").pivot("attribute", attrs).agg(F.first("_b.value"))
    first = staged.groupBy("annotator_id").agg(F.min(F.struct("_so", "row_id", "split")).alias("_f"))
    first = first.select("annotator_id", F.col("_f._so").alias("_so"), F.col("_f.row_id").alias("first_row_id"),
                         F.col("_f.split").alias("first_split"))
    numbered = ordinal_ids(first, ["_so", "first_row_id", "annotator_id"], "position", bucket_col="first_row_id")
    out = numbered.join(modes, "annotator_id", "left")
    return out.select("annotator_id", *attrs, "first_split", "first_row_id", "position")


def roster_diff(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Keys present in only one side, with the side they occur on."""
    lk = left.select(key).distinct()
    rk = right.select(key).distinct()
    only_left = lk.join(rk, key, "left_anti").withColumn("side", F.lit(left_name))
    only_right = rk.join(lk, key, "left_anti").withColumn("side", F.lit(right_name))
    return only_left.unionByName(only_right)


def one_hot_levels(train: DataFrame, attrs: list[str]) -> DataFrame:
    """Fitted dummy levels: each attribute's distinct non-null training values, first (by code point) dropped."""
    long = unpivot_attributes(train, attrs, []).filter(F.col("value").isNotNull()).distinct()
    ranked = long.withColumn("_r", F.row_number().over(Window.partitionBy("attribute").orderBy("value")))
    return ranked.filter(F.col("_r") > 1).select("attribute", F.col("value").alias("level"))


def one_hot_long(df: DataFrame, levels: DataFrame, attrs: list[str], keep: list[str]) -> DataFrame:
    """One row per (input row, kept level) with a 0/1 value; null or unseen values give zeros.

    ``levels`` has one row per fitted level and is broadcast; its size is the
    number of distinct attribute values seen in training.
    """
    long = unpivot_attributes(df, attrs, keep)
    joined = long.join(F.broadcast(levels), "attribute")
    return joined.select(
        *keep,
        F.concat_ws("_", "attribute", "level").alias("dummy"),
        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("value"),
    )


def demographic_codes(roster: DataFrame, attrs: list[str] = ("gender", "ethnicity", "education", "country")) -> DataFrame:
    """1-based code-point codes of each attribute over the roster; ordered codes for age."""
    attrs = list(attrs)
    long = unpivot_attributes(roster, attrs, []).filter(F.col("value").isNotNull()).distinct()
    coded = long.withColumn("_code", F.row_number().over(Window.partitionBy("attribute").orderBy("value")))
    out = roster.select("annotator_id", "age", *attrs)
    for a in attrs:
        codes = coded.filter(F.col("attribute") == a).select(F.col("value").alias(a), F.col("_code").alias(f"{a}_code"))
        out = out.join(F.broadcast(codes), a, "left")
    age = F.create_map(*[x for k, v in AGE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return out.select(
        "annotator_id",
        F.col("gender_code").cast("int"),
        age[F.col("age")].cast("int").alias("age_code"),
        F.col("ethnicity_code").cast("int"),
        F.col("education_code").cast("int"),
        F.col("country_code").cast("int"),
    )
