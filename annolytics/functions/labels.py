"""Label encodings.

Two encodings occur: a folded one (``yes`` after lower-casing is positive) used
for votes and group rates, and an exact one (``YES`` only) used for rater and
item profiles.  Both give 0 for any other non-null label and null for null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_value(label: Column) -> Column:
    """1 when ``label`` equals ``yes``, 0 for another non-null value, else null."""
    return F.when(label.isNull(), F.lit(None).cast("int")).otherwise((label == F.lit("yes")).cast("int"))


def folded_label_value(label: Column) -> Column:
    """1 when the lower-cased label is exactly ``yes`` (untrimmed), 0 otherwise, null for null."""
    return label_value(F.lower(label))


def exact_label_value(label: Column) -> Column:
    """1 when the label is exactly ``YES`` (case-sensitive, untrimmed), 0 otherwise, null for null."""
    return F.when(label.isNull(), F.lit(None).cast("int")).otherwise((label == F.lit("YES")).cast("int"))
