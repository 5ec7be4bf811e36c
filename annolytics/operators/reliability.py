"""Which raters to trust: each one's sensitivity and specificity, estimated together with the posts' labels.

Votes are (item_id, annotator_id, label) with label ``yes`` or ``no``, one per rater and
post.  A post's votes enter as one sum of log ratios, so that a single vote can be taken
out again by subtraction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.session import cut_lineage, work_dir

# Beyond this sum of log ratios a probability is 0 or 1 in double precision.
CERTAIN = 690.0


@dataclass
class Reliability:
    """What the last round found.  Tables lie in the shared folder."""

    votes: DataFrame   # item_id, annotator_id, yes (0 or 1)
    posts: DataFrame   # item_id, votes, yes_share, p_yes
    raters: DataFrame  # annotator_id, sensitivity, specificity, votes
    prior: float       # share of yes among posts that the last round began with


def rater_rates(votes: DataFrame, posts: DataFrame) -> DataFrame:
    """How often each rater says yes to yes posts and no to no posts, given the posts' ``p_yes``; smoothed by one of each."""
    p, y = F.col("p_yes"), F.col("yes")
    return votes.join(posts.select("item_id", "p_yes"), "item_id").groupBy("annotator_id").agg(
        ((1 + F.sum(p * y)) / (2 + F.sum(p))).alias("sensitivity"),
        ((1 + F.sum((1 - p) * (1 - y))) / (2 + F.sum(1 - p))).alias("specificity"),
        F.count(F.lit(1)).alias("votes"))


def log_ratio() -> Column:
    """Logarithm of how much likelier a vote is on a yes post than on a no post."""
    sensitivity, specificity = F.col("sensitivity"), F.col("specificity")
    return F.when(F.col("yes") == 1, F.log(sensitivity) - F.log(1 - specificity)).otherwise(
        F.log(1 - sensitivity) - F.log(specificity))


def probability(ratios: Column, prior: float) -> Column:
    """Probability of yes from the summed log ratios of the votes."""
    against = (1 - prior) * F.exp(-F.least(F.greatest(ratios, F.lit(-CERTAIN)), F.lit(CERTAIN)))
    return prior / (prior + against)


def estimate_reliability(votes: DataFrame, rounds: int = 20, out_dir: str | None = None) -> Reliability:
    """Rates of all raters and labels of all posts by expectation-maximisation.

    A post starts with its share of yes votes.  Each round rates the raters by the posts
    and then the posts by the raters.  Both tables are written to ``out_dir``, by default
    a new folder in the shared one, and the next round reads them, so a lost executor
    costs part of a round.  Votes stay partitioned by post: a round shuffles the votes of
    raters only if their table is too large to broadcast.
    """
    spark = votes.sparkSession
    out_dir = out_dir or work_dir(spark, "reliability")
    votes = votes.select("item_id", "annotator_id", (F.col("label") == "yes").cast("int").alias("yes"))
    votes = cut_lineage(votes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "item_id"))

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    counts = [F.count(F.lit(1)).alias("votes"), F.avg("yes").alias("yes_share")]
    posts = stored(votes.groupBy("item_id").agg(*counts).withColumn("p_yes", F.col("yes_share")), "posts-0")
    raters, prior = None, 0.5
    for number in range(1, rounds + 1):
        prior = posts.agg(F.avg("p_yes")).first()[0] or 0.0
        raters = stored(rater_rates(votes, posts), f"raters-{number}")
        judged = votes.join(raters.select("annotator_id", "sensitivity", "specificity"), "annotator_id")
        posts = stored(judged.groupBy("item_id").agg(*counts, F.sum(log_ratio()).alias("ratios")).select(
            "item_id", "votes", "yes_share", probability(F.col("ratios"), prior).alias("p_yes")), f"posts-{number}")
    return Reliability(votes, posts, raters, prior)


def contradicted_votes(found: Reliability, bound: float = 0.05) -> DataFrame:
    """Votes that a post's other raters contradict with a probability of at least 1 - ``bound``.

    ``p_others`` is the post's probability of yes without the vote itself; a post's only
    vote is judged by the prior.  Returns item_id, annotator_id, label, suggested, p_others.
    """
    judged = found.votes.join(found.raters.select("annotator_id", "sensitivity", "specificity"), "annotator_id").withColumn(
        "ratio", log_ratio())
    sums = judged.groupBy("item_id").agg(F.sum("ratio").alias("ratios"), F.count(F.lit(1)).alias("n"))
    others = F.when(F.col("n") > 1, F.col("ratios") - F.col("ratio")).otherwise(0.0)
    says_yes = F.col("yes") == 1
    return (judged.join(sums, "item_id").withColumn("p_others", probability(others, found.prior))
            .filter(F.when(says_yes, F.col("p_others") <= bound).otherwise(F.col("p_others") >= 1 - bound))
            .select("item_id", "annotator_id", F.when(says_yes, "yes").otherwise("no").alias("label"),
                    F.when(says_yes, "no").otherwise("yes").alias("suggested"), "p_others"))
