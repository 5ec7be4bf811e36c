"""Which raters say yes too easily or too rarely, allowing for the posts they saw.

The log odds of a yes are a common level plus one number for the post and one for the
rater, all drawn towards 0 by a standard normal prior.  Posts and raters take turns: with
one side fixed, each number of the other side has its own Newton step, which needs only
two sums over its votes.  A level shared by all posts or all raters would settle slowly
that way, so it is corrected for all of them at once in every round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annolytics.session import cut_lineage, work_dir
from annolytics.sources.lookups import bounded_broadcast

SURE = 1.96  # standard errors from 0 beyond which a rater counts as leaning


def bounded_step(slope: Column, curve: Column) -> Column:
    """Newton step of at most 1, so that a start far off cannot overshoot."""
    return F.least(F.greatest(slope / curve, F.lit(-1.0)), F.lit(1.0))


def vote_sums(votes: DataFrame, side: str, raters: DataFrame, posts: DataFrame, level: float) -> DataFrame:
    """Slope and curvature of the log likelihood in the number of each ``side``, item_id or annotator_id."""
    chance = 1 / (1 + F.exp(-(F.col("a") + F.col("s") + level)))
    judged = votes.join(bounded_broadcast(raters.select("annotator_id", "s")), "annotator_id").join(posts.select("item_id", "a"), "item_id")
    return judged.groupBy(side).agg(F.sum(F.col("yes") - chance).alias("g"), F.sum(chance * (1 - chance)).alias("w"))


def rater_tendency(votes: DataFrame, tolerance: float = 1e-8, rounds: int = 500) -> DataFrame:
    """Per rater of ``votes`` (item_id, annotator_id, label yes or no): votes, yes_share, yes_odds and tendency.

    ``yes_odds`` compares the rater's odds of yes with an average rater's on the same
    posts.  ``tendency`` is over or under where that differs from 1 by more than chance,
    else typical.  Both sides are tables in the shared folder, written once a round, so
    a lost executor costs part of a round.  The votes are stored by post and stay in place:
    a round moves only the posts' and raters' numbers.
    """
    spark = votes.sparkSession
    folder = work_dir(spark, "rater-tendency")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    votes = cut_lineage(votes.select("item_id", "annotator_id", (F.col("label") == "yes").alias("yes")).repartition(parts, "item_id"))
    votes = votes.withColumn("yes", F.col("yes").cast("double"))
    raters = stored(votes.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("votes"), F.avg("yes").alias("yes_share")).withColumns(
        {"s": F.lit(0.0), "information": F.lit(0.0), "step": F.lit(0.0)}), "raters-0")
    posts = votes.select("item_id").distinct().withColumn("a", F.lit(0.0))
    n_posts, n_raters = (side.dropna(subset=[key]).count() for side, key in ((posts, "item_id"), (raters, "annotator_id")))

    level, total_s = 0.0, 0.0
    for number in range(1, rounds + 1):
        found = stored(posts.join(vote_sums(votes, "item_id", raters, posts, level), "item_id"), f"posts-{number}")
        g, w, total_a = (x or 0.0 for x in found.agg(F.sum("g"), F.sum("w"), F.sum("a")).first())
        # One Newton step for the level, for all posts alike and for all raters alike.
        shift = np.linalg.solve(w + np.diag([1.0, max(n_posts, 1), max(n_raters, 1)]), [g - level, g - total_a, g - total_s])
        shift /= max(1.0, np.abs(shift).max())
        level, for_posts, for_raters = level + float(shift[0]), float(shift[1]), float(shift[2])
        a = F.col("a") + for_posts
        step = bounded_step(F.col("g") - F.col("w") * float(shift.sum()) - a, 1 + F.col("w"))
        posts = found.select("item_id", (a + step).alias("a"), step.alias("step"))
        shifted = raters.withColumn("s", F.col("s") + for_raters)
        step = bounded_step(F.col("g") - F.col("s"), 1 + F.col("w"))
        raters = stored(shifted.join(vote_sums(votes, "annotator_id", shifted, posts, level), "annotator_id").select(
            "annotator_id", "votes", "yes_share", (F.col("s") + step).alias("s"), F.col("w").alias("information"), step.alias("step")),
            f"raters-{number}")
        total_s, moved = (x or 0.0 for x in raters.agg(F.sum("s"), F.max(F.abs("step"))).first())
        moved = max(moved, posts.agg(F.max(F.abs("step"))).first()[0] or 0.0, float(np.abs(shift).max()))
        if moved < tolerance:
            break
    else:
        raise RuntimeError(f"the raters' tendencies did not settle within {rounds} rounds")
    bound = SURE / F.sqrt(1 + F.col("information"))
    return raters.select("annotator_id", "votes", "yes_share", F.exp("s").alias("yes_odds"),
                         F.when(F.col("s") > bound, "over").when(F.col("s") < -bound, "under").otherwise("typical").alias("tendency"))
