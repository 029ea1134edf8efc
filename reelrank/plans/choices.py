"""Titles worth choosing: those nothing beats, and samples that follow the votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.joins import broadcast_if_small, materialize
from reelrank.operators.ranking import eligible_titles, top_n_per_group
from reelrank.plans.inputs import clean_table
from reelrank.schemas import RATINGS, TITLES


def undominated(rated: DataFrame) -> DataFrame:
    """Rows of ``rated`` that no other of their ``title_type`` beats in ``average_rating`` and
    ``num_votes``; equal rows all stay, and a NULL type is one of its own.

    Only the most votes of each type and rating can stay, so the rows are first reduced to those.
    """
    most = rated.groupBy("title_type", "average_rating").agg(F.max("num_votes").alias("num_votes"))
    better = Window.partitionBy("title_type").orderBy(F.desc("average_rating")).rowsBetween(Window.unboundedPreceding, -1)
    best = most.withColumn("_above", F.max("num_votes").over(better)).where("_above IS NULL OR num_votes > _above")
    best = broadcast_if_small(materialize(best.select(F.col("title_type").alias("_type"), F.col("average_rating").alias("_rating"), F.col("num_votes").alias("_votes"))))
    return rated.join(best, F.col("title_type").eqNullSafe(F.col("_type")) & (F.col("average_rating") == F.col("_rating"))
                      & (F.col("num_votes") == F.col("_votes")), "left_semi")


def undominated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of each type that no other beats in both rating and votes: the best whatever votes weigh."""
    rated = eligible_titles(clean_table(spark, data_dir, TITLES), clean_table(spark, data_dir, RATINGS), None)
    return undominated(rated.where("average_rating IS NOT NULL")).select("title_id", "title_type", "primary_title", "average_rating", "num_votes")


def sample_titles_by_votes(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 1) -> DataFrame:
    """``k`` titles of each type (all, if fewer), drawn one after another with chances in proportion to
    their votes.

    Each title waits for a random time that is exponential in its votes, and the first to come are
    drawn.  The time follows from the seed and the title's id, so row order and partitions don't matter.
    """
    votes = clean_table(spark, data_dir, RATINGS).where("num_votes > 0").select("title_id", "num_votes")
    titles = clean_table(spark, data_dir, TITLES).select("title_id", "title_type").join(votes, "title_id")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "title_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    waiting = titles.withColumn("_time", -F.log(uniform) / F.col("num_votes"))
    return top_n_per_group(waiting, ["title_type"], [F.asc("_time"), F.asc("title_id")], k, "draw") \
        .select("title_id", "title_type", "draw", "num_votes")
