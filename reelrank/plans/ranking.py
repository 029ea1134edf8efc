"""Ranking jobs: the literal and the documented vote-weighted top N.

Literal ranking (as the original job computes it): literal reading of titles and ratings, the
running baseline, repeated ids multiplying rows.  Documented ranking: clean reading, one
baseline per type.  Both keep titles of one exact type with more than 50 votes, rank by score
descending and then title id, and keep ranks 1..N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ranking import (
    MIN_VOTES, eligible_titles, ranking_order, top_n, top_n_per_group, with_global_baseline,
    with_running_baseline, with_score,
)
from reelrank.plans.inputs import clean_table, coded_table
from reelrank.schemas import RATINGS, TITLES

RANK_COLUMNS = ("rank", "title_id", "primary_title", "average_rating", "num_votes",
                "baseline", "score")
# Columns that make the order of rows with equal score and id total.
TIE_COLUMNS = ("primary_title", "original_title", "is_adult", "start_year", "end_year",
               "runtime_minutes", "genres", "average_rating", "num_votes")


def rank_coded(titles: DataFrame, ratings: DataFrame, title_type: str = "movie", n: int = 20,
               min_votes: int = MIN_VOTES) -> DataFrame:
    """Top N of the literal reading with every title column, the baseline and the score."""
    scored = with_score(with_running_baseline(
        eligible_titles(titles, ratings, title_type, min_votes)))
    return top_n(scored, n, ranking_order(TIE_COLUMNS))


def rank_documented(titles: DataFrame, ratings: DataFrame, title_type: str | None = "movie",
                    n: int = 20, min_votes: int = MIN_VOTES) -> DataFrame:
    """Top N per type (one type, or every type when ``title_type`` is None) of the clean reading."""
    scored = with_score(with_global_baseline(
        eligible_titles(titles, ratings, title_type, min_votes),
        single_group=title_type is not None))
    if title_type is None:
        return top_n_per_group(scored, ["title_type"], ranking_order(), n)
    return top_n(scored, n, ranking_order())


def scored_documented(titles: DataFrame, ratings: DataFrame, title_type: str | None = "movie",
                      min_votes: int = MIN_VOTES) -> DataFrame:
    """Every eligible title with its documented baseline and score (no top-N cut)."""
    return with_score(with_global_baseline(
        eligible_titles(titles, ratings, title_type, min_votes),
        single_group=title_type is not None))


def rank_titles(spark: SparkSession, data_dir: str, title_type: str = "movie",
                n: int = 20) -> DataFrame:
    """Literal vote-weighted top N of one title type, before crew enrichment."""
    top = rank_coded(coded_table(spark, data_dir, TITLES), coded_table(spark, data_dir, RATINGS),
                     title_type, n)
    return top.select(*RANK_COLUMNS)


def rank_titles_documented(spark: SparkSession, data_dir: str, title_type: str = "movie",
                           n: int = 20) -> DataFrame:
    """Documented vote-weighted top N of one title type (one mean-votes baseline per type)."""
    top = rank_documented(clean_table(spark, data_dir, TITLES),
                          clean_table(spark, data_dir, RATINGS), title_type, n)
    return top.select(*RANK_COLUMNS)


def vote_baseline(spark: SparkSession, data_dir: str, min_votes: int = MIN_VOTES) -> DataFrame:
    """The literal running baseline per title type and rating value.

    For every type and distinct rating of the literal reading's eligible titles: the number of
    eligible rows with that rating and the rounded running mean of the votes of rows rated at or
    below it, which divides every score of that rating.
    """
    from pyspark.sql import Window

    eligible = eligible_titles(coded_table(spark, data_dir, TITLES),
                               coded_table(spark, data_dir, RATINGS), None, min_votes)
    per_value = eligible.groupBy("title_type", "average_rating").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("num_votes").alias("votes"))
    frame = (Window.partitionBy("title_type").orderBy("average_rating")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return per_value.select(
        "title_type", "average_rating", "titles",
        F.bround(F.sum("votes").over(frame).cast("double") / F.sum("titles").over(frame), 2)
        .alias("baseline"))


def preset_diff(spark: SparkSession, data_dir: str, title_type: str = "movie",
                n: int = 20) -> DataFrame:
    """Ranks of each title in the literal and the documented top N (NULL where absent)."""
    coded_rows = rank_titles(spark, data_dir, title_type, n).groupBy("title_id") \
        .agg(F.min("rank").alias("coded_rank"))
    documented_rows = rank_titles_documented(spark, data_dir, title_type, n) \
        .select("title_id", F.col("rank").alias("documented_rank"))
    return coded_rows.join(documented_rows, "title_id", "full_outer") \
        .select("title_id", "coded_rank", "documented_rank")
