"""Similarity jobs: near-duplicate titles by name words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import normalized, words
from reelrank.operators.similarity import near_duplicate_sets
from reelrank.plans.inputs import clean_table
from reelrank.schemas import TITLES


def near_duplicate_titles(spark: SparkSession, data_dir: str, title_type: str = "movie",
                          threshold: float = 0.7) -> DataFrame:
    """Pairs of titles of one type whose normalized name word sets have Jaccard >= threshold."""
    titles = clean_table(spark, data_dir, TITLES).where(F.col("title_type") == title_type) \
        .select("title_id", words(normalized(F.col("primary_title"))).alias("words"))
    return near_duplicate_sets(titles, "title_id", "words", threshold)


def title_similarity_by_crew(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each title, its k most similar other titles by Jaccard similarity of crew sets."""
    from reelrank.operators.similarity import top_similar_sets
    from reelrank.schemas import CREW

    crew = clean_table(spark, data_dir, CREW).select(
        "title_id", F.concat(F.coalesce("directors", F.array().cast("array<string>")),
                             F.coalesce("writers", F.array().cast("array<string>"))).alias("crew"))
    return top_similar_sets(crew, "title_id", "crew", k)
