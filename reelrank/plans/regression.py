"""Ratings and runtimes estimated from other titles.

Rating regression: predict a title's average rating from type, genres, start year and runtime.

A Spark ML pipeline (one-hot title type, multi-hot genres, imputed year and runtime, linear
regression with a little elastic-net regularisation) is fitted on rated titles whose rating lies
in the dump's 1 to 10 range, checked on a held-out share of them, and used to score the titles
without a rating.  Fitting is distributed: the feature pipeline is column expressions and the
solver aggregates per-partition statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import four_digit_year, matches
from reelrank.operators.joins import materialize
from reelrank.plans.inputs import clean_table
from reelrank.schemas import RATINGS, TITLES


def features(titles: DataFrame) -> DataFrame:
    """Model inputs per title: type, genre list, year and runtime (NULL when not numeric)."""
    return titles.select(
        "title_id", F.coalesce("title_type", F.lit("")).alias("title_type"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genre_list"),
        four_digit_year(F.col("start_year")).cast("double").alias("year"),
        F.when(matches(F.col("runtime_minutes"), r"^[0-9]+$"),
               F.col("runtime_minutes").try_cast("double")).alias("runtime"))


def rating_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="title_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0),
        Imputer(inputCols=["year", "runtime"], outputCols=["year_f", "runtime_f"],
                strategy="median"),
        VectorAssembler(inputCols=["type_vec", "genre_vec", "year_f", "runtime_f"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="average_rating",
                         predictionCol="predicted_rating", regParam=0.01,
                         elasticNetParam=0.1, maxIter=50),
    ])


@dataclass
class RatingModel:
    model: PipelineModel
    test_rmse: float
    baseline_rmse: float


def labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rated titles with in-range ratings, unrated titles), both as feature rows."""
    titles = features(clean_table(spark, data_dir, TITLES))
    ratings = clean_table(spark, data_dir, RATINGS).select("title_id", "average_rating", F.lit(True).alias("_rated"))
    # Written once: every stage of the fit reads the rated titles again.
    both = materialize(titles.join(ratings, "title_id", "left"))
    return (both.where(F.col("average_rating").between(1.0, 10.0)).drop("_rated"),
            both.where(F.col("_rated").isNull()).drop("_rated", "average_rating"))


def fit_rating_model(rated: DataFrame, seed: int = 11, test_share: float = 0.2) -> RatingModel:
    """Fit on a seeded split of the rated titles and report held-out RMSE, with the RMSE of
    always predicting the training mean for comparison."""
    with_split = rated.withColumn(
        "_u", F.pmod(F.xxhash64("title_id", F.lit(seed)), F.lit(1000)) / 1000.0)
    train = with_split.where(F.col("_u") >= test_share)
    test = with_split.where(F.col("_u") < test_share)
    model = rating_pipeline().fit(train)
    evaluator = RegressionEvaluator(labelCol="average_rating", predictionCol="predicted_rating")
    rmse = evaluator.evaluate(model.transform(test))
    mean = train.agg(F.avg("average_rating")).collect()[0][0]
    base = evaluator.evaluate(test.withColumn("predicted_rating", F.lit(mean)))
    return RatingModel(model, rmse, base)


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted ratings of the titles without a clean rating."""
    rated, unrated = labelled(spark, data_dir)
    fitted = fit_rating_model(rated)
    scored = fitted.model.transform(unrated)
    return scored.select("title_id", "title_type",
                         F.least(F.greatest(F.col("predicted_rating"), F.lit(1.0)), F.lit(10.0))
                         .alias("predicted_rating"))


def estimate_runtimes(spark: SparkSession, data_dir: str, prior: float = 5.0) -> DataFrame:
    """Each title's stated runtime and an estimate learned from the other titles.

    The estimate is the mean runtime of the title's type, drawn towards the mean of all titles as
    if ``prior`` titles had that mean.  A title's own runtime is taken out of both sums, so the
    difference on titles that state one is a held-out error.  It is NULL only if no other title
    states a runtime.  Runtimes are stated by one to four digits above 0.
    """
    minutes = F.when(matches(F.col("runtime_minutes"), r"^[0-9]{1,4}$"), F.col("runtime_minutes").try_cast("int"))
    titles = materialize(clean_table(spark, data_dir, TITLES).select(
        "title_id", "title_type", F.when(minutes > 0, minutes).alias("known_minutes")))
    # One row per title type.
    types = titles.groupBy(F.col("title_type").alias("_type")).agg(
        F.coalesce(F.sum("known_minutes"), F.lit(0)).alias("_sum"), F.count("known_minutes").alias("_count"))
    all_sum, all_count = types.agg(F.coalesce(F.sum("_sum"), F.lit(0)), F.coalesce(F.sum("_count"), F.lit(0))).first()
    own, is_known = F.coalesce("known_minutes", F.lit(0)), F.col("known_minutes").isNotNull().cast("int")
    others = F.lit(all_count) - is_known
    overall = F.when(others > 0, (F.lit(all_sum) - own) / others)
    estimate = (F.col("_sum") - own + prior * overall) / (F.col("_count") - is_known + prior)
    return titles.join(types, F.col("title_type").eqNullSafe(F.col("_type"))).select(
        "title_id", "known_minutes", estimate.alias("estimated_minutes"))
