"""People and their credits across tables: merged identities and whole-title documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.text import normalized
from reelrank.operators.credits import credit_edges
from reelrank.operators.graph import connected_components
from reelrank.operators.joins import materialize
from reelrank.plans.inputs import clean_table
from reelrank.schemas import CREW, PEOPLE, RATINGS, TITLES
from reelrank.session import scratch_path

CREDIT = "array<struct<person_id: string, name: string>>"
DOCUMENT_SCHEMA = (
    "title_id string, title_type string, primary_title string, original_title string, is_adult string, "
    "start_year string, end_year string, runtime_minutes string, genres array<string>, "
    f"average_rating double, num_votes int, directors {CREDIT}, writers {CREDIT}")


def same_people(people: DataFrame) -> DataFrame:
    """``person_id, merged_id`` for ids that share their person with another id.

    Ids match if their normalized names are equal, they are known for a common title and their
    birth years don't differ; a missing year fits any.  So among the namesakes known for a title,
    one without a year links all of them, and otherwise those of equal years are linked.  No pairs
    are listed.
    """
    known = people.where(F.col("name").isNotNull() & (F.size("known_for") > 0)).select(
        "person_id", "birth_year", normalized(F.col("name")).alias("_name"),
        F.explode(F.array_distinct("known_for")).alias("_title"))
    namesakes = Window.partitionBy("_name", "_title")
    any_year = F.max(F.col("birth_year").isNull()).over(namesakes)
    rows = known.select("person_id", F.struct(
        "_name", "_title", F.when(~any_year, F.col("birth_year")).alias("_year")).alias("row_id"))
    shared = rows.withColumn("_n", F.count("*").over(Window.partitionBy("row_id"))).where("_n > 1")
    return connected_components(shared.select("row_id", "person_id")) \
        .withColumnRenamed("component_id", "merged_id")


def merged_people(people: DataFrame, crew: DataFrame, same: DataFrame) -> DataFrame:
    """One row per person with all its ids, known-for titles and its number of credited titles."""
    merged_id = F.coalesce("merged_id", "person_id")
    titles = credit_edges(crew).select("title_id", "person_id").join(same, "person_id", "left") \
        .select("title_id", merged_id.alias("merged_id")).distinct() \
        .groupBy("merged_id").agg(F.count("*").alias("titles"))
    known_for = F.array_sort(F.array_distinct(F.flatten(F.collect_list("known_for"))))
    persons = people.join(same, "person_id", "left").withColumn("merged_id", merged_id).groupBy("merged_id").agg(
        F.array_sort(F.collect_list("person_id")).alias("ids"),
        F.max(F.when(F.col("person_id") == F.col("merged_id"), F.col("name"))).alias("name"),
        F.min("birth_year").alias("birth_year"), known_for.alias("known_for"))
    return persons.join(titles, "merged_id", "left").select(
        F.col("merged_id").alias("person_id"), "ids", "name", "birth_year",
        F.when(F.size("known_for") > 0, F.col("known_for")).alias("known_for"),
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"))


def merge_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People listed under several ids, resolved into one record each."""
    people = clean_table(spark, data_dir, PEOPLE)
    return merged_people(people, clean_table(spark, data_dir, CREW), same_people(people))


def with_credits_as(crew: DataFrame, lookup: DataFrame, entry: Column) -> DataFrame:
    """Crew rows whose list entries are replaced by ``entry``, an expression over ``person_id`` and
    the columns of ``lookup`` (one row per ``person_id``).  Order, length and NULL lists stay."""
    credits = crew.select("title_id", F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(role).alias("ids")) for role in ("directors", "writers")])).alias("_r")) \
        .select("title_id", "_r.role", F.col("_r.ids").isNotNull().alias("_listed"),
                F.posexplode_outer("_r.ids").alias("_position", "person_id"))
    entries = credits.join(lookup, "person_id", "left").withColumn("_entry", entry)

    def of(role: str) -> Column:
        mine = F.col("role") == role
        found = F.collect_list(F.when(mine & F.col("_position").isNotNull(), F.struct("_position", "_entry")))
        return F.when(F.max(mine & F.col("_listed")), F.transform(F.array_sort(found), lambda x: x["_entry"])).alias(role)

    return entries.groupBy("title_id").agg(of("directors"), of("writers"))


def repointed_crew(crew: DataFrame, same: DataFrame) -> DataFrame:
    """Crew rows with each merged id replaced by the id its person is kept under."""
    return with_credits_as(crew, same, F.coalesce("merged_id", "person_id"))


def catalog_documents(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one JSON document per title, with its rating and named crew, and read them back.

    Without ``output_dir`` the documents go to a new folder under the session's checkpoint root.
    """
    path = output_dir or scratch_path(spark, "catalog-documents")
    names = clean_table(spark, data_dir, PEOPLE).select("person_id", "name")
    crew = with_credits_as(clean_table(spark, data_dir, CREW), names, F.struct("person_id", "name"))
    ratings = clean_table(spark, data_dir, RATINGS).select("title_id", "average_rating", "num_votes")
    documents = clean_table(spark, data_dir, TITLES).join(ratings, "title_id", "left").join(crew, "title_id", "left")
    columns = spark.createDataFrame([], DOCUMENT_SCHEMA).columns
    documents.select(*columns).write.mode("overwrite").json(path)
    return spark.read.schema(DOCUMENT_SCHEMA).json(path)
