"""Data-quality reports over the dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.lines import (
    cut_at_first_comma, field, is_data, split_all,
)
from reelrank.functions.numbers import four_digit_year, matches
from reelrank.operators import clean
from reelrank.operators.substrings import contains_join, key_lengths
from reelrank.plans.ingest import union_all
from reelrank.plans.inputs import clean_table
from reelrank.schemas import CREW, DUMP_TABLES, PEOPLE, RATINGS, SPECS, TITLES
from reelrank.sources.dumps import read_lines


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump and field position: absent, ``\\N``, empty, space-padded and distinct values."""
    frames = []
    for t in DUMP_TABLES:
        count = SPECS[t].field_count
        lines = read_lines(spark, data_dir, t).where(is_data(F.col("line")))
        frames.append(lines.select(
            F.lit(t).alias("table_name"),
            F.posexplode(F.array_repeat(F.lit(0), count)).alias("position", "_z"),
            split_all(F.col("line")).alias("_parts"))
            .select("table_name", (F.col("position") + 1).cast("int").alias("position"),
                    F.get("_parts", F.col("position")).alias("value")))
    values = union_all(frames)
    return values.groupBy("table_name", "position").agg(
        F.count_if(F.col("value").isNull()).alias("absent"),
        F.count_if(F.col("value") == "\\N").alias("null_marker"),
        F.count_if(F.col("value") == "").alias("empty"),
        F.count_if(F.col("value").rlike(r"^\s|\s$")).alias("spaced"),
        F.count_distinct("value").alias("distinct_values"))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several different valid lines: variants and all valid occurrences."""
    frames = [clean.valid_lines(read_lines(spark, data_dir, t), SPECS[t])
              .withColumn("table_name", F.lit(t)) for t in DUMP_TABLES]
    per_id = union_all(frames).groupBy("table_name", "id").agg(
        F.count_distinct("line").alias("variants"), F.count(F.lit(1)).alias("occurrences"))
    return per_id.where(F.col("variants") > 1)


ORPHAN_SOURCES = ("ratings.tconst", "crew.tconst", "crew.directors", "crew.writers",
                  "people.known_for")
LINES_PER_TASK = 100_000


def _ids_rows(kind: str, source, ids):
    """One struct per (id list, kind of id, source); a NULL source marks definitions."""
    return F.struct(F.lit(kind).alias("kind"), ids.alias("ids"),
                    (F.lit(source) if source else F.lit(None).cast("string")).alias("source"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References from ratings, crew and known-for lists to ids no valid line defines.

    Each dump is read once: its defined ids and its references become rows of one table keyed
    by (kind of id, id), and one aggregation per key tells whether the id is defined and how
    often each source refers to it.  No dump is deduplicated or scanned twice.  The ids are spread
    over tasks in proportion to the dumps' lines, so that each task holds a bounded number of them.
    """
    titles = clean_table(spark, data_dir, TITLES)
    people = clean_table(spark, data_dir, PEOPLE)
    crew = clean_table(spark, data_dir, CREW)
    ratings = clean_table(spark, data_dir, RATINGS)
    parts = [
        titles.select(F.explode(F.array(_ids_rows("title", None, F.array(F.col("title_id"))))).alias("r")),
        people.select(F.explode(F.array(
            _ids_rows("person", None, F.array(F.col("person_id"))),
            _ids_rows("title", "people.known_for", F.col("known_for")))).alias("r")),
        crew.select(F.explode(F.array(
            _ids_rows("title", "crew.tconst", F.array(F.col("title_id"))),
            _ids_rows("person", "crew.directors", F.col("directors")),
            _ids_rows("person", "crew.writers", F.col("writers")))).alias("r")),
        ratings.select(F.explode(F.array(
            _ids_rows("title", "ratings.tconst", F.array(F.col("title_id"))))).alias("r")),
    ]
    rows = union_all(parts).select("r.kind", "r.source", F.explode("r.ids").alias("id"))
    lines = sum(read_lines(spark, data_dir, t).count() for t in DUMP_TABLES)
    per_id = rows.repartition(1 + lines // LINES_PER_TASK, "kind", "id").groupBy("kind", "id").agg(
        F.max(F.col("source").isNull()).alias("_defined"),
        *[F.count_if(F.col("source") == src).alias(f"_c{i}") for i, src in enumerate(ORPHAN_SOURCES)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(src).alias("source"), F.col(f"_c{i}").alias("occurrences"))
        for i, src in enumerate(ORPHAN_SOURCES)]))
    return per_id.where(~F.col("_defined")).select(F.col("id").alias("missing_id"), stacked.alias("s")) \
        .select("s.source", "missing_id", "s.occurrences").where(F.col("occurrences") > 0)


def _field_count(text):
    stripped = F.regexp_replace(text, "\t+$", "")
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, "\t", -1)))


def comma_cut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump: lines with a comma and the fields lost when each line is cut at its first comma."""
    frames = [read_lines(spark, data_dir, t).where(is_data(F.col("line")))
              .select(F.lit(t).alias("table_name"), "line") for t in DUMP_TABLES]
    lines = union_all(frames)
    return lines.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").contains(",")).alias("cut_lines"),
        F.sum(_field_count(F.col("line")) - _field_count(cut_at_first_comma(F.col("line"))))
        .cast("long").alias("fields_lost"))


def id_substring_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct valid title ids where one occurs inside the other."""
    from reelrank.operators.joins import materialize

    ids = materialize(clean_table(spark, data_dir, TITLES).select("title_id"))
    longs = ids.select(F.col("title_id").alias("long_id"))
    shorts = ids.select(F.col("title_id").alias("short_id"))
    lengths = key_lengths(shorts, "short_id")
    pairs = contains_join(longs, "long_id", shorts, "short_id", lengths=lengths)
    return pairs.where(F.col("short_id") != F.col("long_id")).select("short_id", "long_id")


# Rating texts the dump's rules allow: one digit, a point and one digit, or exactly 10.0.
RATING_TEXT_RULE = r"^([0-9]\.[0-9]|10\.0)$"


def rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings whose text is not d.d / 10.0 or whose value lies outside 1.0 to 10.0."""
    winners = clean.winning_lines(read_lines(spark, data_dir, RATINGS), SPECS[RATINGS])
    parts = split_all(F.col("line"))
    rows = winners.select(field(parts, 1).alias("title_id"),
                          field(parts, 2).alias("rating_text"),
                          field(parts, 3).try_cast("int").alias("num_votes"))
    value = F.col("rating_text").try_cast("double")
    ok = matches(F.col("rating_text"), RATING_TEXT_RULE) & (value >= 1.0) & (value <= 10.0)
    return rows.where(~ok)


def year_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose years contradict each other: series ending before they start and people
    dying before they are born (four-digit years only)."""
    titles = clean_table(spark, data_dir, TITLES).select(
        F.lit("title").alias("kind"), F.col("title_id").alias("id"),
        four_digit_year(F.col("start_year")).alias("first_year"),
        four_digit_year(F.col("end_year")).alias("second_year"))
    people = clean_table(spark, data_dir, PEOPLE).select(
        F.lit("person").alias("kind"), F.col("person_id").alias("id"),
        four_digit_year(F.col("birth_year")).alias("first_year"),
        four_digit_year(F.col("death_year")).alias("second_year"))
    both = titles.unionByName(people)
    return both.where(F.col("second_year") < F.col("first_year"))


def coverage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title type: titles lacking a rating, a crew row, any credit, or a resolvable credit.

    The crew dump is read once: each crew row becomes one row per credited id (or one row with
    no id when both lists are missing), which is enough for both the no-credit and the
    unresolved checks.
    """
    titles = clean_table(spark, data_dir, TITLES).select("title_id", "title_type")
    rated = clean_table(spark, data_dir, RATINGS).select("title_id", F.lit(True).alias("_rated"))
    people = clean_table(spark, data_dir, PEOPLE).select(
        "person_id", F.lit(True).alias("_known"))
    crew = clean_table(spark, data_dir, CREW)
    credits = crew.select(
        "title_id",
        F.explode_outer(F.concat(F.coalesce("directors", F.array().cast("array<string>")),
                                 F.coalesce("writers", F.array().cast("array<string>"))))
        .alias("person_id"))
    per_crew_row = credits.join(people, "person_id", "left").groupBy("title_id").agg(
        F.lit(True).alias("_crew"),
        (F.count("person_id") == 0).alias("_no_credit"),
        (F.count_if(F.col("person_id").isNotNull() & F.col("_known").isNull()) > 0)
        .alias("_unresolved"))
    joined = titles.join(rated, "title_id", "left").join(per_crew_row, "title_id", "left")
    return joined.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("_rated").isNull()).alias("unrated"),
        F.count_if(F.col("_crew").isNull()).alias("no_crew"),
        F.count_if(F.coalesce(F.col("_no_credit"), F.lit(False))).alias("no_credit"),
        F.count_if(F.coalesce(F.col("_unresolved"), F.lit(False))).alias("unresolved"))


# The title types the catalog documents, in their canonical spelling.
CANONICAL_TITLE_TYPES = ("tvEpisode", "movie", "short", "tvSeries", "video", "tvMovie",
                         "tvMiniSeries", "tvSpecial", "videoGame", "tvShort")


def title_type_variants(spark: SparkSession, data_dir: str, min_votes: int = 50) -> DataFrame:
    """Raw title-type spellings of valid titles, the canonical type each one stands for (same text
    after trimming and ignoring case, NULL when none), and how many titles and eligible titles
    (rated with more than ``min_votes`` votes) carry it.  Rankings match types exactly, so every
    title under a misspelt variant is missing from its type's ranking.
    """
    canon = spark.createDataFrame([(t.lower(), t) for t in CANONICAL_TITLE_TYPES],
                                  "_key string, canonical_type string")
    titles = clean_table(spark, data_dir, TITLES).select("title_id", "title_type")
    ratings = clean_table(spark, data_dir, RATINGS).select("title_id", "num_votes")
    per_type = titles.join(ratings, "title_id", "left").groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("num_votes") > min_votes).alias("eligible_titles"))
    # Ten canonical names: a fixed, tiny table.
    joined = per_type.join(F.broadcast(canon), F.lower(F.trim(F.col("title_type"))) == F.col("_key"),
                           "left")
    return joined.select(
        "title_type", "canonical_type",
        F.coalesce(F.col("title_type") == F.col("canonical_type"), F.lit(False)).alias("is_canonical"),
        "titles", "eligible_titles")
