"""Crew analyses over the clean reading: credit edges and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import four_digit_year
from reelrank.operators import credits as cr
from reelrank.operators.joins import materialize, shrink_to_keys
from reelrank.operators.ranking import top_n, top_n_per_group
from reelrank.plans.inputs import clean_table, clean_table_for_keys
from reelrank.plans.ranking import scored_documented
from reelrank.schemas import CREW, PEOPLE, RATINGS, TITLES


def _edges(spark, data_dir) -> DataFrame:
    return cr.credit_edges(clean_table(spark, data_dir, CREW))


def credit_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per credit: title, role, 1-based position in the list, person id."""
    return _edges(spark, data_dir).select("title_id", "role", "position", "person_id")


def known_for_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person and known-for position, resolved to the title with exactly that id."""
    people = clean_table(spark, data_dir, PEOPLE)
    titles = clean_table(spark, data_dir, TITLES).select("title_id", "primary_title", "title_type")
    edges = people.select("person_id", F.posexplode("known_for").alias("position", "title_id")) \
        .withColumn("position", (F.col("position") + 1).cast("int"))
    return edges.join(titles, "title_id", "left").select(
        "person_id", "position", "title_id", "primary_title", "title_type")


def person_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credited person: distinct titles directed and written, and the name when known."""
    edges = _edges(spark, data_dir)
    counts = edges.groupBy("person_id").agg(
        F.count_distinct(F.when(F.col("role") == "director", F.col("title_id"))).alias("directed"),
        F.count_distinct(F.when(F.col("role") == "writer", F.col("title_id"))).alias("written"))
    names = clean_table(spark, data_dir, PEOPLE).select("person_id", "name")
    return counts.join(names, "person_id", "left").select(
        "person_id", "name", "directed", "written")


def crew_scores(spark: SparkSession, data_dir: str, title_type: str = "movie") -> DataFrame:
    """Per role and person: eligible titles of the type, their mean rating and score, total votes."""
    scored = scored_documented(clean_table(spark, data_dir, TITLES),
                               clean_table(spark, data_dir, RATINGS), title_type)
    edges = _edges(spark, data_dir).select("title_id", "role", "person_id").distinct()
    joined = edges.join(scored.select("title_id", "average_rating", "num_votes", "score"),
                        "title_id", "inner")
    per_person = joined.groupBy("role", "person_id").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("average_rating").alias("mean_rating"),
        F.avg("score").alias("mean_score"),
        F.sum("num_votes").cast("long").alias("total_votes"))
    names = clean_table(spark, data_dir, PEOPLE).select("person_id", "name")
    return per_person.join(names, "person_id", "left").select(
        "role", "person_id", "name", "titles", "mean_rating", "mean_score", "total_votes")


def top_directors_by_votes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k directors by the summed votes of the distinct rated titles they direct."""
    directed = _edges(spark, data_dir).where(F.col("role") == "director") \
        .select("person_id", "title_id").distinct()
    ratings = clean_table(spark, data_dir, RATINGS).select("title_id", "num_votes")
    per_person = directed.join(ratings, "title_id", "left").groupBy("person_id").agg(
        F.coalesce(F.sum("num_votes"), F.lit(0)).cast("long").alias("total_votes"),
        F.count("num_votes").alias("rated_titles"))
    top = materialize(top_n(per_person, k, [F.desc("total_votes"), F.asc("person_id")]))
    names = shrink_to_keys(clean_table(spark, data_dir, PEOPLE), "person_id", top, "person_id") \
        .select("person_id", "name")
    return top.join(names, "person_id", "left") \
        .select("rank", "person_id", "name", "total_votes", "rated_titles").orderBy("rank")


def director_writer_pairs(spark: SparkSession, data_dir: str, m: int = 2) -> DataFrame:
    """Ordered (director, writer) pairs of different ids credited together on at least m titles.

    Pairs are formed inside each crew row (its directors times its writers), so the work is
    bounded by the credits of each title, and a busy person's pairs are counted with a map-side
    partial aggregate.
    """
    crew = clean_table(spark, data_dir, CREW).where(
        F.col("directors").isNotNull() & F.col("writers").isNotNull())
    pairs = crew.select("title_id", F.explode(F.array_distinct("directors")).alias("director_id"),
                        "writers") \
        .select("title_id", "director_id", F.explode(F.array_distinct("writers")).alias("writer_id")) \
        .where(F.col("director_id") != F.col("writer_id"))
    return pairs.groupBy("director_id", "writer_id").agg(F.count(F.lit(1)).alias("titles")) \
        .where(F.col("titles") >= m)


def person_career_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last start year of the titles each person directs or writes."""
    titles = clean_table(spark, data_dir, TITLES).select(
        "title_id", four_digit_year(F.col("start_year")).alias("year")) \
        .where(F.col("year").isNotNull())
    credits = _edges(spark, data_dir).select("person_id", "title_id").distinct()
    return credits.join(titles, "title_id", "inner").groupBy("person_id").agg(
        F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("titles"))


def crew_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title type, role and number of distinct credited ids: how many titles."""
    titles = clean_table(spark, data_dir, TITLES).select("title_id", "title_type")
    crew = clean_table(spark, data_dir, CREW)
    sized = crew.select(
        "title_id",
        F.explode(F.array(
            F.struct(F.lit("director").alias("role"),
                     F.size(F.array_distinct(F.coalesce("directors", F.array()))).alias("crew_size")),
            F.struct(F.lit("writer").alias("role"),
                     F.size(F.array_distinct(F.coalesce("writers", F.array()))).alias("crew_size")),
        )).alias("s")).select("title_id", "s.role", F.col("s.crew_size").cast("int").alias("crew_size"))
    return sized.join(titles, "title_id", "inner").groupBy("title_type", "role", "crew_size") \
        .agg(F.count(F.lit(1)).alias("titles"))


def people_known_for_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid person's known-for titles as names in list order, each id once.

    People are read once: each person's list is exploded with positions (a person without a
    list keeps one empty entry) and joined to titles by exact id.
    """
    people = clean_table(spark, data_dir, PEOPLE).select(
        "person_id", "name", F.posexplode_outer("known_for").alias("position", "known_id"))
    titles = clean_table(spark, data_dir, TITLES).select(
        F.col("title_id").alias("known_id"), F.col("primary_title").alias("known_title"))
    joined = people.join(titles, "known_id", "left")
    first_seen = F.array_sort(F.collect_set(F.when(
        F.col("known_title").isNotNull(), F.struct("position", "known_id", "known_title"))))
    per_person = joined.groupBy("person_id", "name").agg(first_seen.alias("_hits"))
    # Keep each id at its first position only.
    deduped = F.filter(
        "_hits", lambda x, i: ~F.exists(
            F.slice(F.col("_hits"), F.lit(1), i), lambda y: y["known_id"] == x["known_id"]))
    return per_person.select(
        "person_id", "name", deduped.alias("_ids")).select(
        "person_id", "name",
        F.when(F.size("_ids") > 0, F.array_join(
            F.transform("_ids", lambda x: x["known_title"]), cr.NAME_SEPARATOR))
        .alias("known_for_names"),
        F.size("_ids").cast("int").alias("resolved"))


def hot_credit_share(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per role: the k people with the most credits and their share of all credits in the role."""
    edges = _edges(spark, data_dir)
    # Written once: both the top k and the role totals read it.
    per_person = materialize(
        edges.groupBy("role", "person_id").agg(F.count(F.lit(1)).alias("credits")))
    totals = per_person.groupBy("role").agg(F.sum("credits").alias("_total"))
    top = top_n_per_group(per_person, ["role"], [F.desc("credits"), F.asc("person_id")], k)
    # One row per role.
    return top.join(F.broadcast(totals), "role").select(
        "role", "rank", "person_id", "credits",
        (F.col("credits") / F.col("_total")).alias("share"))


def profession_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profession: people listing it, how many of them hold a credit, and that share."""
    people = clean_table(spark, data_dir, PEOPLE).select(
        "person_id", F.explode(F.array_distinct("professions")).alias("profession"))
    credited = _edges(spark, data_dir).select("person_id").distinct() \
        .withColumn("_credited", F.lit(True))
    joined = people.join(credited, "person_id", "left")
    return joined.groupBy("profession").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("_credited").isNotNull()).alias("credited")) \
        .withColumn("share", F.col("credited") / F.col("people"))


def most_known_for_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top k title ids by how many valid people list them as known for."""
    people = clean_table(spark, data_dir, PEOPLE).select(
        "person_id", F.explode(F.array_distinct("known_for")).alias("title_id"))
    counts = people.groupBy("title_id").agg(F.count(F.lit(1)).alias("people"))
    top = materialize(top_n(counts, k, [F.desc("people"), F.asc("title_id")]))
    titles = clean_table_for_keys(spark, data_dir, TITLES, top, "title_id").select("title_id", "primary_title")
    return top.join(titles, "title_id", "left").select(
        "rank", "title_id", "primary_title", "people").orderBy("rank")


def person_top_titles(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per director and per writer, their top N titles of all types by the documented score."""
    scored = scored_documented(clean_table(spark, data_dir, TITLES), clean_table(spark, data_dir, RATINGS),
                               title_type=None).where(F.col("title_type").isNotNull()) \
        .select("title_id", "title_type", "primary_title", "score")
    credits = credit_edges(spark, data_dir).select("title_id", "role", "person_id").distinct()
    top = top_n_per_group(credits.join(scored, "title_id"), ["role", "person_id"],
                          [F.desc("score"), F.asc("title_id")], n)
    people = clean_table(spark, data_dir, PEOPLE).select("person_id", "name")
    return top.join(people, "person_id", "left").select(
        "role", "person_id", "rank", "name", "title_id", "title_type", "primary_title", "score")


def resolve_credits(spark: SparkSession, data_dir: str, title_type: str = "movie") -> DataFrame:
    """Per valid title of the type with a crew row: credited names per role, in credit order.

    The crew rows of the type are read once; a row without any credit keeps one empty credit so
    that it still yields its title.
    """
    titles = clean_table(spark, data_dir, TITLES).where(F.col("title_type") == title_type) \
        .select("title_id")
    crew = clean_table(spark, data_dir, CREW).join(titles, "title_id", "left_semi")
    credits = crew.select("title_id", F.explode(F.array(
        F.struct(F.lit("director").alias("role"), F.col("directors").alias("ids")),
        F.struct(F.lit("writer").alias("role"), F.col("writers").alias("ids")))).alias("r")) \
        .select("title_id", "r.role", F.posexplode_outer("r.ids").alias("position", "person_id"))
    people = clean_table(spark, data_dir, PEOPLE).select("person_id", "name", F.lit(True).alias("_known"))
    joined = credits.join(people, "person_id", "left")
    named = F.col("name").isNotNull()
    return joined.groupBy("title_id").agg(
        F.when(F.count_if((F.col("role") == "director") & named) > 0,
               cr.joined_in_order(F.when(F.col("role") == "director", F.col("name")),
                                  F.col("position"))).alias("director_names"),
        F.when(F.count_if((F.col("role") == "writer") & named) > 0,
               cr.joined_in_order(F.when(F.col("role") == "writer", F.col("name")),
                                  F.col("position"))).alias("writer_names"),
        F.count_if(F.col("person_id").isNotNull() & F.col("_known").isNull()).cast("int").alias("unresolved"))


def resolve_known_for_documented(spark: SparkSession, data_dir: str,
                                 title_type: str = "movie") -> DataFrame:
    """Per valid title of the type with a crew row: same-type titles its directors and writers
    are known for, by exact id, each once, in id order.

    Crew and people are read once.  The titles table is needed twice (to pick crew rows of the
    type and to name known-for ids), so its three needed columns are deduplicated and written
    once.
    """
    titles = materialize(clean_table(spark, data_dir, TITLES)
                         .where(F.col("title_type") == title_type)
                         .select("title_id", "primary_title"))
    crew = clean_table(spark, data_dir, CREW).join(titles.select("title_id"), "title_id",
                                                   "left_semi")
    credits = crew.select("title_id", F.explode(F.array(
        F.struct(F.lit("director").alias("role"), F.col("directors").alias("ids")),
        F.struct(F.lit("writer").alias("role"), F.col("writers").alias("ids")))).alias("r")) \
        .select("title_id", "r.role", F.explode_outer("r.ids").alias("person_id"))
    persons = clean_table(spark, data_dir, PEOPLE).select(
        "person_id", F.explode("known_for").alias("known_id"))
    targets = titles.select(F.col("title_id").alias("known_id"),
                            F.col("primary_title").alias("known_title"))
    hits = credits.join(persons, "person_id", "left").join(targets, "known_id", "left")

    def role_list(role: str):
        found = F.array_sort(F.collect_set(F.when(
            (F.col("role") == role) & F.col("known_title").isNotNull(),
            F.struct("known_id", "known_title"))))
        return F.when(F.size(found) > 0, F.array_join(
            F.transform(found, lambda x: x["known_title"]), cr.NAME_SEPARATOR))

    return hits.groupBy("title_id").agg(
        role_list("writer").alias("writer_known_for"),
        role_list("director").alias("director_known_for"))
