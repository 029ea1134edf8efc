"""Crew credits: edges, names and known-for titles.

Credits are exploded from the crew lists with their 1-based position, which keeps credit order
for the joined names.  Name lookups never shuffle the people table: the credited ids are
collected into a size-checked broadcast and people are filtered by a semi join where they are
read (see ``shrink_to_keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.substrings import contains_join

# Credit roles and the crew columns that list them.
ROLES = (("director", "directors"), ("writer", "writers"))
# Separator between names (and known-for titles) in the report, with a space on each side.
NAME_SEPARATOR = " , "


def credit_edges(crew: DataFrame, roles=ROLES) -> DataFrame:
    """``title_id, role, position, person_id`` for every entry of the clean crew lists.

    One pass over the crew rows: each row becomes one (role, list) pair per role, and each list
    is exploded with its position.  NULL lists give no rows.
    """
    per_role = crew.select("title_id", F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(column).alias("ids"))
        for role, column in roles])).alias("r"))
    return per_role.select("title_id", "r.role", F.posexplode("r.ids").alias("position", "person_id")) \
        .withColumn("position", (F.col("position") + 1).cast("int"))


def joined_in_order(values: Column, order: Column, sep: str = NAME_SEPARATOR) -> Column:
    """Aggregate: ``values`` joined with ``sep`` in ascending ``order`` (then value)."""
    collected = F.array_sort(F.collect_list(F.struct(order.alias("o"), values.alias("v"))))
    return F.array_join(F.transform(collected, lambda x: x["v"]), sep)


def resolve_names(edges: DataFrame, people: DataFrame) -> DataFrame:
    """Per (title, role): names of resolvable credited people in credit order (NULL when none
    resolve), and the number of credits whose person is unknown."""
    joined = edges.join(people.select("person_id", "name"), "person_id", "left")
    return joined.groupBy("title_id", "role").agg(
        F.when(F.count("name") > 0, joined_in_order(F.col("name"), F.col("position")))
        .alias("names"),
        F.sum(F.when(F.col("name").isNull() & F.col("person_id").isNotNull(), 1)
              .otherwise(0)).alias("unresolved"))


def known_for_exact(edges: DataFrame, people: DataFrame, titles_for, match_type: bool = True
                    ) -> DataFrame:
    """Per (title, role): primary titles whose id exactly equals an entry of the known-for list of
    any credited person in that role, each id once, ordered by id.

    ``titles_for(keys, key_col)`` returns the titles whose id occurs in ``keys[key_col]`` (or
    simply all titles).  ``edges`` carries ``title_type`` when ``match_type`` is set; only titles
    of the same type count.
    """
    persons = people.select("person_id", F.explode("known_for").alias("known_id"))
    wanted = edges.join(persons, "person_id", "inner")
    cols = ["title_id", "role", "known_id"] + (["title_type"] if match_type else [])
    wanted = wanted.select(*cols).distinct()
    targets = titles_for(wanted, "known_id").select(
        F.col("title_id").alias("known_id"), F.col("primary_title").alias("known_title"),
        F.col("title_type").alias("known_type"))
    cond = [wanted["known_id"] == targets["known_id"]]
    if match_type:
        cond.append(wanted["title_type"] == targets["known_type"])
    hits = wanted.join(targets, cond, "inner").select(
        "title_id", "role", wanted["known_id"], "known_title")
    return hits.groupBy("title_id", "role").agg(
        joined_in_order(F.col("known_title"), F.col("known_id")).alias("known_for"))


def known_for_substring(kept: DataFrame, text_cols: tuple[str, ...], id_col: str = "title_id",
                        title_col: str = "primary_title") -> list[DataFrame]:
    """The literal known-for lookup among a small set of kept rows, for each known-for column.

    For each kept row with a non-empty known-for text, the primary titles of kept rows whose id
    occurs in that text as a substring, joined with " , " in id order.  Grouped by the row's id,
    so rows repeated by duplicate people share one combined value.  The key set (the kept ids)
    is size-checked and measured once for all columns.
    """
    from reelrank.operators.joins import broadcast_if_small
    from reelrank.operators.substrings import key_lengths

    keys = kept.select(F.col(id_col).alias("_b_id"), F.col(title_col).alias("_b_title"))
    lengths = key_lengths(keys, "_b_id")
    keys = broadcast_if_small(keys)
    results = []
    for text_col in text_cols:
        texts = kept.select(F.col(id_col).alias("_a_id"), F.col(text_col).alias("_text")) \
            .where(F.col("_text").isNotNull() & (F.col("_text") != ""))
        pairs = contains_join(texts, "_text", keys, "_b_id", lengths=lengths)
        results.append(pairs.groupBy("_a_id").agg(
            joined_in_order(F.col("_b_title"), F.concat_ws("\u0000", "_b_id", "_b_title"))
            .alias("_known_for")))
    return results
