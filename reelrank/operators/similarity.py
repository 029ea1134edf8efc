"""Set similarity joins.

``near_duplicate_sets`` finds all pairs of word sets with high Jaccard similarity.  Sets that are
similar enough share one of their few rarest words, so only those are joined: common words, whose
sets would pair up in great numbers, are left out of the join unless a set has nothing rarer.
Identical sets are merged first, so a set repeated by thousands of titles is one item, and every
candidate is confirmed with its exact similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(None)).otherwise(inter / union)


def near_duplicate_sets(items: DataFrame, id_col: str, words_col: str, threshold: float = 0.7) -> DataFrame:
    """``id_a, id_b, similarity`` (id_a < id_b) for all items whose word sets have Jaccard
    similarity of at least ``threshold``."""
    from pyspark.sql import Window
    from reelrank.operators.joins import materialize

    sets = materialize(items.select(F.col(id_col).alias("_id"),
                                    F.array_sort(F.array_distinct(F.col(words_col))).alias("_set"))
                       .where(F.size("_set") > 0))
    groups = materialize(sets.groupBy("_set").agg(F.min("_id").alias("_gid")))
    members = materialize(sets.join(groups, "_set").select("_id", "_gid"))

    members_words = groups.select("_gid", F.size("_set").alias("_n"), F.explode("_set").alias("_w"))
    frequency = members_words.groupBy("_w").agg(F.count(F.lit(1)).alias("_f"))
    rarest_first = Window.partitionBy("_gid").orderBy("_f", "_w")
    slack = 1e-9  # keeps whole products such as 0.7 * 10 from being rounded up
    rare = materialize(
        members_words.join(frequency, "_w").withColumn("_r", F.row_number().over(rarest_first))
        .where(F.col("_r") <= F.col("_n") - F.ceil(F.col("_n") * threshold - slack) + 1)
        .select("_w", "_gid", "_n", "_r").join(groups, "_gid").select("_w", "_gid", "_n", "_r", "_set"))
    a, b = rare.toDF("_w", "_ga", "_na", "_ra", "_sa"), rare.toDF("_w", "_gb", "_nb", "_rb", "_sb")
    # From their first common word on, both sets need enough words left to reach the threshold.
    reachable = 1 + F.least(F.col("_na") - F.col("_ra"), F.col("_nb") - F.col("_rb"))
    needed = (F.col("_na") + F.col("_nb")) * (threshold / (1 + threshold)) - slack
    # Candidates are many more than similar pairs, so they are compared where they meet and never moved.
    similar = materialize(
        a.join(b, "_w").where((F.col("_ga") < F.col("_gb")) & (reachable >= needed))
        .select("_ga", "_gb", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold).distinct())

    ma = members.select(F.col("_id").alias("id_x"), F.col("_gid").alias("_ga"))
    mb = members.select(F.col("_id").alias("id_y"), F.col("_gid").alias("_gb"))
    across = similar.join(ma, "_ga").join(mb, "_gb").select("id_x", "id_y", "similarity")
    same = ma.join(mb, F.col("_ga") == F.col("_gb")).where(F.col("id_x") < F.col("id_y")) \
        .select("id_x", "id_y", F.lit(1.0).alias("similarity"))
    pairs = across.unionByName(same)
    return pairs.select(F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b"),
                        "similarity")


def _subsets(values: Column) -> Column:
    """All non-empty subsets of a (small, sorted) array, as sorted arrays."""
    n = F.size(values)
    masks = F.sequence(F.lit(1), F.pow(F.lit(2), n).cast("int") - 1)
    return F.transform(masks, lambda m: F.filter(
        values, lambda _x, i: F.pmod(F.floor(m / F.pow(F.lit(2), i)), F.lit(2)) == 1))


def top_similar_sets(sets: DataFrame, id_col: str, set_col: str, k: int,
                     hot_degree: int = 200, max_hot_per_item: int = 12) -> DataFrame:
    """For each item, its ``k`` most Jaccard-similar other items (similarity > 0), exactly.

    Items with equal sets form one class, named by its least id and holding its k + 1 least ids;
    classes are compared, and each item then takes its k best from its class's neighbours.

    Classes sharing a member are candidates, but a member held by very many items (a "hot"
    member) would make its items' pairs quadratic.  So:

    * pairs through ordinary members (at most ``hot_degree`` items each) are listed directly;
    * for items that share only hot members, note that among the items containing a given set
      Q of hot members, one with a smaller set (then a smaller id) is at least as similar to any
      item t whose overlap with them is Q.  So for each non-empty subset Q of an item's hot
      members only the first k + 1 items of Q's group, by (set size, id), can be in its top k;
      each item's subsets are joined with those group heads;
    * items with more than ``max_hot_per_item`` hot members (too many subsets) are paired with
      every item sharing a hot member with them, in both directions.

    Every candidate's similarity is then computed exactly and the top k kept per item.
    """
    from reelrank.operators.joins import broadcast_if_small, materialize
    from reelrank.operators.ranking import top_n_per_group

    all_items = materialize(sets.select(F.col(id_col).alias("_id"),
                                        F.array_sort(F.array_distinct(F.col(set_col))).alias("_s"))
                            .where(F.size("_s") > 0))
    items = materialize(top_n_per_group(all_items, ["_s"], [F.asc("_id")], k + 1).groupBy("_s").agg(
        F.min("_id").alias("_t"), F.collect_list("_id").alias("_ids")))
    members = items.select("_t", F.explode("_s").alias("_m"), F.size("_s").alias("_n"))
    degree = members.groupBy("_m").agg(F.count(F.lit(1)).alias("_d"))
    hot = materialize(degree.where(F.col("_d") > hot_degree).select("_m"))
    hot_b = broadcast_if_small(hot)

    hot_members = members.join(hot_b, "_m", "left_semi")
    hot_sets = materialize(hot_members.groupBy("_t", "_n").agg(
        F.array_sort(F.collect_list("_m")).alias("_h")))
    # Each set again, its ordinary members first: the first one that two sets share names their pair.
    sorted_sets = materialize(items.select("_t", "_s").join(hot_sets.select("_t", "_h"), "_t", "left")
                              .withColumn("_h", F.coalesce("_h", F.array().cast("array<string>")))
                              .withColumn("_c", F.array_except("_s", "_h")).select("_t", "_c", F.concat("_c", "_h").alias("_s")))
    cold = sorted_sets.select("_t", "_s", F.explode("_c").alias("_m"))
    # Candidates are many more than the pairs kept, so they are compared where they meet.
    scored_cold = cold.join(cold.toDF("_u", "_su", "_m"), "_m") \
        .where((F.col("_t") != F.col("_u")) & (F.get(F.array_intersect("_s", "_su"), F.lit(0)) == F.col("_m"))) \
        .select("_t", "_u", jaccard(F.col("_s"), F.col("_su")).alias("similarity"))

    small = hot_sets.where(F.size("_h") <= max_hot_per_item)
    big = hot_sets.where(F.size("_h") > max_hot_per_item)

    subsets = small.select("_t", "_n", F.explode(_subsets(F.col("_h"))).alias("_q"))
    heads = top_n_per_group(subsets, ["_q"], [F.asc("_n"), F.asc("_t")], k + 1, rank_col="_r") \
        .select("_q", F.col("_t").alias("_u"))
    pairs_hot = subsets.select("_t", "_q").join(heads, "_q").where(F.col("_t") != F.col("_u")) \
        .select("_t", "_u")

    big_members = big.select("_t", F.explode("_h").alias("_m"))
    via_big = big_members.join(hot_members.select(F.col("_t").alias("_u"), "_m"), "_m") \
        .where(F.col("_t") != F.col("_u")).select("_t", "_u")
    pairs_big = via_big.unionByName(via_big.select(F.col("_u").alias("_t"), F.col("_t").alias("_u")))

    candidates = pairs_hot.unionByName(pairs_big).distinct()
    scored_hot = candidates.join(sorted_sets, "_t").join(items.select(F.col("_t").alias("_u"), F.col("_s").alias("_su")), "_u") \
        .where(~F.arrays_overlap("_c", "_su")).select("_t", "_u", jaccard(F.col("_s"), F.col("_su")).alias("similarity"))
    scored = scored_cold.unionByName(scored_hot).where(F.col("similarity") > 0)
    top = top_n_per_group(scored, ["_t"], [F.desc("similarity"), F.asc("_u")], k)
    neighbours = items.select("_t", F.lit(1.0).alias("similarity"), "_ids").unionByName(
        top.join(items.select(F.col("_t").alias("_u"), "_ids"), "_u").select("_t", "similarity", "_ids"))
    # At most (k + 1) squared rows per class.
    best = neighbours.select("_t", (-F.col("similarity")).alias("_d"), F.explode("_ids").alias("_id")) \
        .groupBy("_t").agg(F.slice(F.array_sort(F.collect_list(F.struct("_d", "_id"))), 1, k + 1).alias("_best"))
    of_class = items.select("_s", "_t").join(best, "_t").select("_s", "_best")
    others = F.slice(F.filter("_best", lambda x: x["_id"] != F.col("_id")), 1, k)
    return all_items.join(of_class, "_s").select("_id", F.posexplode(others).alias("_p", "_o")).select(
        F.col("_id").alias(id_col), (F.col("_p") + 1).cast("int").alias("rank"),
        F.col("_o._id").alias("other_id"), (-F.col("_o._d")).alias("similarity"))
