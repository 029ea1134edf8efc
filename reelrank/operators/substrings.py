"""Substring containment joins without comparing every pair.

``key occurs in text`` is answered by listing, for each text, its distinct substrings whose
lengths equal one of the key lengths present, and equi-joining them with the keys.  The work is
linear in the total text length times the number of distinct key lengths (a handful for catalog
ids), instead of the product of the two table sizes that a nested-loop join would cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_lengths(keys: DataFrame, key: str) -> list[int]:
    """Distinct lengths of the keys (at most the longest key length many values)."""
    rows = keys.select(F.length(key).alias("n")).where(F.col("n").isNotNull()).distinct().collect()
    return sorted(int(r["n"]) for r in rows)


def substrings_of_lengths(text: str, lengths: list[int]) -> F.Column:
    """Distinct substrings of ``text`` whose length is in ``lengths``, as an array column."""
    if not lengths:
        return F.array().cast("array<string>")
    lens = F.array(*[F.lit(n) for n in lengths])
    t = F.col(text)
    per_length = F.transform(
        F.filter(lens, lambda n: n <= F.length(t)),
        lambda n: F.when(n == 0, F.array(F.lit(""))).otherwise(
            F.transform(F.sequence(F.lit(1), F.length(t) - n + 1),
                        lambda i: F.substring(t, i, n))))
    return F.array_distinct(F.flatten(per_length))


def contains_join(texts: DataFrame, text: str, keys: DataFrame, key: str,
                  lengths: list[int] | None = None, broadcast_keys: bool = False) -> DataFrame:
    """Pairs (text row, key row) where the key occurs as a substring of the text.

    Each pair appears once even when the key occurs several times in the text.
    """
    if lengths is None:
        lengths = key_lengths(keys, key)
    exploded = texts.withColumn("_cand", F.explode(substrings_of_lengths(text, lengths)))
    right = F.broadcast(keys) if broadcast_keys else keys
    return exploded.join(right, F.col("_cand") == F.col(key), "inner").drop("_cand")
