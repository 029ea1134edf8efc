"""Quality rules for texts, and robust outliers of their statistics, in column expressions only.

Fixed rules reject very short and very repetitive texts.  The rest are compared with texts of the
same language and source: word length, symbols, repeated lines and repeated phrases form a vector,
and a text is rejected if its Mahalanobis distance from the group's minimum-covariance-determinant
estimate is far beyond what normal texts have.  The estimate comes from the three quarters of a
group that lie closest together, found by concentration steps, so junk texts can't shift it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SUBSET = 0.75
CONCENTRATION_STEPS = 3
#: Squared distances beyond this are outliers; of four normal variables, one in 10**9 is.
MAX_DISTANCE = 48.0
#: Median of the squared length of four normal variables.
_MEDIAN_DISTANCE = 3.357
#: Least standard deviation of each statistic, so that groups where it never varies don't reject
#: the first text where it does.
LEAST_DEVIATION = (0.05, 0.05, 0.1, 0.1)
_N = len(LEAST_DEVIATION)

_SPACE = r"[ \t-\r]+"


def _covered(positions: Column, width: int) -> Column:
    """Words inside windows that begin at sorted ``positions``."""
    return F.aggregate(positions, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reached")), lambda s, at: F.struct(
        (s["n"] + at + width - F.greatest(at, s["reached"])).alias("n"), (at + width).alias("reached")))["n"]


def with_text_statistics(docs: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``."""
    rest = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(
        *rest, F.array_remove(F.split(body, _SPACE), "").alias("_words"),
        (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("_lines"))
    word = F.col("_words")
    hashed = cut.withColumn("_windows", F.when(F.size(word) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(word) - WINDOW), lambda i: F.xxhash64(*[F.get(word, i + j) for j in range(WINDOW)])))
        .otherwise(F.array().cast("array<bigint>")))
    windows = F.col("_windows")
    # most texts repeat no window; only the others are sorted
    ordered = hashed.withColumn("_sorted", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.array_sort(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.col("_sorted")
    repeated = F.array_sort(F.transform(F.filter(pairs, lambda p, i: F.coalesce(
        F.when(i > 0, F.get(pairs, i - 1)["h"] == p["h"]), F.lit(False)) | F.coalesce(
        F.get(pairs, i + 1)["h"] == p["h"], F.lit(False))), lambda p: p["i"]))
    return ordered.select(
        *rest, F.size(word).cast("long").alias("n_words"), F.length(F.array_join(word, "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(pairs.isNotNull(), _covered(repeated, WINDOW)), F.lit(0)).cast("long").alias("n_repeat_words"))


def _vector() -> list[Column]:
    """Transformed statistics; constants in the quotients steady those of short texts."""
    n = F.col("n_words")
    return [F.log((F.col("word_chars") + 180) / (n + 30)), F.sqrt(F.col("n_symbols") / (n + 30)),
            F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5)), F.sqrt(F.col("n_repeat_words") / (n + 30))]


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis ``_distance`` by their group's Cholesky factor."""
    out = rows.join(estimates, "_group")
    for i in range(_N):
        rest = F.col(f"_x{i}") - F.col(f"_m{i}")
        for j in range(i):
            rest = rest - F.col(f"_l{i}{j}") * F.col(f"_y{j}")
        out = out.withColumn(f"_y{i}", rest / F.col(f"_l{i}{i}"))
    return out.select(*rows.columns, sum(F.col(f"_y{i}") ** 2 for i in range(_N)).alias("_distance"))


def _estimates(chosen: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group's chosen rows."""
    out = chosen.groupBy("_group").agg(
        *[F.avg(f"_x{i}").alias(f"_m{i}") for i in range(_N)],
        *[F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_s{i}{j}") for i in range(_N) for j in range(i + 1)])
    for i in range(_N):
        for j in range(i + 1):
            rest = F.col(f"_s{i}{j}") + (LEAST_DEVIATION[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            out = out.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"_l{j}{j}"))
    return out.drop(*[f"_s{i}{j}" for i in range(_N) for j in range(i + 1)])


def judge_quality(docs: DataFrame, key: str, group_by: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``key``, its statistics, ``base_failed, distance, kept``.

    NULL and empty texts have no words and fail.  A NULL in ``group_by`` is a group of its own.
    Repeated rows count and are judged one by one; other columns are ignored.
    """
    group = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in group_by])
    counted = with_text_statistics(docs.select(F.col(key).alias("_key"), group.alias("_group"), F.col("text").cast("string").alias("_text")), "_text")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = materialize(counted.withColumn("base_failed", failed).withColumns({f"_x{i}": x for i, x in enumerate(_vector())}))
    normal = rows.where("not base_failed").select("_group", *[f"_x{i}" for i in range(_N)])
    quartiles = normal.groupBy("_group").agg(*[
        F.percentile_approx(f"_x{i}", [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in range(_N)])
    estimates = quartiles.select(
        "_group", *[F.col(f"_q{i}")[1].alias(f"_m{i}") for i in range(_N)],
        *[(F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0] + LEAST_DEVIATION[i] if i == j else F.lit(0.0)).alias(f"_l{i}{j}")
          for i in range(_N) for j in range(i + 1)])
    for _ in range(CONCENTRATION_STEPS):
        measured = _distances(normal, materialize(estimates))
        nearest = measured.groupBy("_group").agg(F.percentile_approx("_distance", SUBSET, 1000).alias("_most"))
        estimates = _estimates(measured.join(nearest, "_group").where("_distance <= _most"))
    estimates = materialize(estimates)
    # the subset's covariance is too small for the whole group; its median distance tells by how much
    scale = _distances(normal, estimates).groupBy("_group").agg(F.greatest(
        F.percentile_approx("_distance", 0.5, 1000) / _MEDIAN_DISTANCE, F.lit(1.0)).alias("_scale"))
    known = estimates.join(scale, "_group")
    # a group in which all texts fail has no estimate and needs none
    judged = _distances(rows, known.select(*estimates.columns)).join(scale, "_group") \
        .withColumn("distance", F.col("_distance") / F.col("_scale")).drop("_distance", "_scale")
    alone = rows.join(known.select("_group"), "_group", "left_anti").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(alone).select(
        F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether it is kept."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
