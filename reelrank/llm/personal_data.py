"""Personal data in texts, in column expressions and boosted trees only.

Plain patterns find e-mail addresses, IP addresses, card and phone numbers and check them.  They
miss spans that run into a neighbour: a phone number followed by a card number is one long run of
digits that fails every check.  So stricter formats propose further, possibly overlapping
candidates, and gradient-boosted trees score each by its format and context.  The trees learn from
the spans that passed the checks and from the same spans read backwards, which have the same
characters in no valid format.  All of them count, for the trees and for each kind's threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import materialize

KINDS = ("email", "ip", "card", "phone")

#: ``\G`` and the look-behinds only keep the search from retrying inside a run that has failed.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Strict formats, which find a span beside others.
CANDIDATE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?: ?(?:\(at\)|\[at\]) ?|@)[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z]{2,12}+)++",
    "ip": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])",
}
DECOYS_PASSED = 0.01
CONTEXT = 12

_SPANS = "array<struct<kind:int,start:int,end:int,value:string,before:string,after:string>>"


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """Matches of a pattern with their offsets: the gaps between them tell where each lies."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(_SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(CONTEXT)).alias("before"), F.left(part["next"], F.lit(CONTEXT)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(F.slice(gaps, 1, F.size(found)), F.arrays_zip(found.alias("value"), F.slice(gaps, 2, F.size(found)).alias("next")),
                       lambda gap, v: F.struct(gap.alias("gap"), v["value"].alias("value"), v["next"].alias("next")))
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def worth(i: Column) -> Column:
        digit = F.substring(digits, i + 1, F.lit(1)).cast("int")
        doubled = digit * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda n, i: n + worth(i))
    return F.when(F.length(digits).between(1, 19), total % 10 == 0).otherwise(False)


def _parts_fit(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda p: F.coalesce(p.try_cast("double"), F.lit(999.0)) <= 255)


def _valid(span: Column) -> Column:
    value, n = span["value"], F.length(_digits(span["value"]))
    return F.when(span["kind"] == 0, True).when(span["kind"] == 1, _parts_fit(value)) \
        .when(span["kind"] == 2, n.between(13, 19) & _luhn(value)).otherwise(n.between(9, 15))


def _places(spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def find_spans(docs: DataFrame, key: str) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``row, key``, the checked ``base`` spans and the
    ``candidates``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), text.alias("text"))
    hint = {"email": F.col("text").rlike("@|[(\\[]at[)\\]]"), "phone": F.contains(F.col("text"), F.lit("+")),
            "ip": F.lit(True), "card": F.lit(True)}

    def all_kinds(patterns: dict[str, str]) -> Column:
        return F.concat(*[F.when(hint[k], _matches(F.col("text"), i, patterns[k])).otherwise(F.array().cast(_SPANS))
                          for i, k in enumerate(KINDS)])

    found = rows.select("key", all_kinds(BASE_PATTERNS).alias("base"), F.when(
        F.col("text").rlike("[0-9]|@|[(\\[]at[)\\]]"), all_kinds(CANDIDATE_PATTERNS)).otherwise(F.array().cast(_SPANS)).alias("candidates"))
    return materialize(found.select(F.monotonically_increasing_id().alias("row"), "key", F.filter("base", _valid).alias("base"), "candidates"))


_FEATURES = ("digits", "length", "at", "groups", "luhn", "parts_fit", "plus", "letters", "ending", "glued_before", "glued_after",
             "introduced", "kind_0", "kind_1", "kind_2", "kind_3")


def _with_numbers(spans: DataFrame) -> DataFrame:
    """Format and context of each ``span``, as a column for each of the features."""
    value, s = F.col("span.value"), F.col("span")
    numbers = {
        "digits": F.length(_digits(value)), "length": F.length(value), "at": F.instr(value, "@"), "groups": F.size(F.split(value, "[^0-9]+")),
        "luhn": _luhn(value), "parts_fit": _parts_fit(value), "plus": F.startswith(value, F.lit("+")),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "ending": F.length(F.regexp_extract(value, r"@.*\.([A-Za-z]+)$", 1)),
        "glued_before": s["before"].rlike("[A-Za-z0-9]$"), "glued_after": s["after"].rlike("^[A-Za-z0-9]"),
        "introduced": s["before"].rlike(r"[:=] ?\"?$"), **{f"kind_{i}": s["kind"] == i for i in range(len(KINDS))}}
    return spans.withColumns({n: F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in numbers.items()})


def _assembled(numbers: DataFrame) -> DataFrame:
    """The features as one vector, ``features``."""
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(numbers).drop(*_FEATURES)


@dataclass
class SpanModel:
    trees: GBTClassificationModel | None
    thresholds: dict[int, float]

    def scored(self, numbers: DataFrame) -> DataFrame:
        return self.trees.transform(_assembled(numbers)).withColumn("score", vector_to_array("probability")[1]) \
            .drop("features", "rawPrediction", "probability", "prediction")


def span_examples(found: DataFrame) -> DataFrame:
    """All checked spans (``label`` 1) and their decoys (0).  Those with equal features are one row,
    whose ``weight`` is their number."""
    spans = found.select(F.explode("base").alias("span"))
    backwards = F.struct("span.kind", "span.start", "span.end", F.reverse("span.value").alias("value"), "span.before", "span.after")
    decoys = spans.select(backwards.alias("span"), F.lit(0.0).alias("label")) \
        .where(F.col("span.kind").isin(0, 3) | ~_valid(F.col("span")))
    examples = spans.select("span", F.lit(1.0).alias("label")).union(decoys)
    return _with_numbers(examples).groupBy(F.col("span.kind").alias("kind"), "label", *_FEATURES) \
        .agg(F.count("*").alias("weight"))


def fit_span_model(found: DataFrame) -> SpanModel:
    """Trees that tell checked spans from decoys.  Without checked spans there is nothing to learn
    and no candidate passes."""
    examples = materialize(span_examples(found))
    if examples.limit(1).count() == 0:
        return SpanModel(None, {})
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1, labelCol="label", weightCol="weight")
    model = SpanModel(trees.fit(_assembled(examples)), {})
    passed = model.scored(examples.where("label = 0")).groupBy("kind").agg(
        F.percentile("score", F.lit(1 - DECOYS_PASSED), F.col("weight")).alias("least")).collect()  # a row for each kind
    model.thresholds = {kind: max(0.5, least) for kind, least in passed}
    return model


def personal_spans(docs: DataFrame, key: str) -> DataFrame:
    """For each row of ``docs`` (with a ``text``): ``key``, ``base`` and ``added`` spans, arrays of
    ``(kind, start, end)`` with offsets in code points.

    Added spans overlap neither base spans nor each other.  NULL and empty texts have none;
    repeated rows get equal answers; other columns are ignored.
    """
    found = find_spans(docs, key)
    model = fit_span_model(found)
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    answers = found.select("row", F.col("key").alias(key), _places(F.col("base")).alias("base"))
    if model.trees is None:
        return answers.select(key, "base", none.alias("added"))
    new = F.filter("candidates", lambda c: ~F.exists("base", lambda b: _overlap(b, c)))
    scored = model.scored(_with_numbers(found.select("row", F.explode(new).alias("span"))))
    least = F.coalesce(*[F.when(F.col("span.kind") == k, F.lit(t)) for k, t in model.thresholds.items()], F.lit(2.0))
    passed = scored.where(F.col("score") > least).groupBy("row").agg(F.collect_list(F.struct(
        "score", "span.kind", "span.start", "span.end")).alias("_all"))
    best = F.filter("_all", lambda a: ~F.exists("_all", lambda b: _overlap(a, b) & (b > a)))
    return answers.join(passed.select("row", _places(best).alias("added")), "row", "left") \
        .select(key, "base", F.coalesce("added", none).alias("added"))


def _listed(spans: Column) -> Column:
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: base spans counted and digested, and all spans listed."""
    spans = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    counts = [(F.size("base") - F.size(F.array_remove(F.col("base")["kind"], i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs``, all rows and columns kept, with each span in ``text`` replaced by its kind, such
    as ``[EMAIL]``.  Base spans that overlap are replaced together, by the first one's kind."""
    texts = docs.where(F.col("text").isNotNull()).select(F.md5(F.col("text").cast("binary")).alias("_text"), "text")
    spans = personal_spans(texts, "_text").select("_text", F.concat("base", "added").alias("_spans")) \
        .where(F.size("_spans") > 0).dropDuplicates(["_text"])
    joined = docs.join(spans, F.md5(docs["text"].cast("binary")) == spans["_text"], "left")
    text, labels = docs["text"], F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ordered = F.array_sort(F.transform(spans["_spans"], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], kept, F.when(inside, "").otherwise(F.get(labels, span["kind"]))).alias("out"))

    done = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return joined.select(*[F.coalesce(done, text).alias("text") if c == "text" else docs[c] for c in docs.columns])
