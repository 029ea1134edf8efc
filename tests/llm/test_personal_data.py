import hashlib
import random
import re

from reelrank.llm import personal_data as pd

# Reserved example domains and addresses, and invented numbers.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CARD_NUMBER, OTHER_CARD = "4111 1111 1111 1111", "5500005555555559"


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base(text):
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    out = [("email", m) for m in EMAIL.finditer(text)]
    out += [("ip", m) for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
    out += [("card", m) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [("phone", m) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return [f"{k}:{m.start()}:{m.end()}" for k, m in out]


def test_base_spans_equal_brute_force_and_merged_spans_are_added(spark, tables):
    rng = random.Random(6)
    parts = ["a.b@x.example", "@", ".", "..", "_c@d.e", " ", "-", "192.0.2.7", "192.0.2.300", "1.2.3.4.5.6.7.8", CARD_NUMBER,
             OTHER_CARD, "4111111111111112", "+1 (202) 555-0143", "+", "12", "é", "🙂", "\n", "word", "(at)", "x", "007.0.0.1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(400)]
    texts += [None, "", "1" * 50_000, "a" * 50_000 + "@", "+" + "1" * 3000, "1 " * 5000, "é🙂 a@b.example. " * 300]
    texts += [f"call {rng.choice(['me', 'us'])} +1 (202) 555-01{i:02} or x{i}@mail.example now, from 192.0.2.{i}, with {OTHER_CARD}." for i in range(40)]
    merged = "thth +1 (202) 555-0143 " + OTHER_CARD + " word"
    texts.append(merged)
    docs = list(enumerate(texts)) + [(3, texts[3])]
    rows = pd.document_personal_data(spark, tables(documents=(docs, "doc_id long, text string"))).collect()
    assert len(rows) == len(docs)
    for r in rows:
        want = base(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (texts[r.doc_id], want, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in pd.KINDS]
        assert set(want) <= set(r.spans.split(",")) | {""}
    assert next(r for r in rows if texts[r.doc_id] == merged).spans == "card:23:39,phone:5:22"


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.example, é +1 (202) 555-0143!", "x"), (1, None, "y"), (2, "clean", None), (2, "clean", None), (3, "c@d.example", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    got = pd.redacted(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "mail [EMAIL], é [PHONE]!", "x"), *rows[1:4], (3, "[EMAIL]", "z")], key=str)
    assert pd.redacted(docs.where("doc_id = 2")).count() == 2
    assert pd.redacted(docs.limit(0)).count() == 0


def test_every_checked_span_counts_as_an_example(spark):
    n = 25_000
    # addresses made up for the test
    docs = spark.range(n).selectExpr("id as doc_id", "concat('write to u', id % 7, '@site.example today') as text")
    examples = pd.span_examples(pd.find_spans(docs, "doc_id"))
    assert {r.label: r.weight for r in examples.groupBy("label").agg({"weight": "sum"}).toDF("label", "weight").collect()} == {0.0: n, 1.0: n}
    assert examples.count() <= 4
