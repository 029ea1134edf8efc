import pytest

from reelrank.operators import clean, coded
from reelrank.schemas import CREW_SPEC, PEOPLE_SPEC, RATING_SPEC, TITLE_SPEC

T = "\t"


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def parse(spark, spec, *values):
    return [tuple(r) for r in coded.read_coded(lines(spark, *values), spec).collect()]


def reasons(spark, spec, reader, *values):
    df = reader(lines(spark, *values), spec)
    return sorted(r["reason"] for r in df.collect())


def test_literal_ratings_pad_and_parse(spark):
    assert parse(spark, RATING_SPEC, f"t1{T}7.5{T}120") == [("t1", 7.5, 120)]
    assert parse(spark, RATING_SPEC, f"t1{T}7.5") == [("t1", 7.5, 0)]
    assert parse(spark, RATING_SPEC, f"t1{T}7.5{T}") == [("t1", 7.5, 0)]
    assert parse(spark, RATING_SPEC, "t1") == [("t1", 0.0, 0)]
    # Thousands separators and comma decimals lose everything after the comma.
    assert parse(spark, RATING_SPEC, f"t1{T}7,5{T}120") == [("t1", 7.0, 0)]
    assert parse(spark, RATING_SPEC, f"t1{T}6.1{T} 1204") == [("t1", 6.1, 1204)]


def test_literal_ratings_rejects(spark):
    got = reasons(spark, RATING_SPEC, coded.coded_rejects,
                  f"t1{T}\\N{T}120", f"t1{T}{T}120", f"t1{T}7.5{T}120{T}x", f"t1{T}7.5{T}99999999999")
    assert got == ["bad_rating", "bad_rating", "bad_votes", "too_many_fields"]


def test_literal_strict_reading_names_the_line(spark):
    with pytest.raises(coded.RejectedLineError, match="too_many_fields"):
        coded.read_coded(lines(spark, f"t1{T}7.5{T}120{T}x"), RATING_SPEC, strict=True)


def test_literal_crew_and_titles_and_people(spark):
    assert parse(spark, CREW_SPEC, f"t1{T}n1{T}\\N") == [("t1", "n1", "\\N")]
    assert parse(spark, CREW_SPEC, f"t1{T}n1,n2{T}n3") == [("t1", "n1", "")]
    row = f"t1{T}short{T}A{T}À{T}0{T}1999{T}\\N{T}4{T}Drama"
    assert parse(spark, TITLE_SPEC, row) == [
        ("t1", "short", "A", "À", "0", "1999", "\\N", "4", ["Drama"])]
    assert parse(spark, TITLE_SPEC, f"t1{T}movie") == [
        ("t1", "movie", "", "", "", "", "", "", [""])]
    assert parse(spark, PEOPLE_SPEC, f"n1{T}Ann{T}\\N") == [("n1", "Ann", "\\N", "", [""], [""])]


def test_headers_and_blank_lines_are_skipped(spark):
    got = parse(spark, RATING_SPEC, f"tconst{T}averageRating{T}numVotes", "", f"t1{T}5.0{T}60")
    assert got == [("t1", 5.0, 60)]


def test_clean_reading_validates_and_deduplicates(spark):
    rows = lines(spark,
                 f"t1{T}7.5{T}120", f"t1{T}7.5{T}120", f"t1{T}7.6{T}130",  # repeats and a variant
                 f"t2{T}7.5", f"t3{T}7.5{T}120{T}", f"{T}7.5{T}1",  # too few, too many, empty id
                 f"t4{T}7,5{T}1", f"t5{T}7.5{T}1,204", f"t6{T}-1{T}3000000000",
                 f"t7{T}11.2{T} 5")
    got = {r["title_id"]: (r["average_rating"], r["num_votes"])
           for r in clean.read_clean(rows, RATING_SPEC).collect()}
    assert got == {"t1": (7.6, 130)}
    bad = sorted(r["reason"] for r in clean.clean_rejects(rows, RATING_SPEC).collect())
    assert bad == ["bad_rating", "bad_votes", "bad_votes", "bad_votes", "empty_id",
                   "too_few_fields", "too_many_fields"]


def test_clean_lists_and_missing_values(spark):
    rows = lines(spark, f"t1{T}a,,b,a{T}\\N", f"t2{T}{T}x")
    got = {r["title_id"]: (r["directors"], r["writers"])
           for r in clean.read_clean(rows, CREW_SPEC).collect()}
    assert got == {"t1": (["a", "b", "a"], None), "t2": (None, ["x"])}
