from reelrank.plans import ranking, report
from tests import golden


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_literal_report_matches_golden(spark, dump_dir):
    d = dump_dir(**golden.ALL)
    assert rows(report.top_titles_report(spark, d, "movie", 20)) == golden.CODED_REPORT


def test_documented_report_matches_golden(spark, dump_dir):
    d = dump_dir(**golden.ALL)
    assert rows(report.top_titles_report_documented(spark, d, "movie", 20)) == golden.DOCUMENTED_REPORT


def test_rank_scores(spark, dump_dir):
    d = dump_dir(**golden.ALL)
    coded = {r["title_id"]: (r["rank"], r["baseline"], r["score"])
             for r in ranking.rank_titles(spark, d).collect()}
    assert coded == {"tt0000002": (1, 300.0, 14.0), "tt0000004": (2, 100.0, 5.0),
                     "tt0000003": (3, 300.0, 4.67), "tt0000001": (4, 250.0, 3.6)}
    documented = {r["title_id"]: (r["rank"], r["baseline"], r["score"])
                  for r in ranking.rank_titles_documented(spark, d).collect()}
    assert documented == {"tt0000002": (1, 250.0, 16.8), "tt0000003": (2, 250.0, 5.6),
                          "tt0000001": (3, 250.0, 3.6), "tt0000004": (4, 250.0, 2.0)}


def test_n_zero_gives_no_rows(spark, dump_dir):
    d = dump_dir(**golden.ALL)
    assert ranking.rank_titles(spark, d, "movie", 0).count() == 0
    assert report.top_titles_report(spark, d, "movie", 0).count() == 0


def test_text_dump_folders_give_the_same_report(spark, dump_dir, tmp_path):
    parquet_dir = dump_dir(**golden.ALL)
    text_dir = tmp_path / "text"
    for table, lines in golden.ALL.items():
        folder = text_dir / table
        folder.mkdir(parents=True)
        half = len(lines) // 2
        # The header repeats when a dump is split across files.
        (folder / "part-1.tsv").write_text("\n".join(lines[:half]) + "\n", encoding="utf-8")
        (folder / "part-2.tsv").write_text("\n".join([lines[0]] + lines[half:]) + "\n",
                                           encoding="utf-8")
    a = rows(report.top_titles_report(spark, parquet_dir))
    b = rows(report.top_titles_report(spark, str(text_dir)))
    assert a == b == golden.CODED_REPORT
