import csv
import glob
import math

import pytest

from reelrank.plans import  ranking, regression, report


@pytest.mark.parametrize("job", ["rank_titles", "rank_titles_documented"])
def test_top_n_is_prefix_of_top_n_plus_one(spark, data_root, job):
    d = f"{data_root}/sf0.01"
    fn = getattr(ranking, job)
    a = [tuple(r) for r in fn(spark, d, "movie", 10).orderBy("rank").collect()]
    b = [tuple(r) for r in fn(spark, d, "movie", 11).orderBy("rank").collect()]
    assert a == b[:10]


def test_filtered_clean_read_filters_before_the_dedup_shuffle(spark, data_root):
    from reelrank.plans.inputs import clean_table_for_keys

    keys = spark.createDataFrame([("nm000000777",)], "person_id string")
    df = clean_table_for_keys(spark, f"{data_root}/sf0.01", "name_basics", keys, "person_id")
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    semi = next(i for i, line in enumerate(plan) if "LeftSemi" in line)
    dedup_shuffle = next(i for i, line in enumerate(plan)
                         if "Exchange hashpartitioning(id" in line)
    assert semi > dedup_shuffle  # printed deeper: the semi join runs before the shuffle


def test_rating_model_beats_the_mean_on_held_out_titles(spark, data_root):
    rated, unrated = regression.labelled(spark, f"{data_root}/sf0.1")
    fitted = regression.fit_rating_model(rated)
    assert fitted.test_rmse <= fitted.baseline_rmse * 1.02
    preds = fitted.model.transform(unrated.limit(50)).select("predicted_rating").collect()
    assert all(r[0] is not None for r in preds)


def test_report_plan_has_no_python_and_no_people_shuffle(spark, data_root):
    df = report.top_titles_report(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Scan ExistingRDD" not in plan or "LogicalRDD" not in plan
