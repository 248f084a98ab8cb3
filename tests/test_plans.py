"""Physical plans keep the properties the jobs rely on at scale."""

from zonalytics.operators.answers import compute_answers
from zonalytics.plans import requests, zones

from .conftest import tables


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_query_prunes_and_pushes_down(spark):
    plan = zones.q1_count_job(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan
    assert "geometry" not in plan and "full_plus_code" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_no_python_in_zone_and_answer_paths(spark):
    for df in (zones.zone_report_job(spark, tables("sf0.001")), requests.answer_job(spark, tables("sf0.001"))):
        plan = executed(df)
        assert "Python" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan


def test_statistics_at_thresholds_are_computed_once_for_all_answers(spark):
    profile = spark.createDataFrame([("Z1", 0.5, 3, 6.0, 2)], "zone_id string, confidence double, members bigint, area_total double, area_n bigint")
    catalog = spark.createDataFrame([("Z1", 2.0)], "zone_id string, area_km2 double")
    params = spark.createDataFrame([("Q1", "Z1", None, 0.5, None), ("Q4", "Z1", "Z9", 0.0, None)], "_t string, _z string, _zb string, _c double, _b int")
    answers = compute_answers(params, profile, catalog)
    assert "Window" not in executed(answers)
    assert {(r["_t"], r["count"], r["density_a"], r["density_b"], r["winner"]) for r in answers.collect()} == {
        ("Q1", 3, None, None, None), ("Q4", None, 1.5, 0.0, "Z1")}
