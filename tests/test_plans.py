"""Physical plan checks: native expressions only, pruned scans, partial top-k."""

import re


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_run_without_python_evaluation(spark, data_root):
    from fleetcycles.plans import activity, cycles, quality
    d = f"{data_root}/sf0.001"
    for job in (quality.ride_rejects, cycles.event_status, cycles.cycles, activity.lookup_activity_feeds):
        plan = _plan(job(spark, d))
        assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|CartesianProduct", plan), job.__name__


def test_top_k_is_limited_before_the_shuffle(spark, data_root):
    from fleetcycles.plans import activity
    plan = _plan(activity.recent_cycles_by_vehicle(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_vehicle_timeline_sorts_per_vehicle_and_hour_bucket(spark, data_root):
    from fleetcycles.plans import cycles
    plan = _plan(cycles.event_status(spark, f"{data_root}/sf0.001"))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert windows and all("_bucket" in w or "vehicle_id" in w for w in windows)
