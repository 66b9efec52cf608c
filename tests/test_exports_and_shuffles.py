"""Exact text of CSV exports, and what the journal's shuffles carry."""

import datetime


from tradebook import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_do_not_carry_chart_notes(spark, sf001):
    for job in (jobs.monthly_return, jobs.holdings_at_date):
        assert "setup_chart" not in _plan(job(spark, sf001))


def test_large_exports_can_be_split(spark, sf001):
    """The join by export and the removal of copies each have an exchange of their own."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.sheet_scan(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.index("Exchange hashpartitioning(export_id") < plan.index("SortMergeJoin")
    assert "row_index" in plan[plan.index("Exchange hashpartitioning(export_id"):].split("\n")[0]


def test_building_a_report_runs_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("building", "building")
    jobs.typed_rows(spark, sf001), jobs.monthly_return(spark, sf001), jobs.trade_version_history(spark, sf001)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup("building")
    spark.sparkContext.setJobGroup("", "")
    assert not started
