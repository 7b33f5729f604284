"""Physical plans: no Python in the hot path, pushdown reaches the scan."""

from tracelink.plans import graph_jobs as G
from tracelink.plans import registry_jobs as RJ


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_or_cartesian_product(spark, small_dir):
    text = plan_text(G.direct_contacts(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin", "StateStore"):
        assert node not in text


def test_time_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(RJ.cases_since(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lastUpdatedDttm), GreaterThan(lastUpdatedDttm" in text


def test_trace_reads_only_needed_registry_columns(spark, small_dir):
    text = plan_text(G.direct_contacts(spark, small_dir))
    assert "ReadSchema: struct<caseId:string,nric:string>" in text


def test_decoding_stays_in_the_jvm(spark, small_dir):
    text = plan_text(RJ.decode_cases(spark, small_dir))
    assert "EvalPython" not in text


def test_publication_delay_does_not_depend_on_session_zone(spark, small_dir):
    def delays():
        return sorted((r.caseId, r.delaySeconds) for r in
                      RJ.publish_reconciliation(spark, small_dir).collect())
    in_utc = delays()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
    try:
        assert delays() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_contact_rows_meet_the_cases_before_they_are_grouped(spark, small_dir):
    plan = G.exposure_window_contacts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1
