"""Jobs compared with their reference SQL, run by DuckDB on the same tables."""

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from tracelink.plans import graph_jobs as G
from tracelink.plans import outbreak_jobs as O
from tracelink.plans import registry_jobs as RJ
from tracelink.plans import stream_jobs as SJ

CASES = [
    (G.scan_vertices, G.SCAN_VERTICES_SQL),
    (G.scan_edges, G.SCAN_EDGES_SQL),
    (G.build_graph, G.BUILD_GRAPH_SQL),
    (G.direct_contacts, G.DIRECT_CONTACTS_SQL),
    (G.symmetric_direct_contacts, G.SYMMETRIC_DIRECT_CONTACTS_SQL),
    (G.preview_contacts, G.PREVIEW_CONTACTS_SQL),
    (G.matched_cases, G.MATCHED_CASES_SQL),
    (G.unmatched_cases, G.UNMATCHED_CASES_SQL),
    (G.case_contact_counts, G.CASE_CONTACT_COUNTS_SQL),
    (G.contacts_to_notify, G.CONTACTS_TO_NOTIFY_SQL),
    (G.linked_cases, G.LINKED_CASES_SQL),
    (G.contact_exposure_counts, G.CONTACT_EXPOSURE_COUNTS_SQL),
    (G.contacts_of_cases_since, G.CONTACTS_OF_CASES_SINCE_SQL),
    (G.contacts_within_k_hops, G.CONTACTS_WITHIN_K_HOPS_SQL),
    (G.explode_distances, G.EXPLODE_DISTANCES_SQL),
    (G.filter_distance, G.FILTER_DISTANCE_SQL),
    (G.reach_by_hop, G.REACH_BY_HOP_SQL),
    (G.contact_degrees, G.CONTACT_DEGREES_SQL),
    (G.top_contacted_people, G.TOP_CONTACTED_PEOPLE_SQL),
    (G.dangling_edges, G.DANGLING_EDGES_SQL),
    (G.graph_profile, G.GRAPH_PROFILE_SQL),
    (G.link_summary, G.LINK_SUMMARY_SQL),
    (G.exposure_window_contacts, G.EXPOSURE_WINDOW_CONTACTS_SQL),
    (G.secondary_cases, G.SECONDARY_CASES_SQL),
    (G.contact_channel_mix, G.CONTACT_CHANNEL_MIX_SQL),
    (O.transmission_trees, O.TRANSMISSION_TREES_SQL),
    (O.contact_window_reach, O.CONTACT_WINDOW_REACH_SQL),
    (O.hidden_spreaders, O.HIDDEN_SPREADERS_SQL),
    (O.missed_contacts, O.MISSED_CONTACTS_SQL),
    (O.quarantine_periods, O.QUARANTINE_PERIODS_SQL),
    (O.daily_care_load, O.DAILY_CARE_LOAD_SQL),
    (RJ.cases_since, RJ.CASES_SINCE_SQL),
    (RJ.project_cases, RJ.PROJECT_CASES_SQL),
    (RJ.convert_times, RJ.CONVERT_TIMES_SQL),
    (RJ.latest_case_per_person, RJ.LATEST_CASE_PER_PERSON_SQL),
    (RJ.repeat_registrations, RJ.REPEAT_REGISTRATIONS_SQL),
    (RJ.daily_case_counts, RJ.DAILY_CASE_COUNTS_SQL),
    (RJ.repeated_post_bodies, RJ.REPEATED_POST_BODIES_SQL),
    (RJ.duplicate_messages, RJ.DUPLICATE_MESSAGES_SQL),
    (RJ.publish_reconciliation, RJ.PUBLISH_RECONCILIATION_SQL),
    (SJ.subscribe_cases, SJ.SUBSCRIBE_CASES_SQL),
    (SJ.incremental_feed, SJ.INCREMENTAL_FEED_SQL),
    (SJ.isolation_breach_alerts, SJ.ISOLATION_BREACH_ALERTS_SQL),
    (SJ.publish_text, SJ.PUBLISH_TEXT_SQL),
]

TABLES = ["people", "contact_edges", "case_registry", "case_messages", "case_posts"]


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf):
    return sorted((tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)),
                  key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    got = job(spark, tables_dir).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)
