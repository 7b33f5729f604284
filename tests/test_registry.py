"""Registration requests, stamping and registry reports."""

import datetime as dt
import re

from tracelink import schema as S
from tracelink.operators import registry as reg


def cases(spark, rows):
    full = []
    for case_id, nric, created, updated in rows:
        record = {c: None for c in S.CASE_COLUMNS}
        record.update(caseId=case_id, nric=nric, createdDttm=created, lastUpdatedDttm=updated,
                      age=0, active=False, importedCase=False, deceased=False)
        full.append(tuple(record[c] for c in S.CASE_COLUMNS))
    return spark.createDataFrame(full, S.CASE_SCHEMA)


def test_cases_since_is_strict_and_uses_update_time(spark):
    t = dt.datetime
    df = cases(spark, [
        ("a", "N1", t(2021, 3, 16), t(2021, 3, 15, 9, 59, 59, 999999)),
        ("b", "N1", t(2021, 3, 15, 10), t(2021, 3, 15, 10)),
        ("c", "N2", t(2021, 3, 1), t(2021, 3, 15, 10, 0, 0, 1)),
        ("d", None, None, t(2021, 3, 15, 10, 0, 10)),
    ])
    got = sorted(r.caseId for r in reg.cases_since(df, "2021-03-15 10:00:00").collect())
    assert got == ["c", "d"]


def test_latest_case_breaks_ties_by_case_id(spark):
    t = dt.datetime(2021, 7, 1)
    df = cases(spark, [("a", "N1", None, t), ("b", "N1", None, t), ("c", "n1", None, t),
                       ("d", None, None, t)])
    got = {r.nric: (r.caseId, r.cases) for r in reg.latest_case_per_person(df).collect()}
    assert got == {"N1": ("b", 2), "n1": ("c", 1)}


OBJ = '{"nric":"%s","age":30,"active":true}'

# Request bodies below are made up for the test.
POSTS = [
    (1, "/case", OBJ % "A"),
    (2, "/case", "[" + OBJ % "A" + "]"),
    (3, "/cases", "[" + OBJ % "B" + "," + OBJ % "C" + "]"),
    (4, "/cases", "[" + OBJ % "B" + ',{"nric":"D","age":"old"}]'),
    (5, "/cases", OBJ % "E"),
    (6, "/cases", "[]"),
    (7, "/cases", "[" + OBJ % "F"),
    (8, "/cases", '[{"nric":"G","passType":"ep"}]'),
    (9, "/case", OBJ % "A"),
    (9, "/case", OBJ % "A"),
    (10, "/case", '{"age":3}'),
    (11, "/cases", '[{"nric":"H"}, 5]'),
    (12, "/case", None),
]


def posts(spark):
    rows = [(rid, dt.datetime(2021, 6, 1, 0, 0, rid), ep, "application/json", body)
            for rid, ep, body in POSTS]
    return spark.createDataFrame(rows, S.POSTS_SCHEMA)


def test_request_classification(spark):
    rejects = {r.requestId: r.reason for r in reg.post_rejects(posts(spark)).collect()}
    assert rejects == {2: "malformed_json", 4: "bad_type", 5: "malformed_json",
                       7: "malformed_json", 8: "bad_enum", 11: "malformed_json",
                       12: "malformed_json"}


def test_ingest_single_and_batches(spark):
    single = sorted((r.requestId, r.nric) for r in reg.ingest_cases(posts(spark)).collect())
    assert single == [(1, "A"), (9, "A"), (10, None)]
    batches = sorted((r.requestId, r.position, r.nric)
                     for r in reg.ingest_case_batches(posts(spark)).collect())
    assert batches == [(3, 0, "B"), (3, 1, "C")]


def test_stamp_gives_fresh_v4_ids_and_one_time(spark):
    accepted = reg.accepted_cases(reg.classify_requests(posts(spark)))
    stamped = reg.stamp_cases(accepted.withColumn("caseId", accepted["nric"])).collect()
    ids = [r.caseId for r in stamped]
    v4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len(ids) == len(set(ids)) == 5 and all(v4.match(i) for i in ids)
    assert len({r.lastUpdatedDttm for r in stamped}) == 1


def test_repeated_bodies(spark):
    got = {r.body: (r.requests, r.firstRequestId) for r in
           reg.repeated_post_bodies(posts(spark)).collect()}
    assert got == {OBJ % "A": (2, 1)}
