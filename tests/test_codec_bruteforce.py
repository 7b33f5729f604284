"""The Spark codec against a plain-Python reading of the same rules."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from tracelink import schema as S
from tracelink.functions import codec

DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
TS_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?$")


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def read_age(v):
    if is_int(v):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and abs(v) < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", v):
        return read_age(float(v) if re.search(r"[.eE]", v) else int(v))
    return None


def read_bool(v):
    if isinstance(v, bool):
        return v
    if v in ("true", "false"):
        return v == "true"
    return None


def read_date(v):
    try:
        if isinstance(v, str) and DATE_RE.match(v):
            return dt.date.fromisoformat(v)
        if isinstance(v, list) and len(v) == 3 and all(is_int(x) for x in v):
            return dt.date(*v)
    except ValueError:
        return None
    return None


def read_ts(v):
    try:
        if isinstance(v, str):
            m = TS_RE.match(v)
            if not m:
                return None
            y, mo, d, h, mi, s, frac = m.groups()
            micros = int((frac or "0").ljust(9, "0")[:6])
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros)
        if isinstance(v, list) and 5 <= len(v) <= 7 and all(is_int(x) for x in v):
            sec = v[5] if len(v) > 5 else 0
            nanos = v[6] if len(v) > 6 else 0
            if not (0 <= sec <= 59 and 0 <= nanos <= 999_999_999):
                return None
            return dt.datetime(v[0], v[1], v[2], v[3], v[4], sec, nanos // 1000)
    except ValueError:
        return None
    return None


def verdict(value, mode):
    if value is None or value == "":
        return "malformed_json"
    try:
        record = json.loads(value)
    except ValueError:
        return "malformed_json"
    if not isinstance(record, dict):
        return "malformed_json"
    fields = S.CASE_COLUMNS if mode == "ingest" else S.CONSUMER_COLUMNS
    for name in fields:
        v = record.get(name)
        if v is None or name in S.STRING_FIELDS:
            continue
        reader = (read_age if name == "age" else read_bool if name in S.BOOLEAN_FIELDS
                  else read_date if name in S.DATE_FIELDS else read_ts)
        if reader(v) is None:
            return "bad_type"
    for name, allowed in (("passType", S.PASS_TYPES), ("activeStatus", S.ACTIVE_STATUSES)):
        v = record.get(name)
        if v is not None and v not in allowed:
            return "bad_enum"
    if mode == "trace" and record.get("nric") is None:
        return "missing_nric"
    return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_verdicts_match_plain_python(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    path = os.path.join(folder, "case_messages.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {tables} tables")
    values = {(r["partition"], r["offset"]): r["value"]
              for r in pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()}
    messages = spark.read.parquet(path)
    got = {(r.partition, r.offset): (r.ingestReason, r.traceReason)
           for r in codec.validate_messages(messages).collect()}
    mismatches = [(key, values[key][:120] if values[key] else values[key], got[key],
                   (verdict(values[key], "ingest"), verdict(values[key], "trace")))
                  for key in values
                  if got[key] != (verdict(values[key], "ingest"), verdict(values[key], "trace"))]
    assert mismatches == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decoded_fields_match_plain_python(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    path = os.path.join(folder, "case_messages.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {tables} tables")
    decoded = {(r.partition, r.offset): r for r in
               codec.decode_messages(spark.read.parquet(path), "ingest").collect()}
    rows = pq.read_table(path, columns=["partition", "offset", "value"]).to_pylist()
    checked = 0
    for r in rows:
        key = (r["partition"], r["offset"])
        if verdict(r["value"], "ingest") is not None:
            assert key not in decoded
            continue
        record = json.loads(r["value"])
        row = decoded[key]
        assert row.age == (read_age(record["age"]) if record.get("age") is not None else 0)
        for name in S.BOOLEAN_FIELDS:
            want = read_bool(record[name]) if record.get(name) is not None else False
            assert getattr(row, name) == want
        for name in S.DATE_FIELDS:
            want = read_date(record[name]) if record.get(name) is not None else None
            assert getattr(row, name) == want
        for name in S.TIMESTAMP_FIELDS:
            want = read_ts(record[name]) if record.get(name) is not None else None
            assert getattr(row, name) == want
        for name in S.STRING_FIELDS:
            v = record.get(name)
            if isinstance(v, str) or v is None:
                assert getattr(row, name) == v
        checked += 1
    assert checked > 0


def request_verdict(endpoint, body):
    if body is None:
        return "malformed_json", []
    try:
        parsed = json.loads(body)
    except ValueError:
        return "malformed_json", []
    if endpoint == "/case":
        elements = [parsed] if isinstance(parsed, dict) else None
    elif endpoint == "/cases":
        elements = parsed if isinstance(parsed, list) else None
    else:
        elements = None
    if elements is None or not all(isinstance(e, dict) for e in elements):
        return "malformed_json", []
    reasons = [verdict(json.dumps(e), "ingest") for e in elements]
    for reason in ("malformed_json", "bad_type", "bad_enum"):
        if reason in reasons:
            return reason, []
    return None, elements


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_requests_match_plain_python(spark, data_root, tables):
    from tracelink.operators import registry as reg
    path = os.path.join(data_root, tables, "case_posts.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {tables} tables")
    posts = {r["requestId"]: (r["endpoint"], r["body"]) for r in
             pq.read_table(path, columns=["requestId", "endpoint", "body"]).to_pylist()}
    frame = spark.read.parquet(path)
    rejects = {r.requestId: r.reason for r in reg.post_rejects(frame).collect()}
    accepted = {}
    for r in reg.accepted_cases(reg.classify_requests(frame)).collect():
        accepted.setdefault(r.requestId, []).append((r.position, r.nric))
    for request_id, (endpoint, body) in posts.items():
        reason, elements = request_verdict(endpoint, body)
        assert rejects.get(request_id) == reason, (request_id, body and body[:200])
        want = [(i, e.get("nric")) for i, e in enumerate(elements)]
        assert sorted(accepted.get(request_id, [])) == want
