"""Streaming jobs over file stand-ins: restarts, bad messages and replays."""

import datetime as dt
import glob
import os
import shutil

from tracelink import schema as S
from tracelink.operators import graph
from tracelink.sources import topic
from tracelink.sources.tables import stream_table
from tracelink.streaming import jobs

PEOPLE = [(f"P{i}",) for i in range(1, 10)]
EDGES = [("P2", "P1"), ("P3", "P1"), ("P1", "P3"), ("P4", "P2"), ("P7", "P8"), ("P1", "P6")]


def links(spark):
    people = spark.createDataFrame(PEOPLE, "id string")
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    return graph.build_graph(people, edges)


def add_file(df, folder, name):
    """Write a DataFrame as one Parquet file named ``name`` directly in ``folder``."""
    staging = os.path.join(folder + "-staging", name)
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"part-{name}.parquet"))


def write_messages(spark, folder, name, start, values):
    rows = [(None, v, "case_feed", 0, start + i, dt.datetime(2021, 6, 1, 8 + i, 30), 0)
            for i, v in enumerate(values)]
    add_file(spark.createDataFrame(rows, S.MESSAGE_SCHEMA), folder, name)


def subscribe(spark, folder):
    return topic.subscribe_cases(spark, folder=folder)


def run(query):
    query.processAllAvailable()
    query.stop()


def registry_rows(spark, folder, name, rows):
    full = []
    for case_id, nric, updated in rows:
        record = {c: None for c in S.CASE_COLUMNS}
        record.update(caseId=case_id, nric=nric, lastUpdatedDttm=updated, age=0, active=False,
                      importedCase=False, deceased=False)
        full.append(tuple(record[c] for c in S.CASE_COLUMNS))
    add_file(spark.createDataFrame(full, S.CASE_SCHEMA), folder, name)


def test_incremental_feed_resumes_and_ignores_rewritten_files(spark, tmp_path):
    reg, out = str(tmp_path / "registry"), str(tmp_path / "out")
    t = dt.datetime
    registry_rows(spark, reg, "f1", [("a", "N1", t(2021, 7, 1)), ("b", "N2", t(2021, 7, 2))])

    def feed():
        run(jobs.incremental_feed(stream_table(spark, reg, S.CASE_SCHEMA),
                                  f"{out}/feed", f"{out}/ckpt", available_now=True))
    feed()
    registry_rows(spark, reg, "f2", [("c", "N1", t(2021, 6, 1))])
    registry_rows(spark, reg, "f3", [("a", "N1", t(2021, 7, 1))])
    feed()
    got = sorted(r.caseId for r in spark.read.schema(S.CASE_SCHEMA).parquet(f"{out}/feed").collect())
    assert got == ["a", "b", "c"]


def test_upsert_person_status_newest_wins(spark, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    write_messages(spark, src, "b1", 0, [
        '{"caseId":"c1","nric":"N1","active":true,"lastUpdatedDttm":"2021-07-02T00:00:00"}',
        '{"caseId":"c2","nric":"N2","lastUpdatedDttm":null}'])
    def upsert():
        run(jobs.upsert_person_status(subscribe(spark, src), f"{out}/status", f"{out}/ckpt",
                                      available_now=True))
    upsert()
    write_messages(spark, src, "b2", 10, [
        '{"caseId":"c0","nric":"N1","active":false,"lastUpdatedDttm":"2021-07-01T00:00:00"}',
        '{"caseId":"c3","nric":"N2","lastUpdatedDttm":[2021,7,1,0,0]}'])
    upsert()
    got = {r.nric: (r.caseId, r.active) for r in jobs.person_status(spark, f"{out}/status").collect()}
    assert got == {"N1": ("c1", True), "N2": ("c3", False)}


def test_person_status_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FULL_EVERY", 3)
    src, table = str(tmp_path / "topic"), str(tmp_path / "status")
    days = [3, 1, 5, 5, 2, 4, 9, 8]
    for batch, day in enumerate(days):
        # Made-up cases: one person is in every batch, another only in this one.
        write_messages(spark, src, f"b{batch}", 10 * batch, [
            f'{{"caseId":"c{batch}","nric":"N","lastUpdatedDttm":"2021-07-0{day}T00:00:00"}}',
            f'{{"caseId":"d{batch}","nric":"M{batch}"}}'])
        run(jobs.upsert_person_status(subscribe(spark, src), table, str(tmp_path / "ckpt"), available_now=True))
        newest = max(range(batch + 1), key=lambda b: (days[b], b))
        got = sorted((r.nric, r.caseId) for r in jobs.person_status(spark, table).collect())
        assert got == [*((f"M{b}", f"d{b}") for b in range(batch + 1)), ("N", f"c{newest}")]
    sizes = [spark.read.parquet(f"{table}/batch={b}").count() for b in range(len(days))]
    assert sizes == [2, 2, 2, 5, 2, 2, 8, 2]


def test_messages_per_hour_counts_each_message_once(spark, tmp_path):
    src, out = str(tmp_path / "topic"), str(tmp_path / "out")
    write_messages(spark, src, "b1", 0, ['{"nric":"A"}', 'null'])
    def monitor():
        run(jobs.messages_per_hour(subscribe(spark, src), f"{out}/hourly", f"{out}/ckpt",
                                   available_now=True))
    monitor()
    write_messages(spark, src, "b2", 10, ['{"nric":"B"}'])
    monitor()
    version = jobs.latest_version(spark, f"{out}/hourly")
    got = sorted((r.windowStart.hour, r.messages, r.accepted) for r in
                 spark.read.parquet(f"{out}/hourly/batch={version}").collect())
    assert got == [(8, 2, 2), (9, 1, 0)]
