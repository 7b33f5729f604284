"""Decoding, validation and encoding of JSON case messages."""

import datetime as dt
import os

import pytest

from tracelink import schema as S
from tracelink.functions import codec
from tracelink.sources.tables import read_registry, table_path

# (value, ingestReason, traceReason); the records are made up for the test.
GOLDEN = [
    ('{"nric":"P1","age":20,"active":true,"passType":"EP"}', None, None),
    ('{"nric":"P1"}', None, None),
    ('{"nric":"P1","extra":1}', None, None),
    ('{"nric":"P1","age":"20","active":"true"}', None, None),
    ('{"nric":"P1","age":20.7}', None, None),
    ('{"nric":"P1","age":-3.7}', None, None),
    ('{"nric":"P1","birthDt":"1990-05-17"}', None, None),
    ('{"nric":"P1","birthDt":[1990,5,17]}', None, None),
    ('{"nric":"P1","createdDttm":"2021-03-15T10:30:05.123"}', None, None),
    ('{"nric":"P1","createdDttm":[2021,3,15,10,30]}', None, None),
    ('{"nric":"P1","createdDttm":[2021,3,15,10,30,5,123456789]}', None, None),
    ('{"nric":"P404"}', None, None),
    ('{"nric":""}', None, None),
    ('{"nric":"P1","birthDt":"soon"}', "bad_type", None),
    ('{"nric":"P1","birthDt":[1990,2,30]}', "bad_type", None),
    ('{"nric":"P1","createdDttm":[2021,3,15]}', "bad_type", None),
    ('{"nric":"P1","age":"old"}', "bad_type", "bad_type"),
    ('{"nric":"P1","active":"yes"}', "bad_type", "bad_type"),
    ('{"nric":"P1","passType":"ep"}', "bad_enum", "bad_enum"),
    ('{"nric":"P1","passType":2}', "bad_enum", "bad_enum"),
    ('{"nric":"P1","activeStatus":"RECOVERED"}', "bad_enum", "bad_enum"),
    ('{"age":"old","passType":"ep"}', "bad_type", "bad_type"),
    ('{}', None, "missing_nric"),
    ('{"NRIC":"P1"}', None, "missing_nric"),
    ('{"nric":null}', None, "missing_nric"),
    ('{"nric":', "malformed_json", "malformed_json"),
    ('null', "malformed_json", "malformed_json"),
    ('[{"nric":"P1"}]', "malformed_json", "malformed_json"),
    ('', "malformed_json", "malformed_json"),
    (None, "malformed_json", "malformed_json"),
]


def messages(spark, values):
    rows = [(None, v, "case_feed", 0, i, dt.datetime(2021, 3, 15), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.MESSAGE_SCHEMA)


def test_validation_reasons(spark):
    got = {r.offset: (r.ingestReason, r.traceReason)
           for r in codec.validate_messages(messages(spark, [g[0] for g in GOLDEN])).collect()}
    for i, (value, ingest, trace) in enumerate(GOLDEN):
        assert got[i] == (ingest, trace), value


def test_decoded_values(spark):
    values = [g[0] for g in GOLDEN]
    rows = {r.offset: r for r in codec.decode_messages(messages(spark, values), "ingest").collect()}
    assert rows[0].age == 20 and rows[0].active is True and rows[0].passType == "EP"
    assert rows[1].age == 0 and rows[1].active is False and rows[1].deceased is False
    assert rows[1].importedCase is False and rows[1].birthDt is None
    assert rows[3].age == 20 and rows[3].active is True
    assert rows[4].age == 20 and rows[5].age == -3
    assert rows[6].birthDt == dt.date(1990, 5, 17) == rows[7].birthDt
    assert rows[8].createdDttm == dt.datetime(2021, 3, 15, 10, 30, 5, 123000)
    assert rows[9].createdDttm == dt.datetime(2021, 3, 15, 10, 30)
    assert rows[10].createdDttm == dt.datetime(2021, 3, 15, 10, 30, 5, 123456)
    assert 13 not in rows and 21 not in rows
    assert rows[22].nric is None and 23 in rows


def test_trace_mode_keeps_messages_with_bad_dates(spark):
    values = [g[0] for g in GOLDEN]
    traced = {r.offset for r in codec.decode_messages(messages(spark, values), "trace").collect()}
    assert 13 in traced and 14 in traced and 16 not in traced and 22 not in traced


def test_string_fields_keep_text_exactly(spark):
    value = '{"nric":" s1 ","name":"Zoë \\"Z\\" 静","race":12,"sex":true}'
    row = codec.decode_messages(messages(spark, [value]), "ingest").collect()[0]
    assert (row.nric, row.name, row.race, row.sex) == (" s1 ", 'Zoë "Z" 静', "12", "true")


def round_trip(spark, folder):
    registry = read_registry(spark, table_path(folder, "case_registry"))
    encoded = codec.encode_cases(registry)
    assert encoded.where("key IS NOT NULL").count() == 0
    as_messages = encoded.selectExpr(
        "key", "value", "'t' AS topic", "0 AS partition",
        "monotonically_increasing_id() AS offset", "current_timestamp() AS timestamp",
        "0 AS timestampType")
    decoded = codec.decode_messages(as_messages, "ingest").select(*S.CASE_COLUMNS)
    assert decoded.count() == registry.count()
    assert decoded.exceptAll(registry).count() == 0
    assert registry.exceptAll(decoded).count() == 0


def test_encode_decode_round_trip(spark, small_dir):
    round_trip(spark, small_dir)


def test_encode_decode_round_trip_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    round_trip(spark, odd)


def test_encoded_nulls_are_written(spark):
    registry = spark.createDataFrame([tuple([None] * 7 + [0] + [None] * 2 + [False] + [None]
                                            + [False] + [None] * 4 + [False] + [None] * 3)],
                                     S.CASE_SCHEMA)
    value = codec.encode_cases(registry).collect()[0].value
    assert '"deceasedDt":null' in value and '"nric":null' in value


@pytest.mark.parametrize("job", ["publish_cases", "publish_registry_feed"])
def test_published_messages_decode_to_the_registry(spark, small_dir, job):
    from tracelink.plans import stream_jobs
    published = getattr(stream_jobs, job)(spark, small_dir)
    as_messages = published.selectExpr(
        "key", "value", "'t' AS topic", "0 AS partition",
        "monotonically_increasing_id() AS offset", "current_timestamp() AS timestamp",
        "0 AS timestampType")
    decoded = codec.decode_messages(as_messages, "ingest").select(*S.CASE_COLUMNS)
    registry = read_registry(spark, table_path(small_dir, "case_registry"))
    assert published.count() == registry.count()
    assert decoded.exceptAll(registry).count() == 0
    assert registry.exceptAll(decoded).count() == 0
