"""Only complete, valid JSON of the right types is accepted.  All inputs are damaged on purpose."""

import datetime

import pytest

from tracelink.functions import codec
from tracelink.operators import registry
from tracelink.operators.messages import carried_cases

MESSAGES = {
    '{"nric":"A"}': None, ' {"nric":"A", "name":"[x]"} ': None, '{"nric":"A","birthDt":[1990,5,17]}': None,
    "{'nric':'A'}": "malformed_json", '{"nric":"A","name":NaN}': "malformed_json",
    '{"nric":"A"} x': "malformed_json", '{"nric":"A"}{"nric":"B"}': "malformed_json",
    '{"nric":"A"},{"nric":"B"}': "malformed_json", '{"nric":"A"}]': "malformed_json", "null": "malformed_json",
    '{"nric":"A","birthDt":"[1990,5,17]"}': "bad_type",
    '{"nric":"A","createdDttm":"[2021,3,15,10,30]"}': "bad_type",
    '{"nric":"B","nric":"A"}': None, '{"nric":"A","x":{"a":1,"a":2}}': None,
    '{"nric":["A"]}': "bad_type", '{"nric":"A","name":{"a":1}}': "bad_type", '{"nric":7,"name":true}': None,
}
BATCHES = {
    '[{"nric":"Y"},{"nric":"Z","age":3}]': None, "[]": None, '["{\\"nric\\":\\"X\\"}"]': "malformed_json",
    '[{"nric":"Y","nric":"Z"}]': None, '[{"nric":"Y"}] junk': "malformed_json", '[{"nric":"Y"},"x"]': "malformed_json", '{"nric":"Y"}': "malformed_json",
}


@pytest.fixture(autouse=True)
def plain_session(spark):
    """Repeated keys are accepted in sessions that were not built for it."""
    spark.conf.unset(codec.REPEATED_KEYS)


def test_last_of_repeated_keys_counts(spark):
    rows = [(0, 0, '{"nric":"B","age":3,"nric":"A"}')]
    got = codec.decode_messages(spark.createDataFrame(rows, "partition int, offset long, value string")).first()
    assert (got.nric, got.age) == ("A", 3)


def test_only_a_text_is_a_case_id(spark):
    rows = [(text, datetime.datetime(2021, 7, 1)) for text in (
        '{"caseId":"7"}', '{"caseId":7}', '{"caseId":"7","age":"x"}', '{"caseId":null}', '{"caseId":["7"]}', "{}", "7")]
    found = carried_cases(spark.createDataFrame(rows, "value string, timestamp timestamp"), "timestamp").collect()
    assert [r.caseId for r in found] == ["7", "7"]


def test_messages(spark):
    rows = [(0, i, text) for i, text in enumerate(MESSAGES)]
    got = codec.validate_messages(spark.createDataFrame(rows, "partition int, offset long, value string")).collect()
    assert {list(MESSAGES)[r.offset]: r.ingestReason for r in got} == MESSAGES


@pytest.mark.parametrize("endpoint,bodies", [("/cases", BATCHES), ("/case", MESSAGES)])
def test_requests(spark, endpoint, bodies):
    rows = [(i, endpoint, text, datetime.datetime(2021, 7, 1)) for i, text in enumerate(bodies)]
    posts = spark.createDataFrame(rows, "requestId long, endpoint string, body string, receivedDttm timestamp_ntz")
    got = registry.request_verdicts(registry.classify_requests(posts)).collect()
    assert {list(bodies)[r.requestId]: r.reason for r in got} == bodies
