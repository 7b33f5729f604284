"""Schemas, field lists and value domains of the case data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of a case record, in record order, with their Spark types.
CASE_FIELDS: list[tuple[str, T.DataType]] = [
    ("caseId", T.StringType()),
    ("nric", T.StringType()),
    ("passType", T.StringType()),
    ("nationality", T.StringType()),
    ("race", T.StringType()),
    ("name", T.StringType()),
    ("birthDt", T.DateType()),
    ("age", T.IntegerType()),
    ("sex", T.StringType()),
    ("diagnosedDt", T.DateType()),
    ("active", T.BooleanType()),
    ("activeStatus", T.StringType()),
    ("importedCase", T.BooleanType()),
    ("importedFromCountry", T.StringType()),
    ("hospitalizedHospital", T.StringType()),
    ("admittedDt", T.DateType()),
    ("dischargedDt", T.StringType()),
    ("deceased", T.BooleanType()),
    ("deceasedDt", T.TimestampNTZType()),
    ("createdDttm", T.TimestampNTZType()),
    ("lastUpdatedDttm", T.TimestampNTZType()),
]
CASE_COLUMNS = [name for name, _ in CASE_FIELDS]
CASE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CASE_FIELDS])

STRING_FIELDS = [n for n, t in CASE_FIELDS if isinstance(t, T.StringType)]
BOOLEAN_FIELDS = [n for n, t in CASE_FIELDS if isinstance(t, T.BooleanType)]
DATE_FIELDS = [n for n, t in CASE_FIELDS if isinstance(t, T.DateType)]
TIMESTAMP_FIELDS = [n for n, t in CASE_FIELDS if isinstance(t, T.TimestampNTZType)]

# The tracing consumer reads 15 of the 21 fields: all but the dates and times.
CONSUMER_COLUMNS = [n for n in CASE_COLUMNS if n not in DATE_FIELDS + TIMESTAMP_FIELDS]

# Allowed names of the two enumerations (case-sensitive).
PASS_TYPES = ["CITIZEN", "PR", "EP", "WP", "SP", "LTVP", "TRAVEL"]
ACTIVE_STATUSES = ["IN_COMMUNITY_FACILITY", "HOSPITALIZED_STABLE", "HOSPITALIZED_CRITICAL"]

# Text patterns of the registry's query interface.
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"
# JSON encoding of timestamps: ISO local date-time keeping every microsecond.
JSON_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Rejection reasons, in the order in which they are checked.
MALFORMED_JSON = "malformed_json"
BAD_TYPE = "bad_type"
BAD_ENUM = "bad_enum"
MISSING_NRIC = "missing_nric"

PEOPLE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("passType", T.StringType()),
    T.StructField("birthDt", T.DateType()),
    T.StructField("postalCode", T.StringType()),
])

EDGES_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("seenDttm", T.TimestampNTZType()),
    T.StructField("durationMin", T.IntegerType()),
    T.StructField("channel", T.StringType()),
])

# A case topic message as a Kafka-like source delivers it (key and value as text).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One logged registration request.
POSTS_SCHEMA = T.StructType([
    T.StructField("requestId", T.LongType()),
    T.StructField("receivedDttm", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("contentType", T.StringType()),
    T.StructField("body", T.StringType()),
])

CONTACT_COLUMNS = ["caseId", "nric", "contactId", "distance"]
