"""JSON case records: decoding, validation and encoding as Column expressions.

Every field is first read as JSON *text* (``from_json`` with an all-string
schema keeps strings as-is and renders numbers, booleans and arrays as their
JSON text), then converted with ``try_*`` functions.  This accepts both
date encodings (ISO strings and integer arrays) and the coercions the
producers allow (``"34"``, ``20.7``, ``"true"``) while flagging values that
cannot be read.  All expressions are built-in, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelink import schema as S

CORRUPT = "_corrupt_record"
TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in S.CASE_COLUMNS]
    + [T.StructField(CORRUPT, T.StringType())])
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Stands after the value in strict_json(); no message can know it.
_END = uuid.uuid4().hex
# JSON objects may repeat a key; the last value counts.  Spark refuses them unless its session says so.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

_INT_ARRAY = r"^\[\s*-?\d+(\s*,\s*-?\d+)*\s*\]$"
_NUMBER = r"^-?\d+(\.\d+)?([eE][-+]?\d+)?$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def parse_text(value: Column) -> Column:
    """Struct of the 21 fields as JSON text, plus the corrupt-record marker."""
    return F.from_json(value, TEXT_SCHEMA, PARSE_OPTIONS)


def strict_json(value: Column) -> Column:
    """The value as a variant, or null unless the text is one complete JSON value.

    JSON readers stop after the first value; text that follows it would pass
    unseen.  So the value is read as the first item of an array whose second item must
    come right after it.  The session must have been through :func:`accept_repeated_keys`.
    """
    items = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(items, "$[1]", "string") == _END, F.variant_get(items, "$[0]", "variant"))


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """Let the DataFrame's session read JSON objects that repeat a key."""
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    return df


def json_type(variant: Column) -> Column:
    return F.schema_of_variant(variant)


def is_malformed(value: Column, parsed: Column, json: Column) -> Column:
    """Null, empty, invalid JSON, or JSON that is not an object."""
    return value.isNull() | parsed.isNull() | parsed[CORRUPT].isNotNull() | json.isNull()


def wrong_json_type(name: str, text: Column, json: Column) -> Column:
    """Whether a field's JSON type contradicts its text.

    Texts hide whether ``[1990,5,17]`` was an array or a string.  Dates and times must be an
    array then, any other field a string.  Types are read only where a text looks like an array or object.
    """
    found = json_type(F.variant_get(json, f"$.{name}", "variant"))
    nested = found.startswith("ARRAY") | found.startswith("OBJECT")
    wrong = ~nested if name in [*S.DATE_FIELDS, *S.TIMESTAMP_FIELDS] else nested
    return F.when(text.rlike(r"^\s*[\[{]"), F.coalesce(wrong, F.lit(True))).otherwise(F.lit(False))


# --- per-field readers: each returns (value, unreadable) -------------------

def read_age(text: Column) -> tuple[Column, Column]:
    """Integer, fraction truncated toward zero, or a string holding either; 0 if absent."""
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    truncated = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    as_int = F.when(number.isNotNull() & (F.abs(number) < 2147483648.0),
                    truncated.try_cast("int"))
    return F.coalesce(as_int, F.lit(0)), text.isNotNull() & as_int.isNull()


def read_boolean(text: Column) -> tuple[Column, Column]:
    """``true``/``false`` or the strings ``"true"``/``"false"``; false if absent."""
    ok = text.isin("true", "false")
    return F.coalesce(text == F.lit("true"), F.lit(False)), text.isNotNull() & ~ok


def _int_parts(text: Column) -> Column:
    """The items of an integer array's JSON text as strings.

    Only used on text that matched ``_INT_ARRAY``; splitting with string
    functions keeps the expression inside whole-stage code generation
    (``from_json`` is evaluated outside it).
    """
    return F.split(F.regexp_replace(text, r"[\[\]\s]", ""), ",")


def _item(parts: Column, i: int) -> Column:
    return F.get(parts, i).try_cast("bigint")


def _part(parts: Column, i: int) -> Column:
    return _item(parts, i).try_cast("int")


def read_date(text: Column) -> tuple[Column, Column]:
    """``"yyyy-MM-dd"`` or ``[year, month, day]``."""
    parts = _int_parts(text)
    from_array = F.try_make_timestamp_ntz(
        _part(parts, 0), _part(parts, 1), _part(parts, 2),
        F.lit(0), F.lit(0), F.lit(0)).cast("date")
    value = (F.when(text.rlike(_ISO_DATE), F.try_to_date(text, S.DATE_PATTERN))
             .when(text.rlike(_INT_ARRAY) & (F.size(parts) == 3), from_array))
    return value, text.isNotNull() & value.isNull()


def read_timestamp(text: Column) -> tuple[Column, Column]:
    """ISO local date-time (optional seconds and fraction) or
    ``[year, month, day, hour, minute, second?, nanosecond?]``, cut to microseconds."""
    parts = _int_parts(text)
    n = F.size(parts)
    seconds = F.coalesce(_item(parts, 5), F.lit(0))
    nanos = F.coalesce(_item(parts, 6), F.lit(0))
    micros = F.floor(nanos / 1000).cast("decimal(16,6)")
    fraction = (micros / F.lit(1_000_000)).cast("decimal(16,6)")
    sec = (seconds.cast("decimal(16,6)") + fraction).cast("decimal(16,6)")
    valid_parts = ((n >= 5) & (n <= 7) & seconds.between(0, 59)
                   & nanos.between(0, 999_999_999))
    from_array = F.when(valid_parts, F.try_make_timestamp_ntz(
        _part(parts, 0), _part(parts, 1), _part(parts, 2),
        _part(parts, 3), _part(parts, 4), sec))
    value = (F.when(text.rlike(_ISO_DATETIME), text.try_cast("timestamp_ntz"))
             .when(text.rlike(_INT_ARRAY), from_array))
    return value, text.isNotNull() & value.isNull()


def read_field(name: str, text: Column) -> tuple[Column, Column]:
    """Typed value of one case field and whether its text is unreadable."""
    if name == "age":
        return read_age(text)
    if name in S.BOOLEAN_FIELDS:
        return read_boolean(text)
    if name in S.DATE_FIELDS:
        return read_date(text)
    if name in S.TIMESTAMP_FIELDS:
        return read_timestamp(text)
    return text, F.lit(False)


def _any(flags: list[Column]) -> Column:
    out = F.lit(False)
    for flag in flags:
        out = out | flag
    return out


def bad_enum(record: Column) -> Column:
    """passType or activeStatus present and not exactly one of its names."""
    pass_type, status = record["passType"], record["activeStatus"]
    return ((pass_type.isNotNull() & ~pass_type.isin(*S.PASS_TYPES))
            | (status.isNotNull() & ~status.isin(*S.ACTIVE_STATUSES)))


def typed_struct(parsed: Column, json: Column) -> Column:
    """Every field decoded once: its typed value, and a ``<field>__bad`` flag."""
    parts = []
    for name in S.CASE_COLUMNS:
        value, bad = read_field(name, parsed[name])
        parts.append(value.alias(name))
        parts.append((bad | wrong_json_type(name, parsed[name], json)).alias(f"{name}__bad"))
    return F.struct(*parts)


def reason_from_typed(malformed: Column, typed: Column, mode: str) -> Column:
    """First failing check, or null when accepted.

    ``mode='ingest'`` checks the types of all 21 fields and accepts a missing
    nric; ``mode='trace'`` checks only the 15 fields the tracing consumer
    reads and requires an nric (an empty string passes).
    """
    if mode not in ("ingest", "trace"):
        raise ValueError(f"mode must be 'ingest' or 'trace', not {mode!r}")
    fields = S.CASE_COLUMNS if mode == "ingest" else S.CONSUMER_COLUMNS
    bad_type = _any([typed[f"{name}__bad"] for name in fields])
    reason = (F.when(malformed, F.lit(S.MALFORMED_JSON))
              .when(bad_type, F.lit(S.BAD_TYPE))
              .when(bad_enum(typed), F.lit(S.BAD_ENUM)))
    if mode == "trace":
        reason = reason.when(typed["nric"].isNull(), F.lit(S.MISSING_NRIC))
    return reason


def with_typed(df: DataFrame, value: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, the value, ``_malformed`` and the decoded ``_typed`` struct."""
    parsed = accept_repeated_keys(df).select(
        *dict.fromkeys(keep + [value]),
        parse_text(F.col(value)).alias("_parsed"), strict_json(F.col(value)).alias("_json"))
    return parsed.select(*dict.fromkeys(keep + [value]),
                         is_malformed(F.col(value), F.col("_parsed"), F.col("_json")).alias("_malformed"),
                         typed_struct(F.col("_parsed"), F.col("_json")).alias("_typed"))


def _reason(mode: str) -> Column:
    return reason_from_typed(F.col("_malformed"), F.col("_typed"), mode)


def validate_messages(messages: DataFrame) -> DataFrame:
    """``(partition, offset, ingestReason, traceReason)`` for every message."""
    typed = with_typed(messages, "value", ["partition", "offset"])
    return typed.select("partition", "offset",
                        _reason("ingest").alias("ingestReason"),
                        _reason("trace").alias("traceReason"))


def classify_messages(messages: DataFrame, mode: str,
                      keep: list[str] | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Every message with ``reason`` (null when accepted) and decoded fields."""
    keep = ["partition", "offset"] if keep is None else keep
    columns = S.CASE_COLUMNS if columns is None else columns
    typed = with_typed(messages, "value", keep)
    return typed.select(*dict.fromkeys(keep + ["value"]),
                        _reason(mode).alias("reason"),
                        *[F.col("_typed")[c].alias(c) for c in columns])


def decode_messages(messages: DataFrame, mode: str = "ingest",
                    keep: list[str] | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Accepted messages (by ``mode``) decoded into typed case fields.

    ``keep`` lists message columns to carry along (default partition, offset).
    """
    keep = ["partition", "offset"] if keep is None else keep
    columns = S.CASE_COLUMNS if columns is None else columns
    classified = classify_messages(messages, mode, keep, columns)
    return classified.where(F.col("reason").isNull()).select(*keep, *columns)


ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": S.JSON_TIMESTAMP_PATTERN,
    "dateFormat": S.DATE_PATTERN,
}


def encode_record(df: DataFrame) -> Column:
    """One JSON object with all 21 fields; nulls written, microseconds kept."""
    return F.to_json(F.struct(*[F.col(c) for c in S.CASE_COLUMNS]), ENCODE_OPTIONS)


def encode_cases(cases: DataFrame) -> DataFrame:
    """Keyless JSON messages, one per case."""
    return cases.select(F.lit(None).cast("string").alias("key"),
                        encode_record(cases).alias("value"))
