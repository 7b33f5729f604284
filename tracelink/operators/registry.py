"""The case registry: registration requests, stamping, and registry reports.

The registry is append-only: cases are stamped with a new id and the
registration time, appended, and never updated, merged or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelink import schema as S
from tracelink.functions import codec

ONE_CASE = "/case"
CASE_BATCH = "/cases"


def cases_since(registry: DataFrame, since: str) -> DataFrame:
    """Cases whose ``lastUpdatedDttm`` is strictly after ``since``.

    ``since`` is text ``yyyy-MM-dd HH:mm:ss`` read without zone.  The bound
    is a constant, so it is pushed into the Parquet scan.  ``createdDttm``
    is not consulted; there is no upper bound.
    """
    bound = F.to_timestamp_ntz(F.lit(since), F.lit(S.DATETIME_PATTERN))
    return registry.where(F.col("lastUpdatedDttm") > bound)


def project_cases(registry: DataFrame) -> DataFrame:
    """The 15 fields the tracing consumer reads."""
    return registry.select(*S.CONSUMER_COLUMNS)


def convert_times(registry: DataFrame) -> DataFrame:
    """Case times in the query interface's text patterns, and parsed back."""
    text = F.date_format("lastUpdatedDttm", S.DATETIME_PATTERN)
    return registry.select(
        "caseId",
        text.alias("updatedText"),
        F.to_timestamp_ntz(text, F.lit(S.DATETIME_PATTERN)).alias("updatedParsed"),
        F.date_format("diagnosedDt", S.DATE_PATTERN).alias("diagnosedText"))


def distinct_requests(posts: DataFrame) -> DataFrame:
    """One row per request: rows logged twice in full share a requestId."""
    return posts.dropDuplicates(["requestId"])


REASON_RANK = {S.MALFORMED_JSON: 1, S.BAD_TYPE: 2, S.BAD_ENUM: 3}


def _element_texts() -> F.Column:
    """``/case`` takes one JSON object, ``/cases`` a JSON array of objects.

    The array is split into element texts with ``from_json(..., array<string>)``;
    anything that is not an array of objects (a single object too) gives null.
    """
    objects = codec.json_type(codec.strict_json(F.col("body"))).rlike("^ARRAY<(OBJECT|VOID)")

    return (F.when(F.col("endpoint") == ONE_CASE, F.array(F.col("body")))
            .when((F.col("endpoint") == CASE_BATCH) & objects,
                  F.from_json("body", "array<string>", codec.PARSE_OPTIONS)))


def _rank(reason: F.Column) -> F.Column:
    out = F.lit(None).cast("int")
    for name, rank in REASON_RANK.items():
        out = F.when(reason == F.lit(name), F.lit(rank)).otherwise(out)
    return out


def classify_requests(posts: DataFrame) -> DataFrame:
    """Every element of every distinct request, decoded, with the request's verdict.

    Rows: ``requestId, endpoint, position, reason`` and the 21 case fields.
    ``reason`` is the request's (null: every element passed) and is the same
    on all its rows; a request whose body has the wrong shape has one row
    with a null position, and an empty array has one row with a null position
    and no reason.  Elements are exploded and decoded with whole-stage
    code generation; the verdict is a window over the request's own elements,
    partitioned like the de-duplication, so it adds no shuffle.
    """
    requests = distinct_requests(codec.accept_repeated_keys(posts)).select(
        "requestId", "endpoint", _element_texts().alias("_texts"))
    elements = requests.select(
        "requestId", "endpoint", F.col("_texts").isNull().alias("_badShape"),
        F.posexplode_outer("_texts").alias("position", "_text"))
    typed = codec.with_typed(elements, "_text", ["requestId", "endpoint", "_badShape", "position"])
    element_reason = (F.when(F.col("_badShape"), F.lit(S.MALFORMED_JSON))
                      .when(F.col("position").isNull(), F.lit(None).cast("string"))
                      .otherwise(codec.reason_from_typed(F.col("_malformed"), F.col("_typed"),
                                                         "ingest")))
    ranked = typed.withColumn("_rank", _rank(element_reason))
    worst = F.min("_rank").over(Window.partitionBy("requestId"))
    names = {rank: name for name, rank in REASON_RANK.items()}
    reason = F.lit(None).cast("string")
    for rank in sorted(names, reverse=True):
        reason = F.when(worst == F.lit(rank), F.lit(names[rank])).otherwise(reason)
    return ranked.select("requestId", "endpoint", F.col("position").cast("int"),
                         reason.alias("reason"),
                         *[F.col("_typed")[c].alias(c) for c in S.CASE_COLUMNS])


def accepted_cases(requests: DataFrame) -> DataFrame:
    """``(requestId, position, 21 fields)`` of accepted requests' elements."""
    return (requests.where(F.col("reason").isNull() & F.col("position").isNotNull())
            .select("requestId", "position", *S.CASE_COLUMNS))


def request_verdicts(requests: DataFrame) -> DataFrame:
    """One row per request: ``requestId, endpoint, reason`` (null: accepted)."""
    return requests.where(F.col("position").isNull() | (F.col("position") == 0)) \
        .select("requestId", "endpoint", "reason")


def ingest_cases(posts: DataFrame) -> DataFrame:
    """Single-case requests (``/case``) decoded, before stamping."""
    requests = classify_requests(posts.where(F.col("endpoint") == ONE_CASE))
    return accepted_cases(requests).drop("position")


def ingest_case_batches(posts: DataFrame) -> DataFrame:
    """Bulk requests (``/cases``) flattened to one decoded case per element."""
    requests = classify_requests(posts.where(F.col("endpoint") == CASE_BATCH))
    return accepted_cases(requests)


def post_rejects(posts: DataFrame) -> DataFrame:
    """Requests that register nothing, with the reason (empty arrays pass)."""
    verdicts = request_verdicts(classify_requests(posts))
    return verdicts.where(F.col("reason").isNotNull()).select("requestId", "endpoint", "reason")


def stamp_cases(cases: DataFrame) -> DataFrame:
    """New random UUID per case and one registration time per run.

    ``uuid()`` draws fresh values whenever the plan runs again, so stamped
    rows must be written once and read back by every consumer.
    ``localtimestamp()`` is fixed once per query execution.
    """
    return cases.withColumns({
        "caseId": F.expr("uuid()"),
        "lastUpdatedDttm": F.localtimestamp(),
    })


def latest_case_per_person(registry: DataFrame) -> DataFrame:
    """Per nric, the most recently updated case and the person's case count.

    ``max_by`` over a struct aggregates partially before the shuffle, so a
    person holding a large share of the registry costs no skew.
    """
    order = F.struct("lastUpdatedDttm", "caseId")
    row = F.struct(*S.CASE_COLUMNS)
    latest = (registry.where(F.col("nric").isNotNull())
              .groupBy("nric")
              .agg(F.max_by(row, order).alias("latest"), F.count(F.lit(1)).alias("cases")))
    return latest.select(*[F.col("latest")[c].alias(c) for c in S.CASE_COLUMNS],
                         F.col("cases").cast("bigint"))


def repeat_registrations(registry: DataFrame) -> DataFrame:
    """Persons registered more than once, with their sorted caseIds."""
    return (registry.where(F.col("nric").isNotNull())
            .groupBy("nric")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.min("lastUpdatedDttm").alias("firstUpdated"),
                 F.max("lastUpdatedDttm").alias("lastUpdated"),
                 F.sort_array(F.collect_list("caseId")).alias("caseIds"))
            .where(F.col("cases") >= 2)
            .select("nric", F.col("cases").cast("bigint"), "firstUpdated", "lastUpdated",
                    "caseIds"))


def daily_case_counts(registry: DataFrame) -> DataFrame:
    """Cases per diagnosis date with person, active, imported and deceased counts."""
    def flagged(c: str) -> F.Column:
        return F.count(F.when(F.col(c), 1)).cast("bigint")
    return (registry.groupBy("diagnosedDt")
            .agg(F.count(F.lit(1)).cast("bigint").alias("cases"),
                 F.countDistinct("nric").cast("bigint").alias("persons"),
                 flagged("active").alias("active"),
                 flagged("importedCase").alias("importedCases"),
                 flagged("deceased").alias("deceased")))


def repeated_post_bodies(posts: DataFrame) -> DataFrame:
    """Bodies sent under two or more request ids (client retries)."""
    return (posts.where(F.col("body").isNotNull())
            .groupBy("body")
            .agg(F.countDistinct("requestId").alias("requests"),
                 F.min("requestId").alias("firstRequestId"),
                 F.min("receivedDttm").alias("firstReceived"),
                 F.max("receivedDttm").alias("lastReceived"))
            .where(F.col("requests") >= 2)
            .select("body", F.col("requests").cast("bigint"), "firstRequestId",
                    "firstReceived", "lastReceived"))


CARE = {"active": None, "inFacility": "IN_COMMUNITY_FACILITY", "stable": "HOSPITALIZED_STABLE",
        "critical": "HOSPITALIZED_CRITICAL"}


def daily_care_load(registry: DataFrame) -> DataFrame:
    """For every day from the first to the last registration: people who were cases, and where they were cared for.

    A person counts with the case that was their newest at the end of the day.  ``persons`` have any, ``active``
    an active one, and those are also counted by status; ``deceased`` counts active or not.

    People are not joined with days.  Each person's newest case of a day replaces the one before it, which changes some
    counts on that day; the changes of all people are summed up day by day.
    """
    day = F.to_date("lastUpdatedDttm").alias("day")
    counted = {"persons": F.lit(True), "deceased": F.col("deceased"), **{
        name: F.col("active") & (F.lit(True) if status is None else F.col("activeStatus") == status)
        for name, status in CARE.items()}}
    state = F.struct(*(F.coalesce(flag, F.lit(False)).cast("long").alias(name) for name, flag in counted.items()))
    newest = (registry.where("nric is not null").groupBy("nric", day)
              .agg(F.max_by(state, F.struct("lastUpdatedDttm", "caseId")).alias("now")))
    before = F.lag("now").over(Window.partitionBy("nric").orderBy("day"))
    changes = newest.withColumn("before", before).groupBy(F.col("day").alias("changed")).agg(
        *(F.sum(F.col("now")[name] - F.coalesce(F.col("before")[name], F.lit(0))).alias(name) for name in counted))
    days = registry.agg(F.min(day).alias("first"), F.max(day).alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, F.col("day") == F.col("changed"), "left").select("day", *(
        F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(name) for name in ("persons", *CARE, "deceased")))
