"""Who must stay at home because of an exposure, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelink.operators.graph import hot_people
from tracelink.operators.skew import skew_join
from tracelink.operators.transmission import seen_before
from tracelink.session import materialize


def exposures(cases: DataFrame, vertices: DataFrame, edges: DataFrame, days: int = 14, hot: dict | None = None) -> DataFrame:
    """Distinct ``contactId``, ``seenDate`` and ``caseId``: who met a case person on which day before the diagnosis.

    The day is that of the case's diagnosis or one of the ``days`` before.  Contact rows are reduced to one
    per day and pair of people, and to case persons, before they are matched with cases.
    """
    keys = hot_people(edges, ("src", "dst")) if hot is None else hot
    ids = vertices.select(F.col("id").alias("_id")).where("_id is not null")
    diagnosed = cases.where("nric is not null and diagnosedDt is not null").select("caseId", "nric", "diagnosedDt")
    persons = diagnosed.select(F.col("nric").alias("_id")).join(ids, "_id", "left_semi").distinct()
    daily = (edges.where("src != dst and seenDttm is not null")
             .select(F.col("src").alias("contactId"), "dst", F.to_date("seenDttm").alias("seenDate")).distinct())
    near = skew_join(skew_join(daily, persons, "dst", "_id", "left_semi", keys), ids, "contactId", "_id", "left_semi", keys)
    return (skew_join(near, diagnosed, "dst", "nric", "inner", keys)
            .where(seen_before(F.col("seenDate"), F.col("diagnosedDt"), days)).select("contactId", "seenDate", "caseId").distinct())


def quarantine_periods(exposed: DataFrame, days: int = 14) -> DataFrame:
    """The periods of quarantine that follow from :func:`exposures`, one row per person and period.

    An exposure keeps a person at home from its day through the ``days``-th day after.  Periods that overlap, or that no
    free day parts, are one.  ``cases`` counts the distinct cases behind a period.  A person's days are
    ordered, not the exposures, so many exposures of one person cost no more than their days.
    """
    exposed = materialize(exposed)
    upto = Window.partitionBy("contactId").orderBy("seenDate")
    last_end = F.max(F.date_add("seenDate", days)).over(upto.rowsBetween(Window.unboundedPreceding, -1))
    begins = last_end.isNull() | (F.col("seenDate") > F.date_add(last_end, 1))
    placed = (exposed.select("contactId", "seenDate").distinct()
              .withColumn("begins", F.when(begins, F.col("seenDate")))
              .withColumn("startDt", F.max("begins").over(upto)).drop("begins"))
    return (exposed.join(placed, ["contactId", "seenDate"]).groupBy("contactId", "startDt")
            .agg(F.date_add(F.max("seenDate"), days).alias("endDt"), F.count_distinct("caseId").alias("cases")))
