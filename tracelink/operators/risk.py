"""How strongly the contact graph ties each person to the active cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelink.operators.graph import person_ids
from tracelink.operators.skew import hot_keys
from tracelink.session import materialize, materialize_by, release


def infection_risk(cases: DataFrame, vertices: DataFrame, links: DataFrame, reset: float = 0.15,
                   accuracy: float = 0.01) -> DataFrame:
    """``id`` and ``risk`` of every person: the share of steps that a random walk from the active cases spends there.

    A step leads, with probability ``reset``, to one of the people with an active case, otherwise from a person to
    one of their direct contacts (the ``src`` of a link into them), or to an active case if they have none.  All choices are
    even.  Risks sum to 1; people whom the walk cannot reach have 0, and without active cases everyone has.

    The shares are improved step by step for all people at once.  A person tells their contacts only what changed, and
    small changes once they add up.  The steps end when nobody has kept back more than ``accuracy`` times ``reset`` of their
    share; as each step fades by ``reset``, all that was never told stays within ``accuracy``.  Links and shares lie in buckets by person, so a step shuffles nothing but these changes.
    """
    links = materialize(links.select("src", "dst"))
    hot = [*hot_keys(links, "dst")]
    contacts = links.groupBy(F.col("dst").alias("_dst")).agg(F.count("*").alias("contacts"))
    sources = cases.where("active and nric is not null").select(F.col("nric").alias("_source")).distinct()
    state = materialize_by(
        person_ids(vertices).join(sources, F.col("id") == F.col("_source"), "left")
        .join(contacts, F.col("id") == F.col("_dst"), "left")
        .select("id", F.col("_source").isNotNull().alias("source"), F.coalesce("contacts", F.lit(0)).alias("contacts"),
                F.lit(0.0).alias("arriving"), F.lit(0.0).alias("told")), "id")
    count = state.where("source").count()
    if not count:
        return state.select("id", F.lit(0.0).alias("risk"))

    # The few people with very many links would fill a bucket each.
    crowded = F.col("dst").isin(hot)
    few, many = materialize_by(links.where(~crowded).repartition("dst"), "dst"), materialize(links.where(crowded))
    release(links)
    # All walks begin at an active case.
    jumps = 1 / count
    while True:
        risk = F.when(F.col("source"), jumps).otherwise(0.0) + (1 - reset) * F.col("arriving")
        kept = F.abs(risk - F.col("told"))
        if state.where(kept > accuracy * reset * risk).isEmpty():
            break
        # Telling half as much already keeps slow changes from adding steps.
        news = kept > accuracy * reset / 2 * risk
        changes = state.where(news & (F.col("contacts") > 0)).select("id", ((risk - F.col("told")) / F.col("contacts")).alias("change"))
        passed = few.join(changes, F.col("dst") == F.col("id"))
        if hot:
            passed = passed.unionByName(many.join(F.broadcast(changes.where(F.col("id").isin(hot))), F.col("dst") == F.col("id")))
        arriving = passed.groupBy(F.col("src").alias("_src")).agg(F.sum("change").alias("more"))
        following = materialize_by(state.join(arriving, F.col("id") == F.col("_src"), "left").select(
            "id", "source", "contacts", (F.col("arriving") + F.coalesce("more", F.lit(0.0))).alias("arriving"),
            F.when(news, risk).otherwise(F.col("told")).alias("told")), "id")
        release(state)
        state = following
        # Walks that end at a person without contacts go on from the active cases.
        stuck = state.where("contacts = 0").agg(F.sum("told")).first()[0] or 0.0
        jumps = (reset + (1 - reset) * stuck) / count
    release(few, many)
    total = state.agg(F.sum(risk)).first()[0]
    return state.select("id", (risk / total).alias("risk"))
