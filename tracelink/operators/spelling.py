"""Identity numbers written in different ways."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelink.operators.graph import hot_people, links_into
from tracelink.operators.tracing import direct_contacts, matched_cases


def plain_id(number: Column) -> Column:
    """An identity number without blanks and line breaks around it, a to z in upper case; null if nothing is left."""
    plain = F.translate(F.btrim(number, F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase)
    return F.when(plain != "", plain)


def missed_contacts(cases: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Direct contacts that tracing misses because two tables spell an identity number differently.

    Tracing runs twice, on the numbers as they are and on their plain form; the rows that only the second run has are
    returned: ``caseId``, ``nric`` as registered, ``contactId`` in plain form, and ``cause``: ``case`` if no person
    has the case's number exactly as registered, otherwise ``contact``.  Spellings of one number are one person.
    """
    plain_edges = edges.select(plain_id(F.col("src")).alias("src"), plain_id(F.col("dst")).alias("dst"))
    hot, plain_hot = hot_people(edges), hot_people(plain_edges)
    exactly = matched_cases(cases, vertices).select(F.col("caseId").alias("_exactly")).distinct()
    written = (cases.select("caseId", F.col("nric").alias("written"), plain_id(F.col("nric")).alias("nric"))
               .join(exactly, F.col("caseId") == F.col("_exactly"), "left"))
    links = links_into(written.select(F.col("nric").alias("id")), vertices.select(plain_id(F.col("id")).alias("id")),
                       plain_edges, plain_hot)
    found = direct_contacts(cases, links_into(cases.select(F.col("nric").alias("id")), vertices, edges, hot), hot=hot)
    known = found.select("caseId", plain_id(F.col("contactId")).alias("contactId"))
    return (direct_contacts(written, links, "written", "_exactly", hot=plain_hot)
            .join(known, ["caseId", "contactId"], "left_anti")
            .select("caseId", F.col("written").alias("nric"), "contactId",
                    F.when(F.col("_exactly").isNull(), "case").otherwise("contact").alias("cause")))
