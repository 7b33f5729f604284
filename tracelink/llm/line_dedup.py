"""Repeated lines across documents, found by an edit-distance join of all distinct lines.

Two lines within ``EDITS`` edits share at least one of ``EDITS`` + 1 segments unchanged, at nearly the
same place.  So every line is indexed by its segments and its length, and probes the index with the few substrings
that a partner's segments could have become.  Candidates are verified by a bit-parallel edit distance
that computes only the diagonal band in which the distance can stay within the limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm import corpus
from tracelink.operators.components import component_labels
from tracelink.operators.skew import hot_keys, skew_join
from tracelink.session import materialize, release

EDITS = 2
# Two edits would make any shorter lines alike, so of those only exact copies count.
LEAST_CHARS = 20
# Common letters, whose counts tell most lines apart before they are compared in full.
COUNTED = "abcdefghilmnoprstu"


def segment_key(segment: int, length: Column, start: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(segment), length, F.substring("line", (start + 1).cast("int"), size.cast("int")))


def segment_bounds(length: Column, segment: int, edits: int) -> tuple[Column, Column]:
    """Where a segment of a line of this length starts, and its size."""
    start = F.floor(length * segment / (edits + 1))
    return start, F.floor(length * (segment + 1) / (edits + 1)) - start


def index_keys(edits: int) -> Column:
    length = F.col("length")
    return F.array(*(segment_key(s, length, *segment_bounds(length, s, edits)) for s in range(edits + 1)))


def probe_keys(edits: int) -> Column:
    """Substrings that could be a segment of a line up to ``edits`` characters shorter.

    If the segments before it took fewer edits than it has predecessors, an earlier
    segment matches already, and likewise behind it; that leaves few shifts.
    """
    keys = []
    for shorter in range(edits + 1):
        length = F.col("length") - shorter
        for s in range(edits + 1):
            start, size = segment_bounds(length, s, edits)
            left = edits - s
            keys += [segment_key(s, length, start + shift, size)
                     for shift in range(max(-s, shorter - left), min(s, shorter + left) + 1)]
    return F.array(*keys)


def letter_counts(line: Column) -> Column:
    """How often each of ``COUNTED`` occurs, modulo 8, in three bits each."""
    counts = [F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter), F.lit(""))) for letter in COUNTED]
    return reduce(Column.bitwiseOR, (F.shiftleft(n.bitwiseAND(7).cast("long"), 3 * i) for i, n in enumerate(counts)))


def letter_edits(a: Column, b: Column) -> Column:
    """A lower bound of how many letters two lines with these counts differ by.

    An edit takes away one letter and adds one at most, so it adds two at most.
    """
    gaps = (F.shiftright(a, 3 * i).bitwiseAND(7) - F.shiftright(b, 3 * i).bitwiseAND(7) for i in range(len(COUNTED)))
    return reduce(Column.__add__, (F.least(F.abs(gap), 8 - F.abs(gap)) for gap in gaps))


def edit_distance(a: Column, b: Column, edits: int) -> Column:
    """Edit distance of two texts, exact up to ``edits``; both must be longer than that.

    Bits of an integer hold how neighbouring cells of a column in the band differ, so a
    character costs a few integer operations whatever the width of the band.
    """
    width = 2 * edits + 2
    every = 2**width - 1
    letters_a, letters_b = F.split(a, ""), F.split(b, "")

    def matches(found: Column) -> Column:
        """For each character of b, which characters of a in its band equal it."""
        def equal(letter: Column, at: Column) -> Column:
            bits = [F.when(F.get(found, at + edits + 1 - width + bit) == letter, 1 << bit).otherwise(0)
                    for bit in range(width)]
            # How far the band reaches under the last row of a.
            below = at + edits + 1 - F.size(found)
            return F.struct(sum(bits[1:], bits[0]).cast("long").alias("x"), below.alias("below"))
        return F.transform(letters_b, equal)

    def step(state: Column, match: Column) -> Column:
        x, below, rise, fall = match["x"], match["below"], state["rise"], state["fall"]
        same = ((x.bitwiseAND(rise) + rise).bitwiseXOR(rise)).bitwiseOR(x).bitwiseOR(fall).bitwiseAND(F.lit(every))
        right = fall.bitwiseOR(F.lit(every) - same.bitwiseOR(rise).bitwiseAND(F.lit(every)))
        left = same.bitwiseAND(rise)
        top = F.lit(2**(width - 1)).cast("long")
        row = F.element_at(F.array(*(F.lit(2**(width - 1 - i)).cast("long") for i in range(width))),
                           F.greatest(F.least(below, F.lit(width - 1)), F.lit(0)) + 1)
        change = F.when(below <= 0, (same.bitwiseAND(top) == 0).cast("int")).otherwise(
            (right.bitwiseAND(row) != 0).cast("int") - (left.bitwiseAND(row) != 0).cast("int"))
        next_same = F.shiftright(same, 1)
        return F.struct(
            left.bitwiseOR(F.lit(every) - next_same.bitwiseOR(right)).alias("rise"),
            next_same.bitwiseAND(right).alias("fall"), (state["distance"] + change).alias("distance"))

    start = F.struct(F.lit(every - 2**(width - edits - 1) + 1).cast("long").alias("rise"),
                     F.lit(0).cast("long").alias("fall"), F.lit(edits).alias("distance"))
    # A one-element array binds the split text to a name, so it is split once.
    compared = F.element_at(F.transform(F.array(letters_a), matches), 1)
    return F.aggregate(compared, start, step, lambda state: state["distance"])


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``position`` and ``line`` of every line that is not empty."""
    lines = docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return lines.where("line != ''")


def similar_lines(lines: DataFrame, edits: int = EDITS, same: Column | None = None) -> DataFrame:
    """Pairs ``a``, ``b`` of hashes of different lines within ``edits`` edits of each other.

    With ``same``, an expression over ``line``, only lines are paired for which it has the same value.
    """
    distinct = lines.select("line").distinct().withColumn("length", F.char_length("line"))
    if same is not None:
        distinct = distinct.withColumn("same", F.xxhash64(same))

    def apart(keys: Column) -> Column:
        return keys if same is None else F.transform(keys, lambda key: key.bitwiseXOR(F.col("same")))

    # Written once, as both sides of the join read it.
    keyed = materialize(distinct.select(
        F.xxhash64("line").alias("id"), letter_counts(F.col("line")).alias("letters"),
        apart(index_keys(edits)).alias("index"), apart(probe_keys(edits)).alias("probes")))
    index = keyed.select(F.explode("index").alias("key"), F.col("id").alias("a"), F.col("letters").alias("letters_a"))
    probes = keyed.select(F.explode("probes").alias("key"), F.col("id").alias("b"), F.col("letters").alias("letters_b"))
    changed = letter_edits(F.col("letters_a"), F.col("letters_b"))
    pairs = materialize(index.join(probes, "key").where((F.col("a") != F.col("b")) & (changed <= 2 * edits))
                        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    release(keyed)
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(lines.select("line").withColumn("id", F.xxhash64("line"))
                        .join(asked, "id", "left_semi").distinct())
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("line").alias("line_b")), "b"))
    close = materialize(both.where(edit_distance(F.col("line_a"), F.col("line_b"), edits) <= edits).select("a", "b"))
    release(pairs, texts)
    return close


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """For every document, the lines that repeat an earlier one, and what its lines share with others.

    Lines that edit links connect form a class; its first line, by ``doc_id`` and position, stays.
    Returns ``doc_id``, ``n_lines`` (all lines of the text), ``n_links`` (different lines that its lines
    are linked with), ``repeats``, the ascending positions from 0 of lines to drop, and ``classes``: for every line
    whose class has other lines, the first one included, its ``position``, the ``class_id`` they share and
    ``first_doc_id``, the document of the first.  A null text has no lines; lines shorter than ``LEAST_CHARS``
    repeat only exact copies, and empty ones nothing.  ``doc_id`` must be unique.
    """
    lines = lines_of(docs)
    links = similar_lines(lines.where(F.char_length("line") >= LEAST_CHARS), edits)
    labels = component_labels(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    linked = materialize(labels.join(degrees, "id"))
    places = materialize(lines.select("doc_id", "position", F.xxhash64("line").alias("id"))
                         .join(linked, "id", "left")
                         .select("doc_id", "position", F.coalesce("label", "id").alias("class"),
                                 F.coalesce("links", F.lit(0)).alias("links")))
    first = places.groupBy("class").agg(F.min(F.struct("doc_id", "position")).alias("first"), F.count("*").alias("lines"))
    several = first.where("lines > 1").select("class", "first")
    member = F.struct("position", F.col("class").alias("class_id"), F.col("first.doc_id").alias("first_doc_id"))
    repeats = places.join(several, "class", "left").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("first").isNotNull(), member))).alias("classes"),
        F.sum("links").alias("n_links"),
        F.sort_array(F.collect_list(F.when(F.struct("doc_id", "position") > F.col("first"), F.col("position"))))
        .alias("repeats"))
    sizes = docs.select(F.col("doc_id").cast("long"),
                        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    release(links)
    return sizes.join(repeats, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"),
        F.coalesce("classes", F.array().cast(repeats.schema["classes"].dataType)).alias("classes"))


def removable_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``doc_id`` and ``positions`` of the lines that can go without loss: the corpus keeps their like.

    A line goes if an earlier line, by ``doc_id`` and position, has the same text and stays, or if one that stays is within
    ``edits`` edits and has the same digits.  So lines that only numbers tell apart all stay, and so do the ends of a
    chain of small changes.  Lines under ``LEAST_CHARS`` stay, as headings, answers and brackets
    belong to the text around them.  Documents that keep all lines have no row.
    """
    lines = lines_of(docs).where(F.char_length("line") >= LEAST_CHARS)
    links = similar_lines(lines, edits, same=F.regexp_replace("line", "[^0-9]", ""))
    places = materialize(lines.select(F.struct("doc_id", "position").alias("place"), F.xxhash64("line").alias("id")))
    texts = materialize(places.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("copies")))

    # A text whose like all come later stays; its like go.  Whatever is like none of those stays too.
    def first_of(id_name: str, first: str) -> DataFrame:
        return texts.select(F.col("id").alias(id_name), F.col("first").alias(first))

    known = links.join(first_of("a", "first_a"), "a").join(first_of("b", "first_b"), "b")
    ordered = materialize(known.select(
        F.when(F.col("first_a") < F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("earlier"),
        F.when(F.col("first_a") < F.col("first_b"), F.col("b")).otherwise(F.col("a")).alias("later")))
    gone = (ordered.join(ordered.select(F.col("later").alias("earlier")), "earlier", "left_anti")
            .select(F.col("later").alias("gone")).distinct())
    marked = texts.join(gone, F.col("id") == F.col("gone"), "left").where("copies > 1 or gone is not null").select(
        F.col("id").alias("marked"), "first", F.col("gone").isNotNull().alias("all"))
    removed = skew_join(places, marked, "id", "marked", "inner", hot_keys(places, "id")).where(
        F.col("all") | (F.col("place") > F.col("first")))
    return removed.groupBy("place.doc_id").agg(F.collect_list("place.position").alias("positions"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of the whole corpus."""
    return repeated_lines(corpus.documents(spark, folder))
