"""Prepares a text corpus for training: from raw documents to token ids.

Every stage takes the session, the documents its predecessor kept and the catalog
folder.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelink.llm import corpus, language_id, line_dedup, mixing, near_duplicates, word_bpe
from tracelink.session import materialize, new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those no language explains better than all others together.

    If no document names its language, there is none to learn, and only those without letters go.
    """
    vocabulary = corpus.tokenizer_file(language_id.VOCABULARY)
    model = language_id.learn_languages(docs, vocabulary)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Other columns wait under names that the prediction does not use.
    names = {c: c if c == "text" else f"own {c}" for c in docs.columns}
    found = language_id.identify(docs.withColumnsRenamed(names), model, vocabulary)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)).select(
        *(F.col(f"`{name}`").alias(c) for c, name in names.items()))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines whose like stands earlier in the corpus, and documents of which no text is left.

    The first copy of every line stays, however much its document repeats otherwise, and so do short lines and
    lines that differ in their digits.  Documents without text or without such lines are returned as they are.
    """
    removed = line_dedup.removable_lines(docs).alias("removed")
    joined = docs.alias("docs").join(removed, F.col("docs.doc_id") == F.col("removed.doc_id"), "left")
    untouched, text = F.col("removed.positions").isNull(), F.col("docs.text")
    rest = F.when(untouched, text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda line, i: ~F.array_contains("removed.positions", i)), "\n"))
    changed = {"text": rest, "n_chars": F.char_length(rest)}
    return joined.where(untouched | rest.rlike(r"\S")).select(*(
        (changed[c] if c in changed else F.col(f"docs.`{c}`")).cast(kind).alias(c) for c, kind in docs.dtypes))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, to one and a half times the corpus.

    A source's weight is its number of words to the power 0.8; none is seen more than twice.
    Documents without words are left out.
    """
    sizes = materialize(mixing.document_sizes(docs))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.pow(F.greatest("source_size", F.lit(1)), F.lit(0.8)))
    total = 1.5 * F.sum("source_size").over(Window.partitionBy())
    repeats = mixing.mix_repeats(sizes, mixing.source_targets(sources, total, max_epochs=2))
    times = repeats.where("repeats > 0").select("doc_id", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("time"))
    return docs.alias("docs").join(times.alias("times"), F.col("docs.doc_id") == F.col("times.doc_id")).select("docs.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return word_bpe.encode_documents(docs, corpus.tokenizer_file(word_bpe.VOCABULARY))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the catalog's documents; each stage's result is written and read again."""
    docs = corpus.documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES, 1):
        path = new_run_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
