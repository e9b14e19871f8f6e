"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes the documents its predecessor kept and returns documents.
``run`` writes every stage's result to the shared checkpoint folder, so a lost
executor costs no more than the stage it worked on.

Null and empty texts are documents like any other: the classifier scores them,
equal ones count as copies, and what is left of them has no words to mix, so
it is repeated by its source's rate. Very long texts are read whole. Documents
are dropped by ``doc_id``, so rows that repeat an id go or stay together, and
rows without one are never dropped. Empty documents give an empty mix, and
columns beyond those of documents pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.llm.decontamination import benchmark_leaks
from cabmetrics.llm.exact_dedup import exact_duplicates
from cabmetrics.llm.jaccard_join import similar_documents
from cabmetrics.llm.mixing import mix_sources, repeat_documents
from cabmetrics.llm.quality import score_quality
from cabmetrics.llm.storage import stored, temporary_tables


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose ids aren't in ``unwanted``; rows without an id stay.

    The unwanted ids grow with the corpus, so they are never broadcast.
    """
    ids = unwanted.select("doc_id").distinct().withColumnRenamed("doc_id", "unwanted_id").hint("merge")
    return docs.join(ids, docs["doc_id"] == ids["unwanted_id"], "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; nothing if no label tells it what is good."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return without(docs, score_quality(docs, labels).where("predicted = 0"))


def keep_one_of_equal_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the smallest id."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of similar documents, keep the one with the smallest id."""
    return without(docs, similar_documents(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, benchmark_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return repeat_documents(docs, mix_sources(docs))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", keep_one_of_equal_documents),
    ("similar documents", keep_one_of_similar_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a source folder.

    What a stage stored on its way is deleted once its result is written. The
    last stage's tables stay, as the returned mix is computed from them.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        with temporary_tables(spark) as tables:
            docs = stored(stage(spark, docs, source_dir))
            tables.pop()
    return STAGES[-1][1](spark, docs, source_dir)
