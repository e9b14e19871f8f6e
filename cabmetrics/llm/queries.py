"""Each operator applied to the tables of a source folder, as functions of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm.collocations import mine_collocations
from cabmetrics.llm.decontamination import benchmark_leaks
from cabmetrics.llm.exact_dedup import exact_duplicates
from cabmetrics.llm.html_text import extract_main_text
from cabmetrics.llm.jaccard_join import similar_documents
from cabmetrics.llm.license_scan import scan_licenses
from cabmetrics.llm.mixing import mix_sources
from cabmetrics.llm.nearest_vectors import nearest_vectors
from cabmetrics.llm.quality import score_quality
from cabmetrics.llm.suffix_dedup import remove_repeated_passages
from cabmetrics.llm.url_filter import filter_urls

#: License phrases that are counted in every text, with their labels.
LICENSE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Host rules as (verdict, host, path).
HOST_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

#: Whole words of host names that mark unwanted sites; they train the rejected model.
UNWANTED_HOST_WORDS = ("casino", "bets", "poker", "adult", "porn", "xxx", "spam", "pills", "viagra", "ads")


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return benchmark_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return scan_licenses(table(spark, source_dir, "documents"), LICENSE_PHRASES)


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(table(spark, source_dir, "pages"))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group with equal text."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often a mix by source weight takes each document."""
    mix = mix_sources(table(spark, source_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return filter_urls(table(spark, source_dir, "pages"), HOST_RULES, UNWANTED_HOST_WORDS)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    return score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_documents(table(spark, source_dir, "documents"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    found = remove_repeated_passages(table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return mine_collocations(table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = table(spark, source_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"))
