"""Exact deduplication by content-defined chunk recipes.

Each normalised text is cut into chunks where its own characters say so, so
equal passages give equal chunks wherever they stand. A chunk is known by a
short identifier that is verified to stand for one chunk only, and a document
by the ordered list of its identifiers: its recipe. Only recipes are shuffled
and compared; the texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def chunks(text: Column, least: int = 256, most: int = 8192) -> Column:
    """Cut a text into an array of chunks whose concatenation is the text.

    From ``least`` characters on, a chunk ends behind the first space that
    follows a vowel and one of ``dlmn``. A chunk without such a place ends at
    ``most`` characters or with the text. An empty text has no chunks.
    """
    cut = f"(?s).{{{least},{most - 1}}}?(?: (?<=[aeiou][dlmn] )|\\z)|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_sha256`` of the normalised text, and ``recipe``.

    A recipe lists the 64-bit identifiers of the text's chunks in order. The
    identifiers are verified over all chunks: should two chunks with different
    SHA-256 digests share one, recipes hold the digests instead.
    """
    text = normalised(F.col(text_col))
    digests = stored(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id",
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(chunks(F.col("text")), lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
        )
    )
    chunk = digests.select(F.explode("digests").alias("digest"))
    clashes = (
        chunk.groupBy(F.xxhash64("digest").alias("chunk_id"))
        .agg(F.min("digest").alias("least"), F.max("digest").alias("greatest"))
        .where("least <> greatest")
    )
    if clashes.isEmpty():
        recipe = F.transform("digests", lambda d: F.xxhash64(d))
    else:
        recipe = F.col("digests")
    return digests.select("id", "text_sha256", recipe.alias("recipe"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find documents whose texts are equal up to white space.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of
    the rows with this text), ``group_size``, ``kept`` and ``text_sha256``.
    Null texts count as empty, and all empty texts are equal. Rows that repeat
    an id count one by one and get the same answer. A null id is never
    ``keep_id`` unless every row of its group has none; such rows are kept.
    Other columns are ignored; an empty table gives no rows.
    """
    recipes = chunk_recipes(docs, id_col, text_col)
    # The digest beside the recipe settles equality for good; it costs no further pass.
    key = ["text_sha256", "recipe"]
    groups = recipes.groupBy(*key).agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    repeated = groups.where("group_size > 1").select(F.col("text_sha256").alias("sha"), F.col("recipe").alias("list"), "keep_id", "group_size")
    found = recipes.join(repeated, (F.col("text_sha256") == F.col("sha")) & (F.col("recipe") == F.col("list")), "left")
    keep_id = F.coalesce("keep_id", "id")
    return found.select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("id") == keep_id, F.lit(True)).alias("kept"),
        "text_sha256",
    )
