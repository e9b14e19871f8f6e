"""Mixing sources to target weights by repeating whole documents.

Tokens are summed per source, each source gets a target and with it a
repetition rate, and every document is emitted ``floor(rate)`` times plus once
more if its hash-seeded draw falls below the fraction that remains.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.storage import broadcast_within, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Draws are counted in so many steps. Per source, the step at which extra copies end is
#: the one that brings the source's tokens closest to its target, so a few very long
#: documents don't decide how near a source comes.
DRAW_STEPS = 4096
#: Sources up to this number are joined by broadcast (some 100 bytes each).
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """Share the sum of all sizes among the sources by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``. Sources in
    code-point order, null last, take the weights in turn. No target exceeds
    ``most_repeats`` times its source's size; what it leaves over is shared
    again by weight among the others. Adds ``target``.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighted = weighted.withColumn("ceiling", F.col("source_size") * F.lit(float(most_repeats)))
    # Ceilings are reached in the order of ceiling per weight. A source reaches its own if
    # the rest, shared among it and all later ones, would give it more than that.
    by_need = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", rest / weight_left)
    levels = levels.withColumn("capped", F.col("level") * F.col("weight") >= F.col("ceiling"))
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("ceiling") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("capped"), F.col("ceiling")).otherwise(level * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most_repeats: float = 3,
    seed: int = 42,
) -> DataFrame:
    """Say how often the mix repeats each document.

    Returns one row per input row: ``id_col``, ``size`` (words), ``source_size``,
    ``target``, ``copies`` and ``taken`` (``copies * size``). Null and empty
    texts have size 0. Null sources form one source of their own. Rows that
    repeat an id are drawn alike. Reruns with one seed agree, whatever the
    partitioning. An empty table gives no rows; other columns are ignored.
    """
    step = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(DRAW_STEPS))
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), step.alias("step")))
    steps = stored(sized.groupBy("source", "step").agg(F.sum("size").alias("size")))
    targets = source_targets(steps.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    rated = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rated = rated.withColumn("whole", F.floor("rate")).withColumn("extra", (F.col("rate") - F.col("whole")) * F.col("source_size"))

    so_far = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    reached = steps.withColumn("sum", F.sum("size").over(so_far)).withColumnRenamed("source", "of")
    # Taking no step at all is the choice to beat; only a strictly closer sum replaces it.
    best = (
        rated.join(reached, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("source", "source_size", "target", "whole", "extra")
        .agg(F.min(F.struct(F.abs(F.col("sum") - F.col("extra")).alias("off"), F.col("step"))).alias("best"))
        .select(
            F.col("source").alias("of"), "source_size", "target", "whole",
            F.when(F.col("best.off") < F.col("extra"), F.col("best.step")).otherwise(F.lit(-1)).alias("last_step"),
        )
    )
    best = broadcast_within(stored(best), BROADCAST_SOURCES)
    copies = F.col("whole") + (F.col("step") <= F.col("last_step")).cast("long")
    return sized.join(best, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Emit every row of ``docs`` as often as ``mix`` says, with the columns of ``docs``."""
    copies = mix.where("copies > 0").groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies")).hint("merge")
    spare = f"copy_{uuid.uuid4().hex}"
    joined = docs.join(copies, docs[id_col].eqNullSafe(copies["id"]))
    turns = F.explode(F.sequence(F.lit(1).cast("long"), copies["copies"])).alias(spare)
    return joined.select(*[docs[c] for c in docs.columns], turns).drop(spare)
