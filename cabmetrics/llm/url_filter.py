"""URL filtering by host rules and a character language-model ratio.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give every character a probability from the longest context both were trained
on, smoothed by the next shorter one. A URL is blocked if its mean
log-likelihood ratio per character lies above a threshold that is calibrated
on the accepted URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.storage import stored

#: Characters and the one symbol that each becomes: digits are alike, and what is not listed is ``_``.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0-./"
#: Characters per gram: a context of up to three and the one that follows it. There are
#: at most 32 ** 4 (about a million) grams, whatever the number of URLs.
ORDER = 4
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 12.0

Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null.

    A rule is (verdict, host, path). It fits its host and all subdomains, for
    paths that start with its own.
    """
    fitting = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fitting.append(F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))))
    nothing = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fitting, nothing)


def grams(urls: DataFrame) -> DataFrame:
    """One row per character of ``host`` and ``path``, with the up to ``ORDER - 1`` symbols before it."""
    letters = F.regexp_replace(F.lower(F.concat("host", "path")), "[0-9]", "0")
    symbols = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(letters, f"[^{SYMBOLS.replace('-', '')}-]", "_"), F.lit("$"))
    rows = urls.withColumn("symbols", symbols)
    starts = F.explode(F.sequence(F.lit(1), F.length("symbols") - (ORDER - 1)))
    return rows.withColumn("start", starts).withColumn("gram", F.substring("symbols", F.col("start"), F.lit(ORDER))).drop("symbols", "start")


def likelihood_ratios(urls: DataFrame) -> list[DataFrame]:
    """Train both models on ``urls`` (``host``, ``path``, boolean ``rejected``).

    Returns a table per gram length, from one to ``ORDER``: ``gram`` and
    ``ratio``, the log of its last character's probability under the rejected
    model over that under the accepted one. Each table holds at most 32 **
    length rows.
    """
    rejected = F.col("rejected").cast("long")
    counts = stored(grams(urls).groupBy("gram").agg(F.sum(rejected).alias("bad"), F.sum(1 - rejected).alias("good")))
    tables: list[DataFrame] = []
    for length in range(1, ORDER + 1):
        own = counts.groupBy(F.substring("gram", ORDER - length + 1, length).alias("gram")).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        context = F.substring("gram", 1, length - 1)
        totals = own.groupBy(context.alias("context")).agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
        own = own.join(F.broadcast(totals), context == F.col("context"))
        if tables:
            shorter = tables[-1].select(F.col("gram").alias("short"), "p_bad", "p_good")
            own = own.join(F.broadcast(shorter), F.substring("gram", 2, length - 1) == F.col("short"))
        else:
            own = own.withColumns({"p_bad": F.lit(1 / 32), "p_good": F.lit(1 / 32)})
        smoothed = {
            f"p_{side}": (F.col(side) + SMOOTHING * F.col(f"p_{side}")) / (F.col(f"all_{side}") + SMOOTHING) for side in ("bad", "good")
        }
        own = own.select("gram", *[p.alias(name) for name, p in smoothed.items()])
        tables.append(stored(own.withColumn("ratio", F.log(F.col("p_bad") / F.col("p_good")))))
    return [table.select("gram", "ratio") for table in tables]


def url_scores(urls: DataFrame, ratios: list[DataFrame]) -> DataFrame:
    """Mean ratio per character for each row's ``id``; every gram counts with its longest known context."""
    rows = grams(urls.select("id", "host", "path"))
    known = []
    for length, table in enumerate(ratios, start=1):
        end, value = f"gram_{length}", f"ratio_{length}"
        table = table.select(F.col("gram").alias(end), F.col("ratio").alias(value))
        rows = rows.join(F.broadcast(table), F.substring("gram", ORDER - length + 1, length) == F.col(end), "left")
        known.insert(0, F.col(value))
    return rows.groupBy("id").agg(F.avg(F.coalesce(*known, F.lit(0.0))).alias("score"))


def url_parts(pages: DataFrame, rejected_words: Sequence[str], id_col: str, url_col: str) -> DataFrame:
    """``id``, ``host``, ``path``, and ``rejected``: whether a whole word of the host is among ``rejected_words``.

    Words of a host stand between dots and hyphens, so ``racetrack.org`` isn't taken for ``track``.
    """
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    unwanted = F.array(*[F.lit(word) for word in rejected_words]).cast("array<string>")
    return parts.withColumn("rejected", F.arrays_overlap(F.split("host", "[.-]"), unwanted))


def judge_urls(urls: DataFrame, training: DataFrame, accepted_kept: float) -> DataFrame:
    """Add ``score`` and ``blocked`` to ``urls`` by models of ``training``, both from ``url_parts``.

    The threshold is the score under which ``accepted_kept`` of the accepted
    training URLs lie, and never below 0.
    """
    ratios = likelihood_ratios(training.where("host <> ''"))
    scores = stored(url_scores(urls, ratios)).withColumnRenamed("id", "scored")
    judged = urls.join(scores, F.col("id").eqNullSafe(F.col("scored")), "left").drop("scored")
    known = judged if training is urls else url_scores(training, ratios).join(training, "id")
    threshold = known.where("not rejected and host <> ''").agg(F.percentile_approx("score", accepted_kept, 10_000)).first()[0] or 0.0
    return judged.withColumn("blocked", (F.col("host") != "") & (F.col("score") > max(0.0, threshold)))


def held_out_errors(
    pages: DataFrame, rejected_words: Sequence[str], id_col: str = "page_id", url_col: str = "url", accepted_kept: float = 0.995, folds: int = 5
) -> DataFrame:
    """How the models judge hosts that they were not trained on.

    Hosts are dealt into ``folds`` by their hash; each fold is judged by models
    of the others. Returns a row per value of ``rejected``: ``urls`` and
    ``wrong``, the number of them that got the other verdict.
    """
    parts = stored(url_parts(pages, rejected_words, id_col, url_col).where("host <> ''"))
    fold = F.pmod(F.xxhash64("host"), F.lit(folds))
    judged = [judge_urls(parts.where(fold == i), parts.where(fold != i), accepted_kept) for i in range(folds)]
    return reduce(DataFrame.unionByName, judged).groupBy("rejected").agg(F.count(F.lit(1)).alias("urls"), F.count_if(F.col("blocked") != F.col("rejected")).alias("wrong"))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    rejected_words: Sequence[str],
    id_col: str = "page_id",
    url_col: str = "url",
    accepted_kept: float = 0.995,
) -> DataFrame:
    """Allow or block every URL.

    The longest fitting rule decides; elsewhere the models do. URLs whose host
    has one of ``rejected_words`` as a whole word train the rejected model, all
    others the accepted one, and the threshold lets ``accepted_kept`` of the
    accepted URLs pass. So the models also block spellings that are not listed.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule``,
    ``verdict`` and ``score``. A null url, or one without ``://``, has an empty
    host and path and passes. Rows that repeat an id are scored by all their
    URLs together. An empty table gives no rows; other columns are ignored.
    """
    parts = stored(url_parts(pages, rejected_words, id_col, url_col))
    judged = judge_urls(parts, parts, accepted_kept)
    by_score = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.withColumn("fits", matching_rule(F.col("host"), F.col("path"), rules)).select(
        F.col("id").alias(id_col), "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", by_score).alias("verdict"), "score"
    )
