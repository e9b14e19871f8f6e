"""Statistics over trips and days: sketches, sampling, correlation, models.

Approximate answers use mergeable sketches (``percentile_approx`` and the
HyperLogLog ``hll_sketch_agg``): each task builds a small summary, summaries are
merged after the shuffle, and a group holding a third of all trips costs no
more memory than a small one. The models fit on day-grain rows with Spark ML
or closed-form aggregate statistics; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.operators.insights import trips_with_cohort
from cabmetrics.schemas import LANDED_TRIPS

# percentile_approx accuracy: the rank error is at most 1/ACCURACY of the
# group size (0.01%), well inside a 1% rank tolerance.
PERCENTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch size: 2^16 buckets give a relative standard
# error of about 0.4%, so an estimate within 2% is a 5-sigma bound. The
# sketch is a compact binary buffer (sparse while counts are small), merged
# after the shuffle.
DISTINCT_LG_K = 16


def approx_cohort_fare_quartiles(stg_trips: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Approximate quartiles of per-trip total amount on bad and fair days, with exact counts."""
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)
    return (
        trips_with_cohort(stg_trips, stg_weather)
        .groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("n_trips"), q.alias("_q"))
        .select("cohort", "n_trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q1", "median", "q3"])])
    )


def approx_hourly_median_fare(stg_trips: DataFrame) -> DataFrame:
    """Approximate median staged fare per pickup hour and payment method, with exact counts."""
    return stg_trips.groupBy("pickup_hour", "payment_method").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", 0.5, PERCENTILE_ACCURACY).alias("median_fare"),
    )


def row_fingerprint(columns: list[str]):
    """64-bit hash of a whole row where NULL equals NULL.

    The hash skips NULL fields, so a bit mask of which fields are NULL is
    hashed along with them; otherwise (NULL, 1) and (1, NULL) would collide.
    """
    mask = F.lit(0).cast("bigint")
    for i, name in enumerate(columns):
        mask = mask + F.when(F.col(name).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return F.xxhash64(*[F.col(c) for c in columns], mask)


def approx_distinct_trips(landed: DataFrame) -> DataFrame:
    """Exact row count and a HyperLogLog estimate of distinct rows over all twenty columns."""
    return landed.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(row_fingerprint(LANDED_TRIPS.fieldNames()), DISTINCT_LG_K)).alias(
            "distinct_rows"
        ),
    )


def sample_rows(keyed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of ``seed`` and its ``row_key``.

    The same seed and files give the same rows, however the files are split
    into tasks.
    """
    steps = 1 << 53
    drawn = F.pmod(F.xxhash64(F.lit(seed).cast("long"), "row_key"), F.lit(steps))
    return keyed.where(drawn < F.lit(round(fraction * steps))).drop("row_key")


def precip_trip_correlation(mart: DataFrame) -> DataFrame:
    """Pearson correlation of daily precipitation and trips over mart rows that have both."""
    rows = mart.where(F.col("precipitation_mm").isNotNull() & F.col("total_trips").isNotNull())
    stats = rows.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.corr("precipitation_mm", F.col("total_trips").cast("double")).alias("_r"),
        F.var_pop("precipitation_mm").alias("_vx"),
        F.var_pop(F.col("total_trips").cast("double")).alias("_vy"),
    )
    ok = (F.col("n_days") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_r")
    return stats.select("n_days", F.when(ok, F.col("_r")).alias("correlation"))


# Relative size below which the 2x2 normal-equation determinant counts as zero.
COLLINEAR_TOLERANCE = 1e-12


def weather_demand_regression(mart: DataFrame) -> DataFrame:
    """Least-squares fit ``total_trips = a + b * precipitation_mm + c * temp_avg_c``.

    Solved in closed form from centred second moments (one global aggregate):
    ``[Sxx Sxz; Sxz Szz] [b c]' = [Sxy Szy]'`` and ``a = ȳ - b x̄ - c z̄``.
    Coefficients are NULL when the columns are linearly dependent.
    """
    x, z, y = F.col("precipitation_mm"), F.col("temp_avg_c"), F.col("total_trips").cast("double")
    rows = mart.where(F.col("precipitation_mm").isNotNull() & F.col("temp_avg_c").isNotNull() & F.col("total_trips").isNotNull())
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(z).alias("mz"),
        F.avg(y).alias("my"),
        F.covar_pop(x, x).alias("sxx"),
        F.covar_pop(z, z).alias("szz"),
        F.covar_pop(x, z).alias("sxz"),
        F.covar_pop(x, y).alias("sxy"),
        F.covar_pop(z, y).alias("szy"),
    )
    det = F.col("sxx") * F.col("szz") - F.col("sxz") * F.col("sxz")
    solvable = (F.col("n") >= 3) & (det > F.lit(COLLINEAR_TOLERANCE) * F.col("sxx") * F.col("szz")) & (det > 0)
    b = F.when(solvable, (F.col("sxy") * F.col("szz") - F.col("szy") * F.col("sxz")) / det)
    c = F.when(solvable, (F.col("szy") * F.col("sxx") - F.col("sxy") * F.col("sxz")) / det)
    coef = m.select("n", "mx", "mz", "my", b.alias("b"), c.alias("c"))
    coef = coef.withColumn("a", F.col("my") - F.col("b") * F.col("mx") - F.col("c") * F.col("mz"))
    return coef.select(
        F.explode(
            F.array(
                F.struct(F.lit("intercept").alias("term"), F.col("a").alias("coefficient")),
                F.struct(F.lit("precipitation_mm").alias("term"), F.col("b").alias("coefficient")),
                F.struct(F.lit("temp_avg_c").alias("term"), F.col("c").alias("coefficient")),
            )
        ).alias("t"),
        F.col("n").alias("n_days"),
    ).select("t.term", "t.coefficient", "n_days")
