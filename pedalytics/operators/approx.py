"""Approximate aggregates for very large fact tables: sketches instead of exact shuffles.

``approx_count_distinct`` merges HyperLogLog++ sketches map-side, so a month's
buyers cost one small sketch per task instead of a shuffle of every customer
key. ``percentile_approx`` merges Greenwald-Khanna summaries the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.sources.tables import SalesModel

# Relative standard deviation asked of the distinct-count sketch; well inside a
# 5% bound on the relative error of every month.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000

DEFAULT_PROBABILITIES = (0.2, 0.4, 0.6, 0.8)


def approx_monthly_distinct_customers(m: SalesModel, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per calendar month, never above the month's line count."""
    df = m.sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    return (df.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_key", rsd).alias("est"),
                 F.count(F.lit(1)).alias("lines"))
            .select("year", "month",
                    F.least(F.col("est"), F.col("lines")).cast("bigint").alias("customers_approx")))


def approx_income_quantiles(m: SalesModel, probabilities: Sequence[float] = DEFAULT_PROBABILITIES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of customers' annual income, one row per probability.

    Each value is an income of some customer whose rank is within n / accuracy
    of p x n. Useful for choosing income band cut points.
    """
    probs = [float(p) for p in probabilities]
    if not probs or any(p < 0 or p > 1 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    q = (m.customers.where(F.col("annual_income").isNotNull())
         .agg(F.percentile_approx("annual_income", probs, accuracy).alias("q")))
    p = F.array(*[F.lit(x) for x in probs])
    return (q.select(F.arrays_zip(p.alias("probability"), F.col("q").alias("income")).alias("z"))
            .select(F.explode("z").alias("r"))
            .select(F.col("r.probability").cast("double").alias("probability"),
                    F.col("r.income").cast("decimal(12,2)").alias("income")))


# Bits of a stored buyer sketch's address: 2^14 registers of one byte, for a standard error under 1%.
BUYER_SKETCH_BITS = 14


def buyer_sketches(m: SalesModel, bits: int = BUYER_SKETCH_BITS) -> DataFrame:
    """A mergeable summary of the distinct buyers of each category in each month."""
    known = m.catalogue.join(m.subcategories.select("subcategory_key", "category_key"), "subcategory_key").select(
        "product_key", "category_key")
    return (m.sales.where("customer_key is not null and order_date is not null").join(known, "product_key")
            .groupBy("category_key", F.trunc("order_date", "month").alias("month"))
            .agg(F.hll_sketch_agg("customer_key", bits).alias("buyers")))


def buyers_in_periods(sketches: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Estimated distinct buyers per category, and for all together (NULL), in each range of months
    between ``first`` and ``last``, from the sketches of :func:`buyer_sketches` alone."""
    within = sketches.where((F.lit(first).isNull() | (F.col("month") >= F.lit(first).cast("date")))
                            & (F.lit(last).isNull() | (F.col("month") <= F.lit(last).cast("date"))))
    all_together = within.groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers")).select(
        F.lit(None).cast("int").alias("category_key"), "month", "buyers")
    parts = within.select("category_key", "month", "buyers").unionByName(all_together)
    months = within.agg(F.collect_set("month")).scalar()
    # Each first month starts a running union, which gives all ranges that begin with it.
    ranges = (parts.select("category_key").distinct().select("category_key", F.explode(months).alias("first_month"))
              .select("*", F.explode(months).alias("last_month")).where("first_month <= last_month"))
    running = Window.partitionBy("category_key", "first_month").orderBy("last_month")
    found = (ranges.join(parts.toDF("category", "month", "buyers"),
                         F.col("category_key").eqNullSafe(F.col("category")) & (F.col("last_month") == F.col("month")), "left")
             .select("category_key", "first_month", "last_month", F.count("buyers").over(running).alias("months"),
                     F.hll_union_agg("buyers").over(running).alias("buyers")))
    return found.where("months > 0").select("category_key", "first_month", "last_month",
                                            F.hll_sketch_estimate("buyers").alias("customers_approx"))
