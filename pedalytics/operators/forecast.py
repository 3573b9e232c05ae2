"""Monthly revenue forecast from the monthly trend.

The model is a linear trend over a month index times a month-of-year seasonal
factor, fitted by alternating two steps: a least-squares trend over revenue
divided by the current seasonal factors, then new factors as the mean ratio of
actual to trend revenue per calendar month, scaled to average 1. Fitting the
trend on deseasonalised revenue keeps the seasonal swing out of the slope; a
few rounds reach the fixed point.

The fact table is read once: the monthly series (one row per month, whatever
the size of the fact table) is stored in the shared checkpoint folder, and
every round is a Spark aggregate over that small table whose twelve factors are
stored in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalytics.operators.trends import monthly_revenue_exact
from pedalytics.sources.tables import SalesModel
from pedalytics.sources.workspace import shared_dir

SEASON_ROUNDS = 5


def _trend_fit(series: DataFrame, season: DataFrame | None) -> Column:
    """Scalar struct (slope, intercept) of the least-squares line over revenue / season."""
    adj = series if season is None else series.join(F.broadcast(season), "month", "left")
    factor = F.lit(1.0) if season is None else F.coalesce(F.col("season"), F.lit(1.0))
    y = F.col("y") / factor
    fit = adj.agg(F.struct(F.coalesce(F.regr_slope(y, "t"), F.lit(0.0)).alias("slope"),
                           F.coalesce(F.regr_intercept(y, "t"), F.avg(y)).alias("intercept"))
                  .alias("fit"))
    return fit.scalar()


def _seasons(series: DataFrame, fit: Column) -> DataFrame:
    """Month-of-year factors: mean of actual / trend per month, scaled to average 1.

    At most twelve rows, so the scaling window and later broadcasts are bounded.
    """
    trend = F.col("_fit.intercept") + F.col("_fit.slope") * F.col("t")
    raw = (series.withColumn("_fit", fit).withColumn("_trend", trend)
           .withColumn("ratio", F.when(F.col("_trend") > 0, F.col("y") / F.col("_trend")))
           .groupBy("month").agg(F.avg("ratio").alias("raw")))
    scale = F.avg("raw").over(Window.partitionBy())
    return raw.select("month", F.when(scale > 0, F.col("raw") / scale).alias("season"))


def monthly_revenue_forecast(m: SalesModel, horizon: int = 6, rounds: int = SEASON_ROUNDS
                             ) -> DataFrame:
    """History and ``horizon`` future months: actual revenue, fitted trend x season, forecast.

    Columns: year, month, revenue (NULL for future months), forecast, is_forecast.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    shared_dir(m.spark)
    series = (monthly_revenue_exact(m).where(F.col("revenue").isNotNull())
              .withColumn("t", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
              .withColumn("y", F.col("revenue").cast("double"))
              .checkpoint(eager=True))
    season = None
    for _ in range(rounds):
        # Each round's factors are stored, so the next round's plan stays flat.
        season = _seasons(series, _trend_fit(series, season)).checkpoint(eager=True)
    fit = _trend_fit(series, season)
    trend = F.col("_fit.intercept") + F.col("_fit.slope") * F.col("t")
    history = series.select("year", "month", "t", "revenue", F.lit(False).alias("is_forecast"))
    future = (series.agg(F.max("t").alias("last_t"))
              .select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_t")
              .select((F.col("last_t") + F.col("h")).alias("t"))
              .select(F.floor(F.col("t") / 12).cast("int").alias("year"),
                      (F.pmod(F.col("t").cast("bigint"), F.lit(12)) + 1).cast("int").alias("month"),
                      "t", F.lit(None).cast("decimal(38,4)").alias("revenue"),
                      F.lit(True).alias("is_forecast")))
    out = (history.unionByName(future).join(F.broadcast(season), "month", "left")
           .withColumn("_fit", fit))
    forecast = trend * F.coalesce(F.col("season"), F.lit(1.0))
    return (out.select("year", "month", "revenue", forecast.alias("forecast"), "is_forecast")
            .orderBy("year", "month"))
