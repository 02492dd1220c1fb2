"""Forecast daily demand per category as a baseline multiplied by weekday and month seasonal factors.

A single category's daily sales are too noisy to estimate seasonality, so the factors are pooled across categories.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_day
from tillwright.operators.skew import lookup_join
from tillwright.schema import Tables
from tillwright.workspace import materialize

# Average over 52 full weeks so the baseline level has no weekday or seasonal bias.
LEVEL_DAYS = 364
# Shrink each seasonal factor towards 1 by adding this many days of average demand.
SHRINKAGE_DAYS = 3

_SEASONALITIES = {"weekday": F.dayofweek, "month": F.month}


def demand_forecast(tables: Tables, first_day: date) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` units per category from ``first_day`` to the end of its month.

    Only sales before ``first_day`` are used for training. Categories with no such sales are excluded.
    """
    last_day = first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
    sales = tables["venta"].select(
        "id_venta", "producto_fk", truncate_to_day("fecha").alias("day"), "cantidad"
    )
    categories = (
        tables["producto"].selectExpr("codigo AS producto_fk", "categoria").dropna()
    )
    daily_sales = materialize(
        lookup_join(
            sales.filter(F.col("day") <= F.lit(last_day)), categories, "producto_fk"
        )
        .groupBy("categoria", "day")
        .agg(F.coalesce(F.sum("cantidad"), F.lit(0)).alias("units"))
    )
    history = daily_sales.withColumn("age", F.datediff(F.lit(first_day), "day")).filter(
        F.col("age") > 0
    )
    max_age_days, total_units = history.agg(F.max("age"), F.sum("units")).first()
    n_days = max_age_days or 1

    recent_units = F.sum(
        F.when(F.col("age") <= LEVEL_DAYS, F.col("units")).otherwise(0)
    )
    forecasts = (
        history.groupBy("categoria")
        .agg((recent_units / min(n_days, LEVEL_DAYS)).alias("forecast"))
        .withColumn("day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    )
    date_spine = daily_sales.sparkSession.range(1, n_days + 1).select(
        F.date_sub(F.lit(first_day), F.col("id").cast("int")).alias("day"),
        F.lit(1).alias("days"),
    )
    calendar = history.unionByName(date_spine, allowMissingColumns=True)
    for name, period_fn in _SEASONALITIES.items():
        factors = _compute_seasonal_factors(
            calendar.withColumn(name, period_fn("day")),
            name,
            (total_units or 0) / n_days,
        )
        with_factors = forecasts.withColumn(name, period_fn("day")).join(
            F.broadcast(factors), name, "left"
        )
        forecasts = with_factors.select(
            "categoria", "day", F.expr("forecast * coalesce(factor, 1) AS forecast")
        )
    return forecasts.join(daily_sales, ["categoria", "day"], "left").selectExpr(
        "categoria",
        "day",
        "coalesce(units, 0) AS actual",
        "greatest(forecast, 0D) AS forecast",
    )


def _compute_seasonal_factors(
    calendar: DataFrame, period_column: str, units_per_day: float
) -> DataFrame:
    """Compute daily demand per weekday or month relative to the overall mean. Returns at most twelve rows."""
    normalised_units = F.try_divide(
        F.coalesce(F.sum("units"), F.lit(0)), F.lit(units_per_day)
    )
    factor = (normalised_units + SHRINKAGE_DAYS) / (F.sum("days") + SHRINKAGE_DAYS)
    return calendar.groupBy(period_column).agg(factor.alias("factor"))
