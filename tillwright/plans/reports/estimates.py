"""Approximate reports, computed in a single pass with fixed-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.money import amount
from tillwright.functions.sketches import distinct_count, distinct_sketch, merge_bucket
from tillwright.functions.times import truncate_to_month
from tillwright.operators.skew import lookup_join
from tillwright.plans.reports.attribution import get_seller_branches
from tillwright.schema import Tables

# Items per KLL sketch level. This size keeps the rank error below 0.1% of the row count.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Band width in cents. Sketches store 64-bit integers but amounts can need 66 bits, so each band has its own sketch.
_BAND_WIDTH = 10**18
# Sketch queries accept only constant ranks, so query an evenly spaced grid of this many steps and pick the nearest.
_RANK_STEPS = 4000


def estimate_city_customers(tables: Tables) -> DataFrame:
    """Return exact sale counts and approximate distinct customers per branch city, by month, year and all time.

    Only the monthly sketches are built from sales; they are merged for the yearly and all-time estimates.
    """
    sales = (
        tables["venta"]
        .select("id_venta", "vendedor_fk", "fecha", "cliente_fk")
        .dropna()
    )
    cities = get_seller_branches(tables).select("vendedor_fk", "ciudad").dropna()
    monthly_sketches = (
        lookup_join(sales, cities, "vendedor_fk")
        .groupBy("ciudad", truncate_to_month("fecha").alias("month"))
        .agg(
            F.count("*").alias("n_ventas"),
            distinct_sketch("cliente_fk").alias("sketch"),
        )
    )
    month = F.col("month").cast("string")
    return (
        monthly_sketches.withColumn(
            "period",
            F.explode(F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))),
        )
        .groupBy("ciudad", "period")
        .agg(
            F.sum("n_ventas").alias("n_ventas"),
            distinct_count("sketch").alias("n_clientes"),
        )
    )


def estimate_amount_quantiles(tables: Tables) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 of sale amounts per category.

    The sketch stores integer cents, so every estimate is the exact amount of an actual sale.
    """
    sales = (
        tables["venta"]
        .select("id_venta", "producto_fk", amount().alias("amount"))
        .dropna()
    )
    categories = tables["producto"].selectExpr("codigo AS producto_fk", "categoria")
    cents = F.expr("CAST(amount * 100 AS decimal(21,0))")
    bands = (
        lookup_join(sales, categories, "producto_fk")
        .withColumns(
            {
                "band": F.call_function("div", cents, F.lit(_BAND_WIDTH)),
                "rest": (cents % _BAND_WIDTH).cast("bigint"),
            }
        )
        .groupBy("categoria", "band", merge_bucket())
        .agg(
            F.count("*").alias("n"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            F.kll_sketch_agg_bigint("rest", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("categoria", "band")
        .agg(
            F.sum("n").alias("n"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    window = Window.partitionBy("categoria")
    bands_with_offsets = bands.withColumns(
        {
            "n_all": F.sum("n").over(window),
            "n_below": F.sum("n").over(window.orderBy("band")) - F.col("n"),
        }
    )
    return bands_with_offsets.groupBy("categoria").agg(
        F.sum("n").alias("n_ventas"),
        F.min("lowest").alias("min_amount"),
        *(
            F.max(_get_band_quantile(rank)).alias(name)
            for name, rank in QUANTILES.items()
        ),
        F.max("highest").alias("max_amount"),
    )


def _get_band_quantile(rank: float) -> Column:
    """Return the category's quantile for the band that contains it, and null for all other bands."""
    position_in_band = F.ceil(rank * F.col("n_all")) - F.col("n_below")
    rank_grid = F.split(
        F.lit(",".join(str(step / _RANK_STEPS) for step in range(_RANK_STEPS + 1))), ","
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", rank_grid.cast("array<double>")
    )
    remainder = F.get(
        quantiles,
        F.round((position_in_band - 0.5) / F.col("n") * _RANK_STEPS).cast("int"),
    )
    cents = F.col("band").cast("decimal(3,0)") * _BAND_WIDTH + remainder
    return F.when(
        position_in_band.between(1, F.col("n")), (cents / 100).cast("decimal(21,2)")
    )
