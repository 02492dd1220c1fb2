"""Detect anomalies that constraints do not catch: duplicate sales and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.images import sale_values_struct
from tillwright.operators.skew import lookup_join
from tillwright.operators.timeline import Timeline
from tillwright.plans.migration import dimensions
from tillwright.workspace import materialize


def duplicate_sales(log: DataFrame) -> DataFrame:
    """Return each dated sale that duplicates a lower-id sale in all eight sale columns, with the original's id.

    A first pass shuffles only a hash per sale to find candidate duplicates, which are then compared in full.
    """
    hashed_sales = (
        dimensions.sales(log)
        .filter(F.isnotnull("fecha"))
        .select(
            "id_venta",
            sale_values_struct().alias("line"),
            F.xxhash64(sale_values_struct()).alias("hash"),
        )
    )
    duplicate_hashes = materialize(
        hashed_sales.groupBy("hash").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = materialize(
        lookup_join(hashed_sales, duplicate_hashes, "hash", "left_semi")
    )
    groups = candidates.groupBy("hash", "line").agg(
        F.min("id_venta").alias("original_id"), F.count("*").alias("n_copies")
    )
    duplicates = lookup_join(candidates, groups, ["hash", "line"]).filter(
        F.col("id_venta") != F.col("original_id")
    )
    return duplicates.select("id_venta", "original_id", "n_copies")


def price_outliers(
    sales: DataFrame, factor: int = 5, min_samples: int = 5
) -> DataFrame:
    """Return sales priced ``factor`` or more times above or below their product's median price for that year.

    Uses the exact lower median of the positive prices, skipping groups with fewer than ``min_samples`` of them.
    """
    group_keys = ["producto_fk", "year"]
    price = F.col("precio_unitario")
    median_price = F.col("usual_price")
    sale_prices = sales.select(
        "id_venta", "producto_fk", F.year("fecha").alias("year"), price
    ).dropna()
    histogram = materialize(
        sale_prices.filter(price > 0)
        .groupBy(*group_keys, price)
        .agg(F.count("*").alias("weight"))
    )
    # Start each group with a null-price row weighted minus half the group size, so the running sum reaches 0 at the median.
    offset_rows = (
        histogram.groupBy(*group_keys)
        .agg(F.sum("weight").alias("size"))
        .filter(F.col("size") >= min_samples)
        .selectExpr(*group_keys, "-((size + 1) DIV 2) AS weight")
    )
    medians = (
        Timeline.of(
            histogram.unionByName(offset_rows, allowMissingColumns=True),
            group_keys,
            ["precio_unitario"],
        )
        .look_back(total={"balance": F.col("weight")})
        .rows.filter("balance < 0 AND balance + weight >= 0")
        .select(*group_keys, price.alias("usual_price"))
    )
    outliers = lookup_join(sale_prices, medians, group_keys).filter(
        (price >= median_price * factor) | (price * factor <= median_price)
    )
    return outliers.select("id_venta", "producto_fk", price, median_price)
