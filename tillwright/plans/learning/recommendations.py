"""Recommend products that a customer is likely to buy next.

This is a mixture model: a category is drawn from the customer's purchase distribution, smoothed towards the
global one, and a product is then drawn by its popularity in that category. The ranking within a category is
therefore the same for all customers, and the best candidates are among the top products overall or in categories
the customer has bought from. Scoring only those gives the exact top N without a customer-product cross join.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import in_period
from tillwright.operators.ranking import top_per_group
from tillwright.operators.skew import lookup_join
from tillwright.operators.timeline import Timeline
from tillwright.plans.reports.loyalty import get_distinct_purchases
from tillwright.schema import WALK_IN_CUSTOMER, Tables
from tillwright.workspace import materialize

# Weight of the global popularity prior, equivalent to this many of the customer's own purchases.
POPULARITY_WEIGHT = 6.0

_ALL_PRODUCTS_GROUP = "all"
# Joining customers to pages of ranked products instead of individual ranks shuffles far fewer rows.
_PAGE_SIZE = 32


def recommend_products(tables: Tables, until: datetime, size: int = 10) -> DataFrame:
    """Return the top ``size`` unpurchased products per identified customer, based on sales before ``until``."""
    sales = tables["venta"].filter(
        in_period("fecha", None, until) & (F.col("cliente_fk") != WALK_IN_CUSTOMER)
    )
    products = tables["producto"].selectExpr("codigo AS producto_fk", "categoria")
    matched_purchases = lookup_join(
        get_distinct_purchases(sales), products, "producto_fk", keys_like=sales
    )
    purchases = materialize(
        lookup_join(
            matched_purchases, tables["cliente"].select("documento"), "documento"
        )
    )
    rankings = materialize(_rank_products_by_group(purchases))

    # Purchased products may occupy a group's top ranks, so extend the cutoff by the customer's purchase count.
    group_counts = (
        purchases.withColumn("shelf", _product_groups())
        .groupBy("documento", "shelf")
        .agg(F.count("*").alias("own"))
    )
    pages = group_counts.withColumn(
        "page", F.expr(f"explode(sequence(0, (own + {size - 1}) DIV {_PAGE_SIZE}))")
    )
    top_ranked = lookup_join(pages, rankings, ["shelf", "page"]).filter(
        F.col("rank") < F.col("own") + size
    )
    affinity_score = F.when(
        F.col("shelf") != _ALL_PRODUCTS_GROUP, F.col("own") * F.col("share")
    ).otherwise(0.0)
    popularity_score = POPULARITY_WEIGHT * F.col("buyers") / max(purchases.count(), 1)
    candidates = top_ranked.select(
        "documento",
        "producto_fk",
        (affinity_score + popularity_score).alias("score"),
        F.lit(False).alias("owned"),
    )
    unpurchased = (
        candidates.union(
            purchases.selectExpr("documento", "producto_fk", "NULL", "true")
        )
        .groupBy("documento", F.col("producto_fk").alias("codigo"))
        .agg(F.max("score").alias("score"), F.bool_or("owned").alias("owned"))
        .filter(~F.col("owned"))
    )
    recommendations = top_per_group(
        unpurchased, ["documento"], [F.desc("score"), "codigo"], size
    )
    return recommendations.select("documento", "position", "codigo", "score")


def _product_groups() -> Column:
    """Explode each product into the all-products group and, if it has a category, that category's group."""
    return F.explode(
        F.array_compact(
            F.array(
                F.lit(_ALL_PRODUCTS_GROUP),
                F.concat(F.lit("category "), F.col("categoria")),
            )
        )
    )


def _rank_products_by_group(purchases: DataFrame) -> DataFrame:
    """Return each group's products with their ``buyers``, ``share`` of the group total and zero-based ``rank``."""
    popularity = materialize(
        purchases.groupBy("producto_fk", "categoria").agg(F.count("*").alias("buyers"))
    )
    with_groups = popularity.withColumns(
        {"shelf": _product_groups(), "descending": -F.col("buyers")}
    )
    ranked = (
        Timeline.of(with_groups, ["shelf"], ["descending", "producto_fk"])
        .look_back(total={"rank": F.lit(1)})
        .rows
    )
    group_totals = with_groups.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    return lookup_join(ranked, group_totals, "shelf", keys_like=with_groups).selectExpr(
        "shelf",
        "rank",
        f"rank DIV {_PAGE_SIZE} AS page",
        "producto_fk",
        "buyers",
        "buyers / shelf_buyers AS share",
    )
