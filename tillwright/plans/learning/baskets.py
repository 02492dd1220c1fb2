"""Frequent itemset mining for products that are bought together.

A basket (``visit``) is the set of sales with the same customer, seller and timestamp. Itemsets grow one product at a
time, as in Eclat: a basket that contains two frequent itemsets differing only in their last product also contains
their union. Each level counts the support of those candidates and prunes the infrequent ones.

The products that can extend a prefix within a basket are split into tiles, and a task generates pairs from one or
two tiles at a time. This distributes skewed baskets, such as those caused by a stuck point-of-sale clock, across the
cluster, and avoids collecting a whole basket into one row.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join, get_shuffle_partitions
from tillwright.workspace import materialize

TILE_SIZE = 64

_GROUP_COLUMNS = ["visit", "prefix"]
_ITEMSET_COLUMNS = ["prefix", "item"]


def find_frequent_itemsets(
    sales: DataFrame, min_visits: int = 5, support_denominator: int = 10_000
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must appear in at least ``min_visits`` baskets and at least ``1 / support_denominator`` of all baskets.
    """
    distinct_sales = (
        sales.select("cliente_fk", "vendedor_fk", "fecha", "producto_fk")
        .dropna()
        .distinct()
    )
    basket_items = materialize(
        distinct_sales.selectExpr(
            "struct(cliente_fk, vendedor_fk, fecha) AS visit", "producto_fk AS item"
        )
    )
    basket_sizes = materialize(basket_items.groupBy("visit").count())
    min_support = max(min_visits, math.ceil(basket_sizes.count() / support_denominator))

    multi_item_baskets = materialize(
        lookup_join(
            basket_items, basket_sizes.filter(F.col("count") > 1), "visit", "left_semi"
        )
    )
    occurrences = multi_item_baskets.withColumn(
        "prefix", F.array().cast("array<string>")
    )
    levels = []
    while True:
        support_counts = occurrences.groupBy(*_ITEMSET_COLUMNS).agg(
            F.count("*").alias("n_visitas")
        )
        levels.append(
            materialize(support_counts.filter(F.col("n_visitas") >= min_support))
        )
        if levels[-1].isEmpty():
            break
        occurrences = generate_candidate_itemsets(
            lookup_join(occurrences, levels[-1], _ITEMSET_COLUMNS, "left_semi")
        )
    itemsets = union_all(levels).filter(F.size("prefix") > 0)
    return itemsets.selectExpr(
        "array_append(prefix, item) AS productos",
        "size(prefix) + 1 AS n_productos",
        "n_visitas",
    )


def generate_candidate_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate the next level's candidates per ``visit``, each a sorted ``prefix`` and an ``item`` that sorts after it.

    Window partitions contain only frequent products, whose number does not grow with sales volume.
    """
    item_index = (
        F.row_number().over(Window.partitionBy(*_GROUP_COLUMNS).orderBy("item")) - 1
    )
    tiled_items = occurrences.withColumn("tile", F.floor(item_index / TILE_SIZE))
    items_by_tile = tiled_items.groupBy(*_GROUP_COLUMNS, "tile").agg(
        F.collect_list("item").alias("items")
    )
    tiles = materialize(items_by_tile.filter("tile > 0 OR size(items) > 1"))

    later_tiles = tiles.filter("tile > 0").selectExpr(
        *_GROUP_COLUMNS, "explode(sequence(0, tile - 1)) AS tile", "items AS later"
    )
    cross_tile_pairs = later_tiles.join(
        tiles.filter(F.size("items") == TILE_SIZE), [*_GROUP_COLUMNS, "tile"]
    )
    repartitioned = cross_tile_pairs.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_GROUP_COLUMNS, "tile", "later"
    )
    tile_pairs = tiles.withColumn("later", F.col("items")).unionByName(repartitioned)
    item_pairs = tile_pairs.withColumn("first", F.explode("items")).withColumn(
        "item", F.explode("later")
    )
    return item_pairs.filter("first < item").selectExpr(
        "visit", "array_append(prefix, first) AS prefix", "item"
    )
