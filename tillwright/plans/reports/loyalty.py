"""Reports on customers who bought all, or all but one, of a supplier's products.

Uses count-based relational division: a customer has bought the full catalogue when their distinct product count
equals the supplier's. The cost scales with purchases, avoiding a cross join of customers and suppliers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import HotKeys, lookup_join
from tillwright.schema import Tables
from tillwright.workspace import materialize


def build_supplier_catalogues(
    products: DataFrame, suppliers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each product as ``producto_fk``, with its supplier's name, ``n_productos`` and any ``extra_aggs``."""
    stats = products.groupBy("proveedor_fk").agg(
        F.count("*").alias("n_productos"), *extra_aggs
    )
    supplier_lookup = stats.join(
        suppliers.selectExpr("id AS proveedor_fk", "nombre AS proveedor"),
        "proveedor_fk",
    )
    return lookup_join(
        products.withColumnRenamed("codigo", "producto_fk"),
        supplier_lookup,
        "proveedor_fk",
    )


def get_distinct_purchases(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``documento`` and ``producto_fk`` in ``sales``."""
    return (
        sales.selectExpr("cliente_fk AS documento", "producto_fk").dropna().distinct()
    )


def loyal_customers(tables: Tables, hot_products: HotKeys | None = None) -> DataFrame:
    """Return the customers who bought every product of a supplier, ordered by supplier and customer name."""
    sales = tables["venta"]
    catalogue = build_supplier_catalogues(
        tables["producto"].select("codigo", "proveedor_fk"), tables["proveedor"]
    )
    return (
        lookup_join(
            get_distinct_purchases(sales),
            catalogue,
            "producto_fk",
            keys_like=sales if hot_products is None else hot_products,
        )
        .groupBy("documento", "proveedor_fk", "proveedor", "n_productos")
        .count()
        .filter(F.col("count") == F.col("n_productos"))
        .join(
            tables["cliente"].selectExpr("documento", "nombre AS cliente"), "documento"
        )
        .select("documento", "cliente", "proveedor")
        .orderBy("proveedor", "cliente", "documento")
    )


def catalogue_gaps(tables: Tables) -> DataFrame:
    """Return the customers who bought all but one of a supplier's two or more products, with the missing product.

    Each product is assigned a unique tag. XORing the catalogue's tags with the purchased tags yields the tag of
    the missing product, which avoids joining each customer to the full catalogue.
    """
    sales = tables["venta"]
    products = tables["producto"].select("codigo", "proveedor_fk")
    tagged_products = materialize(
        products.withColumn("tag", F.monotonically_increasing_id())
    )
    catalogue = build_supplier_catalogues(
        tagged_products, tables["proveedor"], F.bit_xor("tag").alias("all_tags")
    )
    missing_tags = (
        lookup_join(
            get_distinct_purchases(sales),
            catalogue.filter(F.col("n_productos") >= 2),
            "producto_fk",
            keys_like=sales,
        )
        .groupBy("documento", "proveedor_fk", "proveedor", "n_productos", "all_tags")
        .agg(F.count("*").alias("n_bought"), F.bit_xor("tag").alias("bought_tags"))
        .filter(F.col("n_bought") == F.col("n_productos") - 1)
        .join(tables["cliente"].select("documento"), "documento")
        .selectExpr(
            "documento", "proveedor", "n_productos", "all_tags ^ bought_tags AS tag"
        )
    )
    return lookup_join(
        missing_tags,
        tagged_products.selectExpr("tag", "codigo AS missing_codigo"),
        "tag",
    ).drop("tag")
