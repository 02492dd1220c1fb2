"""Attribution of sales to branches, cities and suppliers.

A sale is attributed to its seller's current branch and its product's current supplier. Sales with null or
orphaned foreign keys are excluded from reports. The two audits in this module measure both effects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import amount, total, sum_or_zero
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join
from tillwright.schema import Tables


def get_branch_cities(tables: Tables) -> DataFrame:
    """Return each branch's name and city, keyed by ``sucursal_id``."""
    return tables["sucursal"].selectExpr(
        "id AS sucursal_id", "nombre AS sucursal", "ciudad_fk AS ciudad"
    )


def get_seller_branches(tables: Tables, how: str = "inner") -> DataFrame:
    """Return each seller's name and their branch's id, name and city, keyed by ``vendedor_fk``."""
    sellers = tables["vendedor"].selectExpr(
        "documento AS vendedor_fk", "nombre AS vendedor", "sucursal_fk AS sucursal_id"
    )
    return lookup_join(sellers, get_branch_cities(tables), "sucursal_id", how)


def get_product_suppliers(tables: Tables, how: str = "inner") -> DataFrame:
    """Return the id and name of each product's supplier, keyed by ``producto_fk``."""
    products = tables["producto"].selectExpr("codigo AS producto_fk", "proveedor_fk")
    suppliers = tables["proveedor"].selectExpr(
        "id AS proveedor_fk", "nombre AS proveedor"
    )
    return lookup_join(products, suppliers, "proveedor_fk", how)


def aggregate_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_ventas`` and ``monto`` per key. Pre-aggregating sales avoids skew in downstream joins."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("n_ventas"), total(amount()).alias("monto")
    )


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregate expressions that roll up the output of ``aggregate_sales``."""
    return [
        F.coalesce(F.sum("n_ventas"), F.lit(0)).alias("n_ventas"),
        sum_or_zero("monto").alias("monto_total"),
    ]


def unattributed_revenue(tables: Tables) -> DataFrame:
    """Group all sales by the missing reference, if any, that excludes them from the city and supplier reports."""
    sales = tables["venta"]
    sellers = get_seller_branches(tables, "left").select(
        "vendedor_fk",
        F.when(F.isnull("sucursal"), "no_branch")
        .when(F.isnull("ciudad"), "no_city")
        .otherwise("ok")
        .alias("by_city"),
    )
    products = get_product_suppliers(tables, "left").select(
        "producto_fk",
        F.when(F.isnull("proveedor"), "no_supplier")
        .otherwise("ok")
        .alias("by_supplier"),
    )
    sale_amounts = sales.select(
        "id_venta", "vendedor_fk", "producto_fk", amount().alias("monto")
    )
    product_totals = (
        lookup_join(sale_amounts, sellers, "vendedor_fk", "left")
        .groupBy(
            F.coalesce("by_city", F.lit("no_seller")).alias("city_status"),
            "producto_fk",
        )
        .agg(
            F.count("*").alias("n_ventas"),
            F.count("monto").alias("n_priced"),
            total("monto").alias("monto"),
        )
    )
    return (
        product_totals.join(products, "producto_fk", "left")
        .groupBy(
            "city_status",
            F.coalesce("by_supplier", F.lit("no_product")).alias("supplier_status"),
        )
        .agg(
            F.sum("n_ventas").alias("n_ventas"),
            F.sum(F.col("n_ventas") - F.col("n_priced")).alias("n_without_amount"),
            sum_or_zero("monto").alias("monto_total"),
        )
    )


def revenue_attribution_shift(log: DataFrame, tables: Tables) -> DataFrame:
    """Return revenue attributed to a different branch or supplier than the log recorded at the time of sale."""

    def compute_shift(
        dimension: str, join_key: str, recorded_column: str, current_mapping: DataFrame
    ) -> DataFrame:
        return (
            aggregate_sales(log, join_key, F.col(recorded_column).alias("recorded"))
            .join(current_mapping.toDF(join_key, "credited"), join_key)
            .filter(F.col("recorded") != F.col("credited"))
            .groupBy(F.lit(dimension).alias("dimension"), "recorded", "credited")
            .agg(*sales_rollup_aggregates())
        )

    branches = get_seller_branches(tables).select("vendedor_fk", "sucursal")
    suppliers = get_product_suppliers(tables).select("producto_fk", "proveedor")
    return union_all(
        [
            compute_shift(
                "sucursal", "vendedor_documento", "vendedor_sucursal", branches
            ),
            compute_shift(
                "proveedor", "producto_codigo", "proveedor_nombre", suppliers
            ),
        ]
    )
