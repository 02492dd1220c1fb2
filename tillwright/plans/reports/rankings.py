"""Top product, city and seller rankings.

A total with no non-null inputs is null and ranks first, matching the legacy database that these reports replace.
Ties are broken by the lowest code or name. Both rules follow from taking the minimum ``(-total, name)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import amount, total
from tillwright.operators.ranking import least_per_group
from tillwright.operators.skew import HotKeys, lookup_join
from tillwright.plans.reports.attribution import get_seller_branches
from tillwright.plans.reports.revenue import compute_seller_totals
from tillwright.schema import Tables


def compute_city_product_totals(
    tables: Tables, hot_sellers: HotKeys | None = None
) -> DataFrame:
    """Compute units and revenue per branch city and product, for sales with a matching product and branch.

    Three rankings use this result. To avoid recomputing it, materialize it and pass it as their ``totals``.
    """
    sales = tables["venta"].select(
        "id_venta", "vendedor_fk", "producto_fk", "cantidad", "precio_unitario"
    )
    return (
        lookup_join(
            sales,
            get_seller_branches(tables).select("vendedor_fk", "ciudad"),
            "vendedor_fk",
            keys_like=hot_sellers,
        )
        .groupBy("ciudad", F.col("producto_fk").alias("codigo"))
        .agg(F.sum("cantidad").alias("total_unidades"), total(amount()).alias("monto"))
        .join(tables["producto"].select("codigo", "nombre", "proveedor_fk"), "codigo")
    )


def top_product(
    tables: Tables, city: str | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Return the top product by units sold, overall or in ``city``. The result is empty if no sales match."""
    totals = compute_city_product_totals(tables) if totals is None else totals
    return (
        (totals if city is None else totals.filter(F.col("ciudad") == city))
        .groupBy("codigo", "nombre")
        .agg(F.sum("total_unidades").alias("total_unidades"))
        .orderBy(F.desc_nulls_first("total_unidades"), "codigo")
        .limit(1)
    )


def top_product_per_branch_city(totals: DataFrame) -> DataFrame:
    """Return the top product by units sold for each city in ``totals``, including unregistered cities."""
    candidates = totals.select("ciudad", "codigo", "nombre", "total_unidades")
    return least_per_group(candidates, ["ciudad"], [-F.col("total_unidades"), "codigo"])


def top_product_by_city(tables: Tables, totals: DataFrame | None = None) -> DataFrame:
    """Return the top product by units sold for each registered city that has sales."""
    top_products = top_product_per_branch_city(
        compute_city_product_totals(tables) if totals is None else totals
    )
    return top_products.join(tables["ciudad"].selectExpr("nombre AS ciudad"), "ciudad")


def top_city_by_supplier(tables: Tables, totals: DataFrame | None = None) -> DataFrame:
    """Return each supplier's top branch city by revenue. Branches without a city are ranked as one null city."""
    totals = compute_city_product_totals(tables) if totals is None else totals
    city_totals = totals.groupBy("proveedor_fk", "ciudad").agg(
        total("monto").alias("monto")
    )
    top_cities = least_per_group(
        city_totals, ["proveedor_fk"], [-F.col("monto"), F.isnull("ciudad"), "ciudad"]
    )
    suppliers = tables["proveedor"].selectExpr(
        "id AS proveedor_fk", "nombre AS proveedor"
    )
    return top_cities.join(suppliers, "proveedor_fk").select(
        "proveedor", "ciudad", "monto"
    )


def top_seller_by_branch(
    tables: Tables, seller_totals: DataFrame | None = None
) -> DataFrame:
    """Return each branch's top seller by revenue. Sellers with the same name in a branch are aggregated together."""
    sellers = compute_seller_totals(tables, seller_totals)
    totals_by_name = sellers.groupBy("sucursal_id", "sucursal", "vendedor").agg(
        total("monto").alias("monto")
    )
    return least_per_group(
        totals_by_name, ["sucursal_id"], [-F.col("monto"), "vendedor"]
    )
