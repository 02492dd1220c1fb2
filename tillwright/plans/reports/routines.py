"""Reports exposed as SQL functions::

    SELECT nombre, city_revenue(nombre) FROM ciudad
    SELECT * FROM top_product()
    SELECT c.nombre, best.* FROM ciudad c, LATERAL top_product(c.nombre) best

Each function reads a view with one row per city, so calling it on a column of cities runs a single join
instead of scanning the sales once per city.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import MONEY_TYPE
from tillwright.plans.reports.rankings import (
    compute_city_product_totals,
    top_product,
    top_product_per_branch_city,
)
from tillwright.plans.reports.revenue import revenue_by_city
from tillwright.schema import NORMALISED_TABLES, Tables


def register_all(spark: SparkSession, tables: Tables) -> None:
    """Register each table as a temporary view, plus both SQL functions if all normalised tables are present."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if all(table.name in tables for table in NORMALISED_TABLES):
        register_city_revenue(spark, tables)
        register_top_product(spark, tables)


def register_city_revenue(spark: SparkSession, tables: Tables) -> None:
    """Register the scalar function ``city_revenue(city)``, which returns a city's revenue, or 0 if it has no sales."""
    revenue_by_city(tables).createOrReplaceTempView("city_revenue_totals")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION city_revenue(city STRING) RETURNS {MONEY_TYPE}
        RETURN coalesce((SELECT sum(monto_total) FROM city_revenue_totals WHERE ciudad = city), 0)
        """)


def register_top_product(spark: SparkSession, tables: Tables) -> None:
    """Register the table-valued function ``top_product(city)``.

    It returns the city's best-selling product, or the overall best-selling product if no city is given.
    """
    totals = compute_city_product_totals(tables)
    per_city = top_product_per_branch_city(totals).filter(F.isnotnull("ciudad"))
    top_products = per_city.unionByName(
        top_product(tables, totals=totals), allowMissingColumns=True
    )
    top_products.createOrReplaceTempView("top_product_winners")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION top_product(city STRING DEFAULT NULL)
        RETURNS TABLE (codigo STRING, nombre STRING, total_unidades BIGINT)
        RETURN SELECT codigo, nombre, total_unidades FROM top_product_winners WHERE ciudad <=> city
        """)
