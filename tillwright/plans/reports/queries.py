"""Entry points for the reports. Each takes a SparkSession and a store folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.reports import (
    attribution,
    estimates,
    loyalty,
    publish,
    rankings,
    revenue,
    routines,
    warranties,
)
from tillwright.sources.store import Store
from tillwright.workspace import new_work_folder


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the seven standard reports and return a digest of the rows read back from the output."""
    return publish.build_report_digest(
        publish.publish_reports(spark, folder, new_work_folder(spark, "reports"))
    )


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The amount sold in each city where the chain has a branch."""
    return revenue.revenue_by_city(Store.open(spark, folder))


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Call the SQL routine ``city_revenue`` for every registered city and for null."""
    store = Store.open(spark, folder)
    routines.register_city_revenue(spark, store)
    city_names = (
        store["ciudad"].select("nombre").union(spark.sql("SELECT CAST(NULL AS string)"))
    )
    return city_names.selectExpr("nombre AS ciudad", "city_revenue(nombre) AS total")


def revenue_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all suppliers by the revenue of their products."""
    return revenue.revenue_by_supplier(Store.open(spark, folder))


def top_product(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Return the top product by units sold, overall or in one city."""
    return rankings.top_product(Store.open(spark, folder), city)


def top_product_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top product by units sold in each city."""
    return rankings.top_product_by_city(Store.open(spark, folder))


def sql_top_product(spark: SparkSession, folder: str) -> DataFrame:
    """Call the SQL routine ``top_product`` for every registered city."""
    store = Store.open(spark, folder)
    routines.register_top_product(spark, store)
    return spark.sql(
        "SELECT city.nombre AS ciudad, best.* FROM {cities} city, LATERAL top_product(city.nombre) best",
        cities=store["ciudad"],
    )


def loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers who bought every product of a supplier."""
    return loyalty.loyal_customers(Store.open(spark, folder))


def catalogue_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers who bought all but one of a supplier's products."""
    return loyalty.catalogue_gaps(Store.open(spark, folder))


def top_city_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top city by revenue for each supplier."""
    return rankings.top_city_by_supplier(Store.open(spark, folder))


def top_seller_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top seller by revenue in each branch."""
    return rankings.top_seller_by_branch(Store.open(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return sale counts and revenue per branch, with city and province subtotals and a grand total."""
    return revenue.revenue_rollup(Store.open(spark, folder))


def monthly_city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per city."""
    return revenue.monthly_city_revenue(Store.open(spark, folder))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's revenue by payment method."""
    return revenue.payment_mix(Store.open(spark, folder))


def product_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Measure revenue concentration across products (Pareto analysis)."""
    return revenue.product_revenue_share(Store.open(spark, folder))


def province_trade_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by supplier province, branch province and customer province."""
    return revenue.province_trade_flows(Store.open(spark, folder))


def unattributed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Break down revenue by attribution status to reconcile the city and supplier reports with the grand total."""
    return attribution.unattributed_revenue(Store.open(spark, folder))


def revenue_attribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue reattributed to another branch or supplier after the sale."""
    store = Store.open(spark, folder)
    return attribution.revenue_attribution_shift(store["pos_general"], store)


def warranties_in_force(
    spark: SparkSession, folder: str, day: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the sales still under warranty on ``day``."""
    return warranties.warranties_in_force(Store.open(spark, folder), day)


def approx_city_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers per city."""
    return estimates.estimate_city_customers(Store.open(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per category."""
    return estimates.estimate_amount_quantiles(Store.open(spark, folder))
