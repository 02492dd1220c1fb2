"""Compute the standard reports from a single snapshot of the store and publish them together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import MONEY_TYPE
from tillwright.operators.sets import union_all
from tillwright.operators.skew import HotKeys, can_broadcast, find_hot_keys_by_size
from tillwright.plans.reports import loyalty, rankings, revenue
from tillwright.plans.reports.attribution import aggregate_sales
from tillwright.schema import SALE, Tables
from tillwright.sources.outputs import publish
from tillwright.sources.store import Store
from tillwright.workspace import materialize, scratch

# Per report, the SQL expressions for the digest's subject, answer and measure columns.
_DIGEST_COLUMNS = {
    "revenue_by_city": ("ciudad", "NULL", "monto_total"),
    "revenue_by_supplier": ("proveedor", "NULL", "facturacion"),
    "top_product": ("NULL", "codigo", "total_unidades"),
    "top_product_by_city": ("ciudad", "codigo", "total_unidades"),
    "loyal_customers": ("proveedor", "documento", "NULL"),
    "top_city_by_supplier": ("proveedor", "ciudad", "monto"),
    "top_seller_by_branch": ("sucursal_id", "vendedor", "monto"),
}


def publish_reports(
    spark: SparkSession, store_folder: str, output_folder: str
) -> Tables:
    """Write each report as plain Parquet to ``output_folder/<report>``, overwriting any previous output.

    Sales are scanned three times, reading only a few columns each time: for seller and product totals, by city
    and product, and by customer and product. The first scan also detects the hot keys used by the other two.
    """
    tables = Store.open(spark, store_folder)
    with scratch(spark):
        key_stats = _compute_totals_by_keys(
            tables[SALE.name], "vendedor_fk", "producto_fk"
        )
        (seller_totals, hot_sellers), (product_totals, hot_products) = key_stats
        totals = materialize(rankings.compute_city_product_totals(tables, hot_sellers))
        reports = {
            "revenue_by_city": revenue.revenue_by_city(tables, seller_totals),
            "revenue_by_supplier": revenue.revenue_by_supplier(tables, product_totals),
            "top_product": rankings.top_product(tables, totals=totals),
            "top_product_by_city": rankings.top_product_by_city(tables, totals),
            "loyal_customers": loyalty.loyal_customers(tables, hot_products),
            "top_city_by_supplier": rankings.top_city_by_supplier(tables, totals),
            "top_seller_by_branch": rankings.top_seller_by_branch(
                tables, seller_totals
            ),
        }
        return publish(spark, reports, output_folder)


def read_published_reports(spark: SparkSession, output_folder: str) -> Tables:
    """Read the reports that ``publish_reports`` last wrote to ``output_folder``."""
    return {
        report: spark.read.parquet(f"{output_folder}/{report}")
        for report in _DIGEST_COLUMNS
    }


def build_report_digest(reports: Tables) -> DataFrame:
    """Union the published reports into one table of ``report``, ``subject``, ``answer`` and ``measure``."""
    return union_all(
        reports[report].selectExpr(
            f"'{report}' AS report",
            f"CAST({subject} AS string) AS subject",
            f"CAST({answer} AS string) AS answer",
            f"CAST({measure} AS {MONEY_TYPE}) AS measure",
        )
        for report, (subject, answer, measure) in _DIGEST_COLUMNS.items()
    )


def _compute_totals_by_keys(
    sales: DataFrame, *foreign_keys: str
) -> list[tuple[DataFrame, HotKeys]]:
    """Compute the sales totals and hot keys for each foreign key column in a single scan."""
    exploded_sales = sales.select(
        "*", F.posexplode(F.array(*foreign_keys)).alias("link", "key")
    )
    all_totals = materialize(aggregate_sales(exploded_sales, "link", "key"))
    key_stats = []
    for position, fk in enumerate(foreign_keys):
        totals = (
            all_totals.filter(F.col("link") == position)
            .drop("link")
            .withColumnRenamed("key", fk)
        )
        hot_keys = (
            HotKeys([fk], {})
            if can_broadcast(sales)
            else find_hot_keys_by_size(totals, [fk], F.col("n_ventas"))
        )
        key_stats.append((totals, hot_keys))
    return key_stats
