"""Entry points for the data quality checks. Each takes a SparkSession and a store folder."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.plans.quality import (
    anomalies,
    constraints,
    dependencies,
    identities,
    profile,
    reconcile,
)
from tillwright.plans.quality.findings import write_findings
from tillwright.schema import AUDIT, CUSTOMER, SALE, WIDE_LOG
from tillwright.sources.store import Store


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return column constraint violations in pending changes."""
    return write_findings(
        "column_rules", constraints.check_column_rules(Store.open(spark, folder))
    ).rows


def check_stored_values(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return column constraint violations in stored rows."""
    return write_findings(
        "stored_values", constraints.check_stored_values(Store.open(spark, folder))
    ).rows


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return duplicate keys across stored rows and pending inserts."""
    return write_findings(
        "unique_keys", constraints.check_unique(Store.open(spark, folder))
    ).rows


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return orphaned foreign keys in stored rows."""
    return write_findings(
        "foreign_keys", constraints.check_foreign_keys(Store.open(spark, folder))
    ).rows


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the row counts of the log and the sale table."""
    store = Store.open(spark, folder)
    return reconcile.reconcile_counts(store[WIDE_LOG.name], store[SALE.name])


def reconcile_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales that differ between the log and the store."""
    store = Store.open(spark, folder)
    return reconcile.reconcile_sales(
        store[WIDE_LOG.name], store[SALE.name], store[AUDIT.name]
    )


def fd_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log's violations of the functional dependencies assumed by normalisation."""
    return dependencies.fd_violations(Store.open(spark, folder)[WIDE_LOG.name])


def fd_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the strength of the functional dependency for each ordered pair of log columns."""
    return dependencies.discover_functional_dependencies(
        Store.open(spark, folder)[WIDE_LOG.name]
    )


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate sales in the log."""
    return anomalies.duplicate_sales(Store.open(spark, folder)[WIDE_LOG.name])


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales whose unit price is an outlier for their product."""
    return anomalies.price_outliers(Store.open(spark, folder)[SALE.name])


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records that refer to the same person."""
    return identities.group_duplicate_customers(
        Store.open(spark, folder)[CUSTOMER.name]
    )


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the registered cities that are spelling variants of another city."""
    return identities.city_spellings(Store.open(spark, folder))


def profile_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, maximum string length and approximate distinct count of each log column."""
    return profile.profile_columns(Store.open(spark, folder)[WIDE_LOG.name])


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which customers, sellers, products and suppliers account for at least 1% of logged sales."""
    return profile.estimate_heavy_hitters(Store.open(spark, folder)[WIDE_LOG.name])
