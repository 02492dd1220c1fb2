"""Reconciliation of the wide log against the sale table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.images import sale_values_struct
from tillwright.plans.migration import dimensions
from tillwright.schema import SALE


def reconcile_counts(log: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row with both row counts, whether they match, and the number of ids exclusive to each table."""
    logged = log.selectExpr("id_venta", "true AS logged")
    stored = sales.selectExpr("id_venta", "true AS stored")
    return logged.join(stored, "id_venta", "full").selectExpr(
        "count(logged) AS n_pos",
        "count(stored) AS n_venta",
        "count(logged) = count(stored) AS ok",
        "count_if(stored IS NULL) AS n_only_pos",
        "count_if(logged IS NULL) AS n_only_venta",
    )


def reconcile_sales(log: DataFrame, sales: DataFrame, audit: DataFrame) -> DataFrame:
    """Return each sale that differs between the log and the store, with its latest audited operation."""
    logged = dimensions.sales(log).select(
        "id_venta", sale_values_struct().alias("logged")
    )
    stored = sales.select("id_venta", sale_values_struct().alias("stored"))
    last_operations = audit.groupBy("id_venta").agg(
        F.max_by("operacion", "id").alias("last_operation")
    )
    status = (
        F.when(F.isnull("stored"), "only_log")
        .when(F.isnull("logged"), "only_store")
        .otherwise("different")
    )
    diff_count = F.expr(
        " + ".join(
            f"IF(logged.{name} <=> stored.{name}, 0, 1)" for name in SALE.columns[1:]
        )
    )
    return (
        logged.join(stored, "id_venta", "full")
        .filter(~F.col("logged").eqNullSafe(F.col("stored")))
        .select(
            "id_venta",
            status.alias("status"),
            F.when(status == "different", diff_count).alias("n_different"),
        )
        .join(last_operations, "id_venta", "left")
    )
