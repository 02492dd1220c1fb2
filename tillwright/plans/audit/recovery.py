"""Recover previous versions of sales from the audit log's before images."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.images import from_row_image
from tillwright.operators.ranking import greatest_per_group, least_per_group
from tillwright.operators.sets import find_new_rows
from tillwright.schema import AUDIT, DELETE, SALE
from tillwright.sources.store import Store


def get_sales_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return the sales table at ``as_of``, restoring changed sales from their first before image since then."""
    changes_df = store.period(AUDIT.name, as_of, None).filter(F.isnotnull("id_venta"))
    first_changes_df = least_per_group(
        changes_df.select("id_venta", "id", "datos_anteriores"), ["id_venta"], ["id"]
    )
    restored_df = (
        first_changes_df.filter(F.isnotnull("datos_anteriores"))
        .withColumn("sale", from_row_image("datos_anteriores"))
        .select("id_venta", "sale.*")
    )
    unchanged_df = store[SALE.name].join(
        changes_df.select("id_venta").distinct(), "id_venta", "left_anti"
    )
    return unchanged_df.unionByName(restored_df)


def find_deleted_sales(audit_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Return the last version of each sale that was deleted and not reinserted, with who deleted it and when."""
    deletes_df = audit_df.filter(
        (F.col("operacion") == DELETE) & F.isnotnull("id_venta")
    ).drop("datos_nuevos")
    return (
        find_new_rows(
            sales_df, greatest_per_group(deletes_df, ["id_venta"], ["id"]), ["id_venta"]
        )
        .withColumn("sale", from_row_image("datos_anteriores"))
        .selectExpr(
            "id_venta", "sale.*", "id AS audit_id", "usuario_bd", "fecha_operacion"
        )
    )
