"""Build audit rows from sale change records.

A change record has ``operacion``, ``id_venta``, ``before`` and ``after`` structs of the eight sale
columns (null when the sale does not exist), ``usuario_bd`` and ``fecha_operacion``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.images import sale_values_struct, to_row_image
from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators.numbering import highest_id, add_row_numbers
from tillwright.operators.ranking import Order
from tillwright.schema import AUDIT, DELETE, INSERT, UPDATE
from tillwright.sources.store import Store

AUDIT_ID_WATERMARK = "audit id reached"


@dataclass(frozen=True)
class AuditStamp:
    """The user and timestamp of a change, captured once so they are consistent across rows and task retries."""

    user: str
    time: datetime

    @classmethod
    def now(cls, spark: SparkSession) -> AuditStamp:
        return cls(spark.sparkContext.sparkUser(), datetime.now())


def build_insert_changes(sales_df: DataFrame, stamp: AuditStamp) -> DataFrame:
    """Build INSERT change records for the given sales."""
    return _build_changes(
        sales_df, INSERT, _null_sale_struct(), sale_values_struct(), stamp
    )


def build_delete_changes(sales_df: DataFrame, stamp: AuditStamp) -> DataFrame:
    """Build DELETE change records for the given sales."""
    return _build_changes(
        sales_df, DELETE, sale_values_struct(), _null_sale_struct(), stamp
    )


def build_update_changes(sales_df: DataFrame, stamp: AuditStamp) -> DataFrame:
    """Build UPDATE change records. ``sales_df`` holds the new values, with the old values in a ``before`` struct."""
    return _build_changes(
        sales_df, UPDATE, F.col("before"), sale_values_struct(), stamp
    )


def get_max_audit_id(store: Store) -> int:
    """Return the highest audit id. The log is append-only, so files written before the watermark can be skipped."""
    return highest_id(
        store[AUDIT.name].select("id"), at_least=store.marks.get(AUDIT_ID_WATERMARK)
    )


def build_audit_rows(
    store: Store, changes_df: DataFrame, order: Order, after: int | None = None
) -> DataFrame:
    """Add the audit table columns to change records: JSON row images, and ids that continue the log's sequence."""
    numbered_df = add_row_numbers(
        changes_df,
        order,
        "id",
        after=get_max_audit_id(store) if after is None else after,
    )
    return numbered_df.withColumns(
        {
            "datos_anteriores": to_row_image(F.col("id_venta"), F.col("before")),
            "datos_nuevos": to_row_image(F.col("id_venta"), F.col("after")),
        }
    )


def _null_sale_struct() -> Column:
    return F.when(F.lit(False), sale_values_struct())


def _build_changes(
    sales_df: DataFrame,
    operation: str,
    before: Column,
    after: Column,
    stamp: AuditStamp,
) -> DataFrame:
    return sales_df.select(
        F.lit(operation).alias("operacion"),
        "id_venta",
        before.alias("before"),
        after.alias("after"),
        F.lit(stamp.user).alias("usuario_bd"),
        timestamp_ntz_literal(stamp.time).alias("fecha_operacion"),
    )
