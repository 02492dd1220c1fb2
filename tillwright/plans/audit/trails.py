"""Query the change history in the audit log. Audit ids define the order; timestamps may be out of order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.images import from_row_image, sale_values_struct
from tillwright.functions.times import format_timestamp
from tillwright.operators.ranking import greatest_per_group
from tillwright.operators.skew import lookup_join, ensure_min_parallelism
from tillwright.operators.timeline import Timeline
from tillwright.schema import AUDIT, DELETE, SALE, TIME, UPDATE, Field
from tillwright.sources.store import Store
from tillwright.workspace import materialize


def get_latest_audit_rows(
    audit_df: DataFrame, operation: str | None = None
) -> DataFrame:
    """Return the latest row per operation, or for one operation. Null timestamps rank latest; highest id wins ties."""
    filtered_df = (
        audit_df
        if operation is None
        else audit_df.filter(F.col("operacion") == operation)
    )
    # Find the latest rows using three narrow columns, then fetch the images for only those rows.
    order = [F.isnull("fecha_operacion"), "fecha_operacion", "id"]
    latest_df = greatest_per_group(
        filtered_df.select("operacion", "fecha_operacion", "id"), ["operacion"], order
    )
    return audit_df.join(materialize(latest_df.select("id")), "id", "left_semi")


def get_audit_history(
    store: Store,
    sale_id: int | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return audit rows, optionally filtered by sale id, time range, or both."""
    audit_df = (
        store[AUDIT.name]
        if start is None and end is None
        else store.period(AUDIT.name, start, end)
    )
    return (
        audit_df if sale_id is None else audit_df.filter(F.col("id_venta") == sale_id)
    )


def get_edited_sales_audit_trails(
    store: Store, start: datetime, end: datetime
) -> DataFrame:
    """Return all audit rows of the sales updated or deleted in a time range, numbered as ``step`` of ``n_steps``."""
    edits_df = get_audit_history(store, start=start, end=end).filter(
        F.col("operacion").isin(UPDATE, DELETE)
    )
    trails_df = materialize(
        lookup_join(
            store[AUDIT.name],
            edits_df.select("id_venta").distinct(),
            "id_venta",
            "left_semi",
        )
    )
    counts_df = trails_df.groupBy("id_venta").agg(F.count("*").alias("n_steps"))
    steps_df = (
        Timeline.of(trails_df, ["id_venta"], ["id"])
        .look_back(total={"earlier": F.lit(1)})
        .rows
    )
    return lookup_join(steps_df, counts_df, "id_venta", keys_like=trails_df).select(
        *AUDIT.columns, (F.col("earlier") + 1).alias("step"), "n_steps"
    )


def extract_field_changes(audit_df: DataFrame) -> DataFrame:
    """Return one row per field changed by an update, with old and new values as strings. Compares parsed values."""

    def format_value(image_col: str, field: Field) -> Column:
        value = F.col(image_col)[field.name]
        return format_timestamp(value) if field.type == TIME else value.cast("string")

    field_structs = [
        F.struct(
            F.lit(field.name).alias("field"),
            format_value("old", field).alias("old_value"),
            format_value("new", field).alias("new_value"),
        )
        for field in SALE.attributes
    ]
    return (
        ensure_min_parallelism(audit_df.filter(F.col("operacion") == UPDATE))
        .withColumns(
            {
                "old": from_row_image("datos_anteriores"),
                "new": from_row_image("datos_nuevos"),
            }
        )
        .select("id", "id_venta", "usuario_bd", F.inline(F.array(*field_structs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("id", "field", "id_venta", "usuario_bd", "old_value", "new_value")
    )


def find_audit_gaps(audit_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Find audit rows that are adjacent to an unrecorded change.

    ``kind`` is ``chain`` when a row's before image differs from the sale's previous after image, and
    ``final`` when the sale's last after image differs from the sales table.
    """
    trails_df = audit_df.filter(F.isnotnull("id_venta")).select(
        "id", "id_venta", "datos_anteriores", "datos_nuevos"
    )
    steps_df = (
        Timeline.of(trails_df, ["id_venta"], ["id"])
        .look_back(last={"previous": F.struct("datos_nuevos")})
        .rows
    )
    before_image = F.col("datos_anteriores")
    prev_after_image = F.col("previous.datos_nuevos")
    # Identical JSON strings imply identical states, so most rows never need parsing.
    chain_gaps_df = steps_df.filter(
        F.isnotnull("previous") & ~before_image.eqNullSafe(prev_after_image)
    ).filter(~from_row_image(before_image).eqNullSafe(from_row_image(prev_after_image)))
    final_gaps_df = (
        greatest_per_group(trails_df.drop("datos_anteriores"), ["id_venta"], ["id"])
        .join(
            sales_df.select("id_venta", sale_values_struct().alias("stored")),
            "id_venta",
            "left",
        )
        .filter(~from_row_image("datos_nuevos").eqNullSafe(F.col("stored")))
    )
    return chain_gaps_df.selectExpr("id", "'chain' AS kind", "id_venta").union(
        final_gaps_df.selectExpr("id", "'final'", "id_venta")
    )
