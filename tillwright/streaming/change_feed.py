"""Consume the audit log as a change data feed. Records may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.images import from_row_image
from tillwright.functions.money import total
from tillwright.functions.times import truncate_to_day
from tillwright.operators.ranking import greatest_per_group
from tillwright.operators.replay import DELETED
from tillwright.schema import DELETE, INSERT, UPDATE
from tillwright.sources.store import Store
from tillwright.streaming.sink import create_upsert_writer

SALE_REPLICA = "sale_replica"
DAILY_USER_CHANGES = "daily_user_changes"


def stream_sale_replica(audit: DataFrame, output: Store) -> DataStreamWriter:
    """Replicate each audited sale to ``sale_replica``, using its audit record with the highest id.

    Deletes stay in the streaming state as tombstones, so an older record arriving late cannot restore a sale.
    """
    after_images = audit.filter(F.isnotnull("id_venta")).select(
        "id_venta", "id", "datos_nuevos"
    )
    latest_df = (
        greatest_per_group(after_images, ["id_venta"], ["id"])
        .withColumn("sale", from_row_image("datos_nuevos"))
        .selectExpr(
            "id_venta", "sale.*", "id AS audit_id", f"sale IS NULL AS {DELETED}"
        )
    )
    return create_upsert_writer(latest_df, output, SALE_REPLICA, ["id_venta"])


def stream_revenue_changes(audit: DataFrame, output: Store) -> DataStreamWriter:
    """Maintain insert, update and delete counts and net revenue change per user and day in ``daily_user_changes``."""

    def get_sale_amount(image_column: str) -> Column:
        return F.coalesce(
            F.col(f"{image_column}.cantidad")
            * F.col(f"{image_column}.precio_unitario"),
            F.lit(0),
        )

    count_columns = {"n_inserts": INSERT, "n_updates": UPDATE, "n_deletes": DELETE}
    totals = (
        audit.withColumns(
            {
                "old": from_row_image("datos_anteriores"),
                "new": from_row_image("datos_nuevos"),
            }
        )
        .groupBy("usuario_bd", truncate_to_day("fecha_operacion").alias("day"))
        .agg(
            *(
                F.count_if(F.col("operacion") == operation).alias(name)
                for name, operation in count_columns.items()
            ),
            total(get_sale_amount("new") - get_sale_amount("old")).alias("net_change"),
        )
    )
    return create_upsert_writer(
        totals, output, DAILY_USER_CHANGES, ["day", "usuario_bd"]
    )
