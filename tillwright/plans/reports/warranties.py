"""Sales that are still under warranty."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.times import truncate_to_day, in_period
from tillwright.operators.skew import lookup_join
from tillwright.schema import Tables

# Longer warranties are treated as data entry errors.
MAX_WARRANTY_MONTHS = 1200


def warranties_in_force(tables: Tables, as_of_date: date) -> DataFrame:
    """Return sales made on or before ``as_of_date`` whose warranty expires after it, with the responsible supplier."""
    covered_products = (
        tables["producto"]
        .filter(F.col("garantia_meses").between(1, MAX_WARRANTY_MONTHS))
        .selectExpr("codigo AS producto_fk", "garantia_meses", "proveedor_fk")
    )
    suppliers = tables["proveedor"].selectExpr(
        "id AS proveedor_fk", "nombre AS proveedor"
    )
    sales = (
        tables["venta"]
        .filter(
            in_period(
                "fecha", None, datetime.combine(as_of_date + timedelta(days=1), time())
            )
        )
        .select("id_venta", "fecha", "cliente_fk", "producto_fk", "cantidad")
    )
    expires_on = F.add_months(truncate_to_day("fecha"), "garantia_meses").alias(
        "expires_on"
    )
    return (
        lookup_join(
            sales,
            lookup_join(covered_products, suppliers, "proveedor_fk", "left"),
            "producto_fk",
        )
        .select(
            "id_venta", "cliente_fk", "producto_fk", "cantidad", "proveedor", expires_on
        )
        .filter(F.col("expires_on") > F.lit(as_of_date))
    )
