"""Demonstrate a store's integrity rules and auditing with three sample statements. Run them on a copy."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.errors import ConstraintViolation
from tillwright.functions.images import from_row_image
from tillwright.plans.changes.bulk import delete_rows, insert_rows, update_rows
from tillwright.schema import AUDIT, CITY, CUSTOMER, SALE
from tillwright.sources.store import Store

# Values written by the sample statements.
SAMPLE_CUSTOMER = {
    "documento": "999999999",
    "nombre": "Cliente Demo",
    "telefono": "3000000000",
    "ciudad_fk": "Popayán",
}
SAMPLE_BANK = "Banco Demo Actualizado"


def run_sample_statements(store: Store) -> Store:
    """Insert a customer in a new city if absent, update the lowest-id sale and delete the highest-id sale."""
    customer = store.spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(column) for column, value in SAMPLE_CUSTOMER.items())
    )
    with suppress(ConstraintViolation):
        store = insert_rows(store, CUSTOMER, customer)
    sale_id = F.col("id_venta")
    min_id, max_id = store[SALE.name].agg(F.min(sale_id), F.max(sale_id)).first()
    store = update_rows(
        store, SALE, sale_id == F.lit(min_id), {"banco": F.lit(SAMPLE_BANK)}
    )
    return delete_rows(store, SALE, sale_id == F.lit(max_id))


def summarise_sample_changes(before: Store, after: Store) -> DataFrame:
    """Return the old and new values of the inserted customer's province and of each audited sale's bank."""
    old_cities = before[CITY.name].selectExpr(
        "nombre AS row_key", "departamento AS old_value"
    )
    new_cities = after[CITY.name].selectExpr(
        "nombre AS row_key", "departamento AS new_value"
    )
    inserted = after.appended_since(before, CUSTOMER.name).selectExpr(
        "'INSERT' AS operacion", "ciudad_fk AS row_key"
    )
    audit_rows = after.appended_since(before, AUDIT.name).select(
        "operacion",
        F.col("id_venta").cast("string").alias("row_key"),
        from_row_image("datos_anteriores")["banco"].alias("old_value"),
        from_row_image("datos_nuevos")["banco"].alias("new_value"),
    )
    return audit_rows.unionByName(
        inserted.join(old_cities, "row_key", "left").join(new_cities, "row_key")
    )
