"""Apply the pending product inserts in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import least_per_group
from tillwright.operators.sets import find_new_rows
from tillwright.plans.changes import pending
from tillwright.schema import INSERT, MASTER_STATEMENTS, PRODUCT
from tillwright.sources.store import Store
from tillwright.workspace import materialize


def insert_products(store: Store, statements: DataFrame) -> Store:
    """Insert valid new products, keeping the earliest insert per product code. Other statements stay pending."""
    product_inserts = statements.filter(
        (F.col("tabla") == PRODUCT.name) & pending.is_operation(INSERT)
    )
    unprocessed = pending.validate_statements(
        PRODUCT,
        pending.get_unprocessed_statements(store, MASTER_STATEMENTS, product_inserts),
    )
    validated = materialize(pending.reject_fk_violations(unprocessed, PRODUCT, store))

    valid = validated.filter(F.isnull("reason")).select("seq", *PRODUCT.columns)
    accepted = materialize(
        find_new_rows(
            store[PRODUCT.name], least_per_group(valid, ["codigo"], ["seq"]), ["codigo"]
        )
    )
    duplicates = find_new_rows(accepted, valid.select("seq"), ["seq"]).withColumn(
        "reason", F.lit(pending.DUPLICATE_KEY)
    )
    ledger_entries = pending.build_ledger_entries(
        MASTER_STATEMENTS, validated, accepted.select("seq"), duplicates
    )
    return store.commit(append={PRODUCT.name: accepted, **ledger_entries})
