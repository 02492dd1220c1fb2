"""Insert-only migration of the sales log into a store's normalised tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.errors import ConstraintViolation, raise_on_violations, verify_equal
from tillwright.operators.numbering import highest_id
from tillwright.operators.sets import (
    find_new_rows_range_partitioned,
    find_new_rows,
    union_all,
)
from tillwright.plans.audit.recording import (
    AuditStamp,
    build_audit_rows,
    build_insert_changes,
)
from tillwright.plans.migration import dimensions
from tillwright.schema import (
    AUDIT,
    BRANCH,
    CITY,
    CUSTOMER,
    PRODUCT,
    SALE,
    SELLER,
    SUPPLIER,
    TABLES,
    Table,
    Tables,
)
from tillwright.sources.store import FileRewrite, Store
from tillwright.workspace import run_in_parallel, materialize

MIGRATION_BLOCKERS = "migration_blockers"

_logger = logging.getLogger(__name__)
# Columns that are required in the store but nullable in the log.
_REQUIRED_COLUMNS = {
    CITY.name: "departamento",
    CUSTOMER.name: "nombre",
    SELLER.name: "nombre",
    PRODUCT.name: "nombre",
}


def migrate(
    log: DataFrame, store: Store, audit_stamp: AuditStamp | None = None
) -> Store:
    """Atomically insert the log's new cities, customers, suppliers, branches, sellers, products and sales.

    Existing rows are never updated, so the migration is idempotent and incremental runs insert only new keys. A
    store's initial migration is not audited; later runs audit each inserted sale with ``audit_stamp``.

    Raises ``ConstraintViolation``, before anything is written, if a city in the log has no province or the
    latest row of a customer, seller or product has no name, even if that key is already stored.
    """
    candidates = derive_master_tables(log, store, dimensions.branch_votes(log))
    raise_on_violations(incomplete_rows(candidates), "migration")
    sales = dimensions.sales(log)
    new_master_rows = find_new_rows_by_table(store, candidates)
    cleared_blockers = (
        {MIGRATION_BLOCKERS: store[MIGRATION_BLOCKERS].filter("false")}
        if MIGRATION_BLOCKERS in store
        else {}
    )

    if not store.was_written(SALE.name):
        all_new_rows = {
            **new_master_rows,
            **find_new_rows_by_table(store, {SALE.name: sales}),
        }
        return store.commit(
            append=all_new_rows,
            replace=cleared_blockers,
            verify=partial(_verify_migrated_sales_count, log),
        )
    new_sales = find_new_rows_range_partitioned(store[SALE.name], sales, ["id_venta"])
    audit_rows = build_audit_rows(
        store,
        build_insert_changes(new_sales, audit_stamp or AuditStamp.now(store.spark)),
        ["id_venta"],
    )
    # Assigning audit ids already range-partitioned the sales by id, so the write needs no further shuffle.
    sales_rewrite = FileRewrite(
        [], audit_rows.select("id_venta", "after.*"), in_order=True
    )
    return store.commit(
        append={**new_master_rows, AUDIT.name: audit_rows},
        rewrite={SALE.name: sales_rewrite},
        replace=cleared_blockers,
    )


def migrate_or_report(
    log: DataFrame, store: Store, audit_stamp: AuditStamp | None = None
) -> Store:
    """Run ``migrate``, logging constraint violations and keeping them in ``migration_blockers`` until a run succeeds."""
    try:
        return migrate(log, store, audit_stamp)
    except ConstraintViolation as error:
        _logger.error(
            "%s; see the table %s in %s", error, MIGRATION_BLOCKERS, store.folder
        )
        return store.commit(replace={MIGRATION_BLOCKERS: error.violations})


def merge_sales(log: DataFrame, store: Store) -> Store:
    """Run only the last migration step: insert sales with new ids, without validation or auditing."""
    return store.commit(
        append=find_new_rows_by_table(store, {SALE.name: dimensions.sales(log)})
    )


def derive_master_tables(
    log: DataFrame,
    store: Store,
    branch_city_counts: DataFrame,
    ties_by_name: bool = False,
) -> Tables:
    """Derive the six master tables from the log, resolving foreign keys against the store.

    Suppliers and branches include only new rows, with surrogate keys continuing from the highest stored ids.
    """

    def build_new_rows_with_ids(table: Table, candidates: DataFrame) -> DataFrame:
        existing = store[table.name]
        max_id = (
            highest_id(existing.select("id")) if store.was_written(table.name) else 0
        )
        return dimensions.assign_surrogate_keys(
            find_new_rows(existing, candidates, table.unique), max_id
        )

    extracted = run_in_parallel(
        store.spark,
        {
            "cities": lambda: materialize(dimensions.cities(log)),
            "customers": lambda: materialize(dimensions.customers(log)),
            "suppliers": lambda: build_new_rows_with_ids(
                SUPPLIER, dimensions.suppliers(log)
            ),
            "branches": lambda: build_new_rows_with_ids(
                BRANCH, dimensions.branches(branch_city_counts)
            ),
            "postings": lambda: materialize(dimensions.get_seller_assignments(log)),
            "listings": lambda: materialize(dimensions.extract_product_listings(log)),
        },
    )
    all_branches = store[BRANCH.name].unionByName(extracted["branches"])
    all_suppliers = store[SUPPLIER.name].unionByName(extracted["suppliers"])
    return {
        CITY.name: extracted["cities"],
        CUSTOMER.name: extracted["customers"],
        SUPPLIER.name: extracted["suppliers"],
        BRANCH.name: extracted["branches"],
        SELLER.name: dimensions.build_sellers(
            extracted["postings"], all_branches, ties_by_name
        ),
        PRODUCT.name: dimensions.build_products(extracted["listings"], all_suppliers),
    }


def find_new_rows_by_table(store: Tables, candidates: Tables) -> Tables:
    """For each table, return the candidate rows whose primary key is not in the store."""
    return {
        name: find_new_rows(store[name], df, [TABLES[name].key.name])
        for name, df in candidates.items()
    }


def incomplete_rows(candidates: Tables) -> DataFrame:
    """Return ``table_name``, ``row_key`` and ``column_name`` for each candidate with a null name or province."""
    return union_all(
        candidates[name]
        .filter(F.isnull(column))
        .selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].key.name} AS row_key",
            f"'{column}' AS column_name",
        )
        for name, column in _REQUIRED_COLUMNS.items()
        if name in candidates
    )


def _verify_migrated_sales_count(log: DataFrame, written: Store) -> None:
    verify_equal(
        "sales after the first migration", log.count(), written[SALE.name].count()
    )
