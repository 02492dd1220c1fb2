"""Migration tests using a small log with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from tests.odd_store import EdgeCaseStoreGenerator
from tests.small_log import NORTE_RELOCATION_SALES, SMALL_LOG
from tests.support import (
    STAMP,
    assert_rows_equal,
    collect_store_rows,
    create_df,
    create_store,
    tuples,
    write_tables,
)
from tillwright import ConstraintViolation
from tillwright.plans.changes.bulk import delete_rows
from tillwright.plans.migration import queries, upkeep
from tillwright.plans.migration.migrate import merge_sales, migrate
from tillwright.plans.quality.constraints import check_foreign_keys
from tillwright.schema import SALE, WIDE_LOG


def create_wide_log_df(spark, rows):
    return create_df(spark, WIDE_LOG.ddl, rows)


def test_migration_populates_normalised_tables(small_store):
    assert_rows_equal(
        small_store["ciudad"],
        [("Cali", "Valle"), ("Neiva", "Huila"), ("Tunja", "Boyaca")],
    )
    customers_df = small_store["cliente"].drop("nombre")
    assert_rows_equal(
        customers_df,
        [("c1", None, "Neiva"), ("c2", "222", "Cali"), ("c3", "334", "Neiva")],
    )
    assert_rows_equal(
        small_store["proveedor"],
        [(1, "Acme", "Tunja"), (2, "Beta", "Cali"), (3, "Gamma", "Cali")],
    )
    assert_rows_equal(
        small_store["sucursal"], [(1, "Norte", "Cali"), (2, "Sur", "Neiva")]
    )
    assert_rows_equal(
        small_store["vendedor"].drop("nombre"),
        [("v1", 1), ("v2", 1), ("v3", 1), ("v4", 2), ("v5", None)],
    )
    assert_rows_equal(
        small_store["producto"].select("codigo", "proveedor_fk"),
        [("p1", 1), ("p2", 1), ("p3", 2)],
    )
    assert (small_store["venta"].count(), small_store["auditoria_venta"].count()) == (
        9,
        0,
    )
    assert_rows_equal(check_foreign_keys(small_store), [])


def test_migration_is_idempotent(spark, small_copy):
    assert collect_store_rows(
        migrate(create_wide_log_df(spark, SMALL_LOG), small_copy)
    ) == collect_store_rows(small_copy)


def test_incremental_migration_inserts_new_keys_without_updating_existing_rows(
    spark, small_copy
):
    renamed_rows = [
        {**row, "cliente_nombre": "renamed"}
        for row in SMALL_LOG + NORTE_RELOCATION_SALES
    ]
    updated_store = migrate(create_wide_log_df(spark, renamed_rows), small_copy, STAMP)
    assert_rows_equal(updated_store["cliente"], tuples(small_copy["cliente"]))
    assert tuples(updated_store.appended_since(small_copy, "sucursal")) == [
        (3, "Norte", "Neiva")
    ]
    assert tuples(updated_store.appended_since(small_copy, "vendedor")) == [
        ("v6", "Kim", 1)
    ]
    assert_rows_equal(
        updated_store["auditoria_venta"].drop("datos_nuevos"),
        [
            (audit_id, "INSERT", 9 + audit_id, None, STAMP.user, STAMP.time)
            for audit_id in range(1, 5)
        ],
    )


def test_migration_reinserts_deleted_sale(spark, small_copy):
    store_after_delete = delete_rows(small_copy, SALE, F.col("id_venta") == 9)
    restored_store = migrate(create_wide_log_df(spark, SMALL_LOG), store_after_delete)
    assert_rows_equal(restored_store["venta"], tuples(small_copy["venta"]))
    assert_rows_equal(
        restored_store["auditoria_venta"].select("id", "operacion", "id_venta"),
        [(1, "DELETE", 9), (2, "INSERT", 9)],
    )


def test_city_without_province_aborts_migration_even_if_city_exists(spark, small_copy):
    with pytest.raises(ConstraintViolation) as exc_info:
        migrate(create_wide_log_df(spark, NORTE_RELOCATION_SALES), small_copy)
    assert tuples(exc_info.value.violations) == [("ciudad", "Tunja", "departamento")]
    assert small_copy.reopen().version == small_copy.version


@pytest.mark.parametrize("query", [queries.migrate, queries.migrate_incremental])
def test_migration_queries_return_no_rows_for_rejected_log(spark, tmp_path, query):
    assert_rows_equal(
        query(
            spark,
            write_tables(
                tmp_path, **EdgeCaseStoreGenerator(seed=4, complete=False).tables()
            ),
        ),
        [],
    )


def test_merge_sales_is_idempotent(spark, small_copy):
    log_df = create_wide_log_df(spark, SMALL_LOG + NORTE_RELOCATION_SALES)
    assert merge_sales(log_df, merge_sales(log_df, small_copy))["venta"].count() == 13


def test_upsert_customers_registers_cities_quarantines_null_names_and_is_idempotent(
    spark, tmp_path
):
    log_df = create_wide_log_df(
        spark, [*SMALL_LOG[:3], {**SMALL_LOG[5], "cliente_nombre": None}]
    )
    store = create_store(
        spark, tmp_path, cliente=[("c1", "old", None, None), ("c3", "kept", None, None)]
    )
    updated_store, outcomes_df = upkeep.upsert_customers(log_df, store)
    assert_rows_equal(
        outcomes_df.select("nombre", "action"),
        [("c1", "updated"), ("c2", "inserted"), ("kept", "kept")],
    )
    assert tuples(updated_store["ciudad"]) == [("Cali", "Sin definir")]
    assert tuples(updated_store["nameless_customers"].select("documento")) == [("c3",)]
    rerun_store, _ = upkeep.upsert_customers(log_df, updated_store)
    assert collect_store_rows(rerun_store) == collect_store_rows(updated_store)
