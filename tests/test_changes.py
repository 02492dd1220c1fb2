"""Test audit logging, statement rejection and idempotency of change jobs."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    STAMP,
    assert_rows_equal,
    collect_store_rows,
    create_df,
    statement,
    tuples,
)
from tillwright import ConstraintViolation
from tillwright.plans.audit.recovery import get_sales_as_of
from tillwright.plans.audit.trails import (
    find_audit_gaps,
    get_audit_history,
    get_latest_audit_rows,
)
from tillwright.plans.changes import cities, keys, references
from tillwright.plans.changes.bulk import delete_rows, insert_rows, update_rows
from tillwright.plans.changes.customers import apply_customer_changes
from tillwright.plans.changes.demo import (
    run_sample_statements,
    summarise_sample_changes,
)
from tillwright.plans.changes.merging import merge_customers
from tillwright.plans.changes.products import insert_products
from tillwright.plans.changes.sales import apply_sale_changes
from tillwright.plans.quality.constraints import check_foreign_keys
from tillwright.schema import (
    BRANCH,
    CUSTOMER,
    MASTER_STATEMENTS,
    SALE,
    SALE_STATEMENTS,
    SUPPLIER,
)
from tillwright.sources.store import create_working_copy

DELETE_SECOND_SALE = [statement(1, "DELETE", {"id_venta": 2})]
RENAME_C2 = ("cliente", "c2", "c7")


def sale_statement_fields(sale_id):
    return {
        "id_venta": sale_id,
        "usuario_bd": STAMP.user,
        "fecha_operacion": STAMP.time,
    }


def create_master_statements(spark, operation, *targets):
    columns = ("tabla", "clave", "clave_nueva")
    rows = [
        statement(seq, operation, dict(zip(columns, target)))
        for seq, target in enumerate(targets)
    ]
    return create_df(spark, MASTER_STATEMENTS.ddl, rows)


def test_sale_changes_record_rejection_reasons_and_gapless_audit_log(spark, small_copy):
    rows = [
        statement(1, "INSERT", sale_statement_fields(1)),
        statement(2, "UPDATE", sale_statement_fields(1), cantidad=0, banco="lost"),
        statement(3, "UPDATE", sale_statement_fields(1), cliente_fk="nobody"),
        statement(4, "DELETE", sale_statement_fields(9)),
        statement(5, "UPDATE", sale_statement_fields(9), cantidad=2),
        statement(
            6, "INSERT", sale_statement_fields(None), precio_unitario=Decimal("1.005")
        ),
        statement(7, "UPDATE", sale_statement_fields(1), cantidad=2),
        statement(8, "MERGE", sale_statement_fields(1)),
    ]
    store = apply_sale_changes(
        small_copy, create_df(spark, SALE_STATEMENTS.ddl, rows * 2)
    )

    reasons = {
        1: "duplicate_key",
        2: "cantidad: range",
        3: "unknown_parent",
        5: "not_found",
        8: "unknown_operation",
    }
    assert_rows_equal(
        store["cambio_venta_refused"].select("seq", "reason"), reasons.items()
    )
    audit_df = store["auditoria_venta"]
    assert_rows_equal(
        audit_df.select("id", "operacion", "id_venta"),
        [(1, "DELETE", 9), (2, "INSERT", 10), (3, "UPDATE", 1)],
    )
    assert json.loads(
        get_latest_audit_rows(audit_df, "INSERT").first()["datos_nuevos"]
    ) == {
        **dict.fromkeys(SALE.columns),
        "id_venta": 10,
        "fecha": "2025-03-09T02:30:00.123456",
        "precio_unitario": 1.01,
        "metodo_pago": "efectivo",
    }
    assert_rows_equal(find_audit_gaps(audit_df, store["venta"]), [])
    assert_rows_equal(get_sales_as_of(store, STAMP.time), tuples(small_copy["venta"]))


@pytest.mark.parametrize(
    ("job", "queue"),
    [
        (apply_sale_changes, "cambio_venta"),
        (apply_customer_changes, "cambio_maestro"),
        (insert_products, "cambio_maestro"),
    ],
)
def test_statements_are_processed_exactly_once_across_reruns(
    spark, odd_store, job, queue
):
    store = create_working_copy(spark, odd_store)
    result = job(store, store[queue])
    processed = [
        seq
        for name in ("applied", "refused")
        for (seq,) in tuples(result[f"{queue}_{name}"].select("seq"))
    ]
    assert len(processed) == len(set(processed)) > 0
    assert collect_store_rows(job(result, store[queue])) == collect_store_rows(result)


def test_register_cities_is_idempotent(spark, small_copy):
    cities_df = create_df(
        spark, "ciudad_fk string", [("Cali",), ("cali",), ("cali",), (None,)]
    )
    store = cities.register_cities(
        cities.register_cities(small_copy, cities_df), cities_df
    )
    assert tuples(store.appended_since(small_copy, "ciudad")) == [
        ("cali", "Sin definir")
    ]


def test_key_updates_cascade_to_child_tables_and_are_audited(spark, small_copy):
    accepted = [
        ("cliente", "c1", "c9"),
        ("ciudad", "Neiva", "Nueva"),
        ("proveedor", "1", "70"),
    ]
    dropped = [
        ("cliente", "c1", "c8"),
        ("cliente", "c2", "c9"),
        ("cliente", "c9", "c7"),
        ("sucursal", "1", "07"),
    ]
    store = keys.cascade_key_update(
        small_copy,
        create_master_statements(spark, "UPDATE", *accepted, *dropped),
        STAMP,
    )

    assert_rows_equal(
        store["cliente"].select("documento", "ciudad_fk"),
        [("c9", "Nueva"), ("c2", "Cali"), ("c3", "Nueva")],
    )
    assert_rows_equal(store["producto"].select("proveedor_fk"), [(70,), (70,), (2,)])
    assert_rows_equal(
        store["auditoria_venta"].select("id", "id_venta"),
        [(1, 1), (2, 2), (3, 4), (4, 5)],
    )
    reasons = [
        (3, "superseded"),
        (4, "duplicate_key"),
        (5, "not_found"),
        (6, "clave_nueva: type"),
    ]
    assert_rows_equal(store["dropped_key_changes"].select("seq", "reason"), reasons)
    assert_rows_equal(check_foreign_keys(store), [])
    assert_rows_equal(find_audit_gaps(store["auditoria_venta"], store["venta"]), [])


def test_new_keys_are_truncated_before_comparison(spark, small_copy):
    changes = [
        ("cliente", "c1", "x".ljust(25)),
        ("cliente", "c2", "x".ljust(30)),
        ("cliente", "c3", "x" * 21),
    ]
    store = keys.cascade_key_update(
        small_copy, create_master_statements(spark, "UPDATE", *changes)
    )
    assert_rows_equal(
        store["cliente"].select("documento"), [("x".ljust(20),), ("c2",), ("c3",)]
    )
    reasons = [(1, "duplicate_key"), (2, "clave_nueva: type")]
    assert_rows_equal(store["dropped_key_changes"].select("seq", "reason"), reasons)


@pytest.mark.parametrize(
    ("change", "n_left"),
    [
        (
            lambda store: update_rows(
                store, SALE, F.col("id_venta") == 2, {"banco": F.lit(None)}
            ),
            9,
        ),
        (lambda store: delete_rows(store, SALE, F.month("fecha") == 1), 6),
        (
            lambda store: apply_sale_changes(
                store, create_df(store.spark, SALE_STATEMENTS.ddl, DELETE_SECOND_SALE)
            ),
            8,
        ),
        (
            lambda store: keys.cascade_key_update(
                store, create_master_statements(store.spark, "UPDATE", RENAME_C2)
            ),
            9,
        ),
    ],
)
def test_change_rewrites_only_affected_month_partition(small_copy, change, n_left):
    old_files = set(small_copy["venta"].inputFiles())
    sales_df = change(small_copy).reopen()["venta"]
    assert old_files & set(sales_df.inputFiles()) == {
        file for file in old_files if "month=2024-01-01" not in file
    }
    assert all(
        "month=2024-01-01" in file for file in set(sales_df.inputFiles()) - old_files
    )
    assert sales_df.count() == n_left


def test_merge_reassigns_sales_to_customer_with_most_sales(spark, small_copy):
    groups_df = create_df(
        spark, "documento string, group_documento string", [("c2", "c2"), ("c3", "c2")]
    )
    store = merge_customers(small_copy, groups_df)
    assert_rows_equal(store["cliente"].select("documento"), [("c1",), ("c3",)])
    assert_rows_equal(
        store["venta"].groupBy("cliente_fk").count(), [("c1", 4), ("c3", 4), (None, 1)]
    )
    assert tuples(store["auditoria_venta"].select("operacion", "id_venta")) == [
        ("UPDATE", 3)
    ]


def test_only_unreferenced_rows_are_deleted(spark, small_copy):
    deletes_df = create_master_statements(
        spark, "DELETE", ("proveedor", "1"), ("proveedor", "3"), ("proveedor", "02")
    )
    store, _ = references.restrict_delete(small_copy, deletes_df)
    assert_rows_equal(store["proveedor"].select("nombre"), [("Acme",), ("Beta",)])
    assert tuples(store["blocked_deletes"]) == [("proveedor", "1", "producto", 2)]


def test_sale_insert_applies_defaults_and_does_not_reuse_deleted_id(spark, small_copy):
    store = delete_rows(small_copy, SALE, F.col("id_venta") == 9, STAMP)
    store = insert_rows(store, SALE, create_df(spark, "cantidad int", [(3,)]), STAMP)
    assert tuples(store["venta"].filter("id_venta > 8")) == [
        (10, STAMP.time, 3, 0, "efectivo", None, None, None, None)
    ]
    assert tuples(get_audit_history(store, sale_id=10).select("id", "operacion")) == [
        (2, "INSERT")
    ]
    assert (
        get_audit_history(store, start=STAMP.time, end=datetime(2026, 1, 1)).count()
        == 2
    )
    assert get_audit_history(store, end=STAMP.time).count() == 0


def test_statement_matching_no_rows_is_noop(small_copy):
    is_old = F.col("id_venta") < 4
    store = delete_rows(small_copy, SALE, is_old)
    delete_rows(store, SALE, is_old)
    update_rows(store, SALE, is_old, {"banco": F.lit("Uno")})
    assert store.reopen().version == store.version


def test_branches_with_null_city_allow_duplicate_names(spark, small_copy):
    branches_df = create_df(
        spark,
        "nombre string, ciudad_fk string",
        [("Norte", None), ("Norte", None), ("Norte", "Pasto")],
    )
    store = insert_rows(small_copy, BRANCH, branches_df)
    inserted_df = store.appended_since(small_copy, "sucursal")
    assert_rows_equal(
        inserted_df, [(3, "Norte", None), (4, "Norte", None), (5, "Norte", "Pasto")]
    )
    assert tuples(store.appended_since(small_copy, "ciudad")) == [
        ("Pasto", "Sin definir")
    ]


def test_update_expressions_use_pre_update_values(small_copy):
    assignments = {"nombre": F.col("telefono"), "telefono": F.col("nombre")}
    store = update_rows(small_copy, CUSTOMER, F.col("telefono") == "222", assignments)
    assert_rows_equal(
        store["cliente"].select("nombre", "telefono"),
        [("c1", None), ("222", "c2"), ("c3", "334")],
    )


@pytest.mark.parametrize(
    ("table", "ddl", "row", "rule"),
    [
        (SALE, "id_venta bigint", (1,), "unique"),
        (SALE, "vendedor_fk string", ("nobody",), "link"),
        (SALE, "metodo_pago string", ("Efectivo",), "enum"),
        (SALE, "precio_unitario string", ("100000000",), "type"),
        (SALE, "cantidad int", (0,), "range"),
        (CUSTOMER, "documento string", ("c7",), "not_null"),
        (SUPPLIER, "nombre string", ("Acme",), "unique"),
    ],
)
def test_insert_violating_constraint_writes_nothing(
    spark, small_copy, table, ddl, row, rule
):
    with pytest.raises(ConstraintViolation) as exc_info:
        insert_rows(small_copy, table, create_df(spark, ddl, [row]))
    assert tuples(exc_info.value.violations.select("rule")) == [(rule,)]
    assert small_copy.reopen().version == small_copy.version


def test_updates_and_deletes_violating_constraints_write_nothing(small_copy):
    is_acme = F.col("id") == 1
    with pytest.raises(ConstraintViolation, match="unique"):
        update_rows(small_copy, SUPPLIER, is_acme, {"nombre": F.lit("Beta")})
    with pytest.raises(ConstraintViolation, match="range"):
        update_rows(small_copy, SALE, F.lit(True), {"cantidad": F.col("cantidad") - 1})
    with pytest.raises(ConstraintViolation, match="producto"):
        delete_rows(small_copy, SUPPLIER, is_acme)
    with pytest.raises(ValueError, match="cannot write id"):
        update_rows(small_copy, SUPPLIER, is_acme, {"id": F.lit(8)})
    assert small_copy.reopen().version == small_copy.version


def test_sample_customer_is_rejected_on_rerun(small_copy):
    store = run_sample_statements(small_copy)
    assert ("INSERT", "Popayán", None, "Sin definir") in tuples(
        summarise_sample_changes(small_copy, store)
    )
    bank = "Banco Demo Actualizado"
    assert_rows_equal(
        summarise_sample_changes(store, run_sample_statements(store)),
        [("UPDATE", "1", bank, bank), ("DELETE", "8", None, None)],
    )
