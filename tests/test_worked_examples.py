"""Query tests on small synthetic datasets, with expected results derived by hand from each query's specification."""

import json
from datetime import date, datetime

import pytest

from tests.small_log import SMALL_LOG
from tests.support import (
    assert_schema_contract,
    assert_rows_equal,
    sale,
    statement,
    write_tables,
)
from tillwright.cli import discover_queries

QUERIES = discover_queries()
NOV = datetime(2023, 11, 30)
JAN = datetime(2024, 1, 31)
UNDATED = None
CASH, CREDIT = "efectivo", "tarjeta Crédito"

SAMPLE_TABLES = {
    "ciudad": [
        ("Cali", "Valle"),
        ("CALÍ ", "Sin definir"),
        ("Tunja", "Sin definir"),
        ("Neiva", "Wrong"),
    ],
    "cliente": [("c1", "Ana", None, "Cali"), ("c2", "Bo", None, "Nowhere")],
    "proveedor": [(1, "Acme", "Tunja"), (2, "Beta", None)],
    "sucursal": [(1, "Norte", "Cali"), (2, "Norte", None), (3, "Idle", "Cali")],
    "vendedor": [("v1", "Sam", 1), ("v4", "Kim", 2), ("v9", "Pat", None)],
    "producto": [
        {"codigo": "p1", "nombre": "Rice", "proveedor_fk": 1, "garantia_meses": 13},
        {"codigo": "p2", "nombre": "Tea", "garantia_meses": 15},
        {"codigo": "p3", "nombre": "Salt", "proveedor_fk": 1},
    ],
    "venta": [
        (1, NOV, 2, 10, CASH, None, "c1", "v1", "p1"),
        (2, JAN, 1, 30, CREDIT, None, "c1", "v1", "p1"),
        (3, NOV, 5, 10, CASH, None, "c2", "v4", "p2"),
        (4, UNDATED, None, 9, CASH, None, None, "v9", "gone"),
        (5, JAN, 1, 7, CASH, None, "nobody", None, None),
    ],
    "pos_general": SMALL_LOG,
    "auditoria_venta": [
        (
            1,
            "UPDATE",
            1,
            '{"cantidad": 1, "precio_unitario": 5.0}',
            '{"precio_unitario": 5.00, "banco": ""}',
            "ana",
        ),
        (2, "DELETE", 8, json.dumps({"cantidad": 1}), None, "ana", JAN),
        (
            3,
            "DELETE",
            8,
            json.dumps({"cantidad": 2, "fecha": "soon", "banco": "Uno"}),
            None,
            "bo",
            NOV,
        ),
        (4, "DELETE", 2, json.dumps({"cantidad": 1}), None, "bo", NOV),
    ],
    "cambio_venta": [statement(1, "INSERT", {"id_venta": 1})] * 2
    + [statement(2, "UPDATE", {"id_venta": 2})],
    "cambio_maestro": [
        statement(1, "INSERT", {"tabla": "sucursal"}, nombre="Norte", ciudad_fk="Cali"),
        statement(
            2, "INSERT", {"tabla": "sucursal", "ciudad_fk": "Cali"}, nombre="Norte"
        ),
        statement(
            3, "UPDATE", {"tabla": "cliente", "clave": "x", "clave_nueva": "too early"}
        ),
        statement(4, "UPDATE", {"tabla": "cliente", "clave": "c1", "clave_nueva": "x"}),
        statement(5, "UPDATE", {"tabla": "cliente", "clave": "x", "clave_nueva": "c1"}),
    ],
}

EXPECTED = {
    "repair_provinces": [
        ("Cali", "Valle", False),
        ("CALÍ ", "Sin definir", False),
        ("Tunja", "Boyaca", True),
        ("Neiva", "Wrong", False),
    ],
    "city_spellings": [("CALÍ ", "Sin definir", 0, "Cali")],
    "catalogue_gaps": [("c1", "Acme", 2, "p3")],
    "revenue_rollup": [
        ("branch", "Valle", "Cali", 1, 2, 1, 50),
        ("branch", None, None, 2, 1, 1, 50),
        ("city", "Valle", "Cali", None, 2, 1, 50),
        ("city", None, None, None, 1, 1, 50),
        ("province", "Valle", None, None, 2, 1, 50),
        ("province", None, None, None, 1, 1, 50),
        ("total", None, None, None, 3, 2, 100),
    ],
    "monthly_city_revenue": [
        ("Cali", date(2023, 11, 1), 1, 20, 20, None),
        ("Cali", date(2023, 12, 1), 0, 0, 20, None),
        ("Cali", date(2024, 1, 1), 1, 30, 30, None),
    ],
    "payment_mix": [
        (1, "Norte", 20, 30, 0, 0, 0, 50),
        (2, "Norte", 50, 0, 0, 0, 0, 50),
        (3, "Idle", 0, 0, 0, 0, 0, 0),
    ],
    "product_revenue_share": [
        ("p1", 1, 50, 1, 1, 50, 0.5),
        ("p2", None, 50, 2, 1, 100, 1),
        ("p3", 1, 0, 3, 2, 100, 1),
    ],
    "province_trade_flows": [
        ("Sin definir", "Valle", "Valle", 2, 50),
        (None, None, None, 3, 57),
    ],
    "unattributed_revenue": [
        ("ok", "ok", 2, 0, 50),
        ("no_city", "no_supplier", 1, 0, 50),
        ("no_branch", "no_product", 1, 1, 0),
        ("no_seller", "no_product", 1, 0, 7),
    ],
    "revenue_attribution_shift": [
        ("sucursal", "Sur", "Norte", 4, 41),
        ("proveedor", "Beta", "Acme", 3, 272),
    ],
    "warranties_in_force": [
        (2, "c1", "p1", 1, "Acme", date(2025, 2, 28)),
        (3, "c2", "p2", 5, None, date(2025, 2, 28)),
    ],
    "resolve_key_chains": [("cliente", "c1", "c1", 2, 5)],
    "check_unique": [
        ("venta", "primary", "1", None, 2, 1),
        ("sucursal", "unique", "Norte", "Cali", 2, 1),
    ],
    "fd_violations": [
        ("DF2", "c1", 3, 4),
        ("DF2", "c3", 2, 3),
        ("DF7", "Tunja", 2, 5),
        ("DF7", "Cali", 2, 4),
    ],
    "audit_field_changes": [
        (1, "cantidad", 1, "ana", "1", None),
        (1, "banco", 1, "ana", None, ""),
    ],
    "recover_deleted_sales": [
        (8, None, 2, None, None, "Uno", None, None, None, 3, "bo", NOV)
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), **SAMPLE_TABLES)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, shop, name):
    assert_rows_equal(QUERIES[name](spark, shop), EXPECTED[name])


@pytest.mark.parametrize(
    "name",
    [
        *(
            name
            for name in QUERIES
            if name.startswith("approx_") or name.endswith("_model")
        ),
        *"audit_cascades customer_segments demand_forecast product_recommendations profile_log stream_migrate".split(),
    ],
)
def test_queries_without_sql_match_schema_contract(spark, empty_store, name):
    assert_schema_contract(name, QUERIES[name](spark, empty_store))


def test_customer_history_adds_version_when_value_reverts(run):
    events = [
        (NOV, "Cali"),
        (NOV, None),
        (NOV, "Cali"),
        (JAN, "cali"),
        (JAN, "Cali"),
        (UNDATED, "Buga"),
    ]
    log = [
        sale(n, cliente_documento="c", fecha=time, cliente_ciudad=city)
        for n, (time, city) in enumerate(events)
    ]
    versions = [
        (1, "Cali", NOV, JAN, 2),
        (2, "cali", JAN, JAN, 1),
        (3, "Cali", JAN, None, 1),
    ]
    assert_rows_equal(
        run("customer_history", pos_general=log),
        [("c", "ciudad", *version) for version in versions],
    )


def test_lossless_check_counts_superseded_and_null_key_values(spark, shop):
    diff_counts = {
        "cliente_ciudad": 3,
        "cliente_departamento": 3,
        "cliente_telefono": 5,
        "vendedor_sucursal": 1,
    }
    diff_counts |= {
        "proveedor_nombre": 1,
        "proveedor_ciudad": 1,
        "proveedor_departamento": 6,
    }
    assert_rows_equal(
        QUERIES["lossless_check"](spark, shop).filter("n_diff > 0"), diff_counts.items()
    )


def test_monthly_city_revenue_compares_year_over_year(run):
    sales = [
        SAMPLE_TABLES["venta"][0],
        (2, NOV.replace(year=2024), *SAMPLE_TABLES["venta"][1][2:]),
    ]
    report = run("monthly_city_revenue", **{**SAMPLE_TABLES, "venta": sales})
    assert_rows_equal(
        report.filter("year_before IS NOT NULL"),
        [("Cali", date(2024, 11, 1), 1, 30, 30, 20)],
    )


def test_sales_are_reconciled_column_by_column(run):
    log = [sale(1), sale(2, banco="", cliente_documento="c"), sale(8)]
    stored = [sale(1), sale(2), sale(3)]
    diffs = run(
        "reconcile_sales",
        pos_general=log,
        venta=stored,
        auditoria_venta=SAMPLE_TABLES["auditoria_venta"],
    )
    assert_rows_equal(
        diffs,
        [
            (2, "different", 2, "DELETE"),
            (8, "only_log", None, "DELETE"),
            (3, "only_store", None, None),
        ],
    )


def test_duplicate_sales_require_matching_sale_columns_and_non_null_timestamp(run):
    log = [
        sale(5, fecha=NOV),
        sale(3, fecha=NOV, categoria="x"),
        sale(9, fecha=NOV),
        sale(1, fecha=NOV, banco=""),
    ]
    assert_rows_equal(
        run("duplicate_sales", pos_general=[*log, sale(6), sale(7)]),
        [(5, 3, 3), (9, 3, 3)],
    )


def test_price_outliers_flags_fivefold_deviation_from_lower_median(run):
    prices = [0, 2, 3, 10, 11, 49, 50]
    sales = [
        sale(price, fecha=NOV, producto_fk="p", precio_unitario=price)
        for price in prices
    ]
    small_group = [
        sale(100 + price, fecha=JAN, producto_fk="p", precio_unitario=price)
        for price in prices[:5]
    ]
    assert_rows_equal(
        run("price_outliers", venta=sales + small_group),
        [(price, "p", price, 10) for price in (0, 2, 50)],
    )


def test_export_round_trip_reports_missing_and_changed_sales(run):
    log = [sale(1, cantidad=1), sale(2, cantidad=0), sale(3, banco="Uno".ljust(60))]
    assert_rows_equal(
        run("export_round_trip", pos_general=log),
        [(1, "restored"), (2, "missing"), (3, "changed")],
    )
