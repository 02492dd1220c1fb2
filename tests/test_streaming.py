"""Streaming restart tests: a simulated crash after each input file forces Spark to replay the last micro-batch."""

import json
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.small_log import NORTE_RELOCATION_SALES, SMALL_LOG
from tests.support import (
    arrow_table,
    assert_rows_equal,
    run_duckdb_query,
    sale,
    statement,
    create_store,
    tuples,
)
from tillwright import Store
from tillwright.plans.migration.sql import MIGRATED_KEYS
from tillwright.plans.quality.constraints import check_foreign_keys
from tillwright.schema import AUDIT, MASTER_STATEMENTS, SALE, SALE_STATEMENTS, WIDE_LOG
from tillwright.streaming import change_feed, live_reports, normalise, queries
from tillwright.streaming.arrivals import read_file_stream, catch_up


@pytest.fixture
def output(spark, tmp_path):
    return Store.create(spark, tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one input file, run the job on all available data, and return the store's latest snapshot.

    The last micro-batch is then removed from Spark's checkpoint commit log to simulate a crash right after the
    store commit.
    """
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def run_batch(table, rows, job, *stores):
        pq.write_table(
            arrow_table(table.ddl, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        catch_up(job(read_file_stream(spark, str(input_dir), table), *stores))
        commit_files = Path(urlparse(stores[-1].folder).path).glob(
            "_streams/*/commits/[0-9]*"
        )
        last_commit = max(commit_files, key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        return stores[-1].reopen()

    return run_batch


def audit_row(audit_id, sale_id, operation, before=None, after=None):
    """Build an audit row whose row images have quantities ``before`` and ``after`` and a unit price of 2."""
    images = [
        units and json.dumps({"cantidad": units, "precio_unitario": 2})
        for units in (before, after)
    ]
    return (audit_id, operation, sale_id, *images, "ana", None)


def test_stream_migrate_keeps_first_record_and_takes_majority_across_batches(
    deliver, output
):
    deliver(WIDE_LOG, SMALL_LOG[:3], normalise.stream_migrate, output)
    store = deliver(
        WIDE_LOG,
        SMALL_LOG[2:] + NORTE_RELOCATION_SALES[:2],
        normalise.stream_migrate,
        output,
    )
    assert ("c1", "c1", "111", "Cali") in tuples(store["cliente"])
    assert_rows_equal(store["sucursal"], [(1, "Norte", "Cali"), (2, "Sur", "Neiva")])

    store = deliver(
        WIDE_LOG,
        [*NORTE_RELOCATION_SALES[2:], sale(20, producto_codigo="p7")],
        normalise.stream_migrate,
        output,
    )
    assert (3, "Norte", "Neiva") in tuples(store["sucursal"])
    assert tuples(store["incomplete_rows"]) == [("producto", "p7", "nombre")]
    assert_rows_equal(store["venta"].select("id_venta"), zip([*range(1, 14), 20]))
    assert_rows_equal(check_foreign_keys(store), [])


def test_stream_migrate_produces_same_keys_as_batch_migration(spark, odd_store):
    expected = run_duckdb_query(odd_store, MIGRATED_KEYS).drop_columns("link")
    assert_rows_equal(
        queries.stream_migrate(spark, odd_store).drop("link"), tuples(expected)
    )


def test_redelivered_statements_are_not_reapplied(deliver, small_copy):
    first_batch = [
        statement(1, "UPDATE", {"id_venta": 50}, cantidad=9),
        statement(2, "INSERT", {"id_venta": None}, cantidad=1),
        statement(3, "INSERT", {"id_venta": 50}, cantidad=2),
    ]
    second_batch = [
        statement(4, "INSERT", {"id_venta": 51}, cantidad=3),
        statement(5, "INSERT", {"id_venta": None}, cantidad=4),
    ]
    deliver(SALE_STATEMENTS, first_batch, normalise.stream_audit, small_copy)
    store = deliver(
        SALE_STATEMENTS, first_batch + second_batch, normalise.stream_audit, small_copy
    )

    id_offset = normalise.STREAMING_ID_OFFSET
    expected = [(id_offset + 1, 1), (50, 2), (51, 3), (id_offset + 2, 4)]
    assert_rows_equal(
        store["venta"].filter("id_venta > 9").select("id_venta", "cantidad"), expected
    )
    assert_rows_equal(store["auditoria_venta"].select("id_venta", "id"), expected)
    assert tuples(store["cambio_venta_refused"].select("seq", "reason")) == [
        (1, "not_found")
    ]


def test_cities_are_registered_once(deliver, output):
    def build_customer_inserts(*cities):
        return [
            statement(1, "INSERT", {"tabla": "cliente"}, ciudad_fk=city)
            for city in cities
        ]

    deliver(
        MASTER_STATEMENTS,
        build_customer_inserts("Cali"),
        normalise.stream_register_cities,
        output,
    )
    store = deliver(
        MASTER_STATEMENTS,
        build_customer_inserts("Cali", "Buga"),
        normalise.stream_register_cities,
        output,
    )
    assert_rows_equal(
        store["ciudad"], [("Cali", "Sin definir"), ("Buga", "Sin definir")]
    )


def test_late_sales_are_aggregated_by_event_date(deliver, small_store, output):
    old_ts = datetime(2020, 1, 1, 23)
    new_ts = datetime(2024, 1, 1)

    def build_sales(*timestamps):
        return [
            sale(0, fecha=ts, vendedor_fk="v1", cantidad=1, precio_unitario=10)
            for ts in timestamps
        ]

    deliver(
        SALE,
        build_sales(old_ts, new_ts, None),
        live_reports.stream_city_revenue,
        small_store,
        output,
    )
    store = deliver(
        SALE,
        build_sales(old_ts, None),
        live_reports.stream_city_revenue,
        small_store,
        output,
    )
    expected = [
        ("Cali", old_ts.date(), 2, 20),
        ("Cali", new_ts.date(), 1, 10),
        ("Cali", None, 2, 20),
    ]
    assert_rows_equal(store["daily_city_revenue"], expected)


def test_product_enters_top_n_when_another_drops_out(spark, deliver, output, tmp_path):
    master_store = create_store(
        spark,
        tmp_path / "masters",
        ciudad=[("Cali", "Valle")],
        sucursal=[(1, "Norte", "Cali")],
        vendedor=[("v", "Sam", 1)],
        producto=[{"codigo": code, "nombre": code} for code in "abcd"],
    )

    def ingest_and_get_ranking(**units):
        rows = [
            sale(0, vendedor_fk="v", producto_fk=code, cantidad=quantity)
            for code, quantity in units.items()
        ]
        top_products_df = deliver(
            SALE, rows, live_reports.stream_top_products, master_store, output
        )["top_products"]
        return tuples(
            top_products_df.orderBy("position").select("codigo", "total_unidades")
        )

    assert ingest_and_get_ranking(a=None, b=7, c=6, d=5, unknown=9) == [
        ("a", None),
        ("b", 7),
        ("c", 6),
    ]
    assert ingest_and_get_ranking(a=1) == [("b", 7), ("c", 6), ("d", 5)]
    assert ingest_and_get_ranking(a=5) == [("b", 7), ("a", 6), ("c", 6)]


def test_loyal_customer_is_emitted_immediately_and_only_once(
    deliver, small_store, output
):
    def ingest_and_get_loyal_customers(*purchased_codes):
        rows = [
            sale(0, cliente_fk=customer, producto_fk=code)
            for code in purchased_codes
            for customer in ("c2", "nobody")
        ]
        return tuples(
            deliver(
                SALE, rows, live_reports.stream_loyal_customers, small_store, output
            )["loyal_customers"]
        )

    assert ingest_and_get_loyal_customers("p1", "p1") == []
    assert ingest_and_get_loyal_customers("p2") == [("c2", "Acme", 2)]
    assert ingest_and_get_loyal_customers("p1", "p2") == [("c2", "Acme", 2)]


def test_loyalty_requires_every_product_of_multi_page_catalogue(
    spark, deliver, output, tmp_path
):
    codes = [f"p{i:03}" for i in range(130)]
    master_store = create_store(
        spark,
        tmp_path / "masters",
        cliente=[("c", "Ana", None, None)],
        proveedor=[(1, "Acme", None)],
        producto=[
            {"codigo": code, "nombre": code, "proveedor_fk": 1} for code in codes
        ],
    )

    def ingest_and_get_loyal_customers(purchased_codes):
        rows = [sale(0, cliente_fk="c", producto_fk=code) for code in purchased_codes]
        return tuples(
            deliver(
                SALE, rows, live_reports.stream_loyal_customers, master_store, output
            )["loyal_customers"]
        )

    assert ingest_and_get_loyal_customers(codes[:63] + codes[64:]) == []
    assert ingest_and_get_loyal_customers(codes[63:]) == [("c", "Acme", 130)]


def test_out_of_order_audit_row_does_not_restore_or_overwrite_sale(deliver, output):
    newer = [
        audit_row(8, 1, "DELETE", before=1),
        audit_row(9, 2, "UPDATE", 1, 5),
        audit_row(3, 3, "INSERT", after=1),
    ]
    older = [
        audit_row(1, 1, "INSERT", after=1),
        audit_row(2, 2, "INSERT", after=1),
        audit_row(4, 3, "DELETE", 1),
    ]
    assert (
        deliver(AUDIT, newer, change_feed.stream_sale_replica, output)[
            "sale_replica"
        ].count()
        == 2
    )
    replica_df = deliver(AUDIT, older, change_feed.stream_sale_replica, output)[
        "sale_replica"
    ]
    assert tuples(replica_df.select("id_venta", "cantidad", "audit_id")) == [(2, 5, 9)]


def test_batch_rewrites_only_replica_files_in_affected_id_ranges(
    crowded, deliver, tmp_path
):
    output = Store.open(crowded, tmp_path / "output")
    inserts = [audit_row(i, i << 20, "INSERT", after=1) for i in range(40)]
    initial_files = set(
        deliver(AUDIT, inserts, change_feed.stream_sale_replica, output)[
            "sale_replica"
        ].inputFiles()
    )
    boundary_changes = [
        audit_row(50, 0, "DELETE", 1),
        audit_row(51, 39 << 20, "UPDATE", 1, 5),
    ]
    replica_df = deliver(
        AUDIT, boundary_changes, change_feed.stream_sale_replica, output
    )["sale_replica"]
    assert (len(initial_files), len(initial_files & set(replica_df.inputFiles()))) == (
        4,
        2,
    )
    assert_rows_equal(replica_df.groupBy("cantidad").count(), [(1, 38), (5, 1)])


def test_revenue_changes_accumulate_across_restarts(deliver, output):
    deliver(
        AUDIT,
        [audit_row(1, 1, "INSERT", after=3)],
        change_feed.stream_revenue_changes,
        output,
    )
    second_batch = [
        audit_row(2, 1, "UPDATE", 3, 10),
        audit_row(3, 2, "DELETE", before=1),
    ]
    store = deliver(AUDIT, second_batch, change_feed.stream_revenue_changes, output)
    assert tuples(store["daily_user_changes"]) == [("ana", None, 1, 1, 1, 18)]
