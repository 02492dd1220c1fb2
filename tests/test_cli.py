"""End-to-end tests of the store lifecycle through the CLI."""

import pyarrow.parquet as pq

from tests.small_log import NORTE_RELOCATION_SALES, SMALL_LOG
from tests.support import (
    arrow_table,
    assert_rows_equal,
    create_df,
    statement,
    tuples,
    write_tables,
)
from tillwright import Store
from tillwright.cli import main
from tillwright.plans.loading.export import export_log
from tillwright.schema import MASTER_STATEMENTS, SALE_STATEMENTS, WIDE_LOG


def run(*args):
    return main([str(arg) for arg in args])


def test_end_to_end_from_sql_script_to_reports(spark, tmp_path, capsys):
    store_dir = tmp_path / "store"
    reports_dir = tmp_path / "reports"
    export_log(
        create_df(spark, WIDE_LOG.ddl, SMALL_LOG), str(tmp_path / "script"), "sql"
    )
    export_log(
        create_df(spark, WIDE_LOG.ddl, NORTE_RELOCATION_SALES),
        str(tmp_path / "later"),
        "csv",
    )
    pq.write_table(
        arrow_table(SALE_STATEMENTS.ddl, [statement(1, "DELETE", {"id_venta": 3})]),
        tmp_path / "queue",
    )

    assert run("bootstrap", tmp_path / "script", store_dir) == 0
    assert run("load", tmp_path / "later", store_dir, "--format", "csv") == 0
    assert run("migrate", store_dir) == 0
    assert run("apply-sales", tmp_path / "queue", store_dir) == 0
    assert run("compact", store_dir) == 0
    assert run("check", store_dir, tmp_path / "findings") == 0
    assert run("publish", store_dir, reports_dir) == 0
    assert_rows_equal(
        spark.read.parquet(f"{reports_dir}/revenue_by_city"),
        [("Cali", 85 + 48 - 40), ("Neiva", 41)],
    )
    assert run("sql", store_dir, "SELECT city_revenue('Cali')") == 0
    assert "93.00" in capsys.readouterr().out


def test_check_returns_exit_code_one_on_violations(spark, odd_store, tmp_path):
    assert run("check", odd_store, tmp_path) == 1
    assert len(list(tmp_path.glob("check_*"))) == 4


def test_rejected_migration_returns_exit_code_one_and_records_blockers(spark, tmp_path):
    assert (
        run("migrate", write_tables(tmp_path, pos_general=NORTE_RELOCATION_SALES)) == 1
    )
    assert tuples(Store.open(spark, tmp_path)["migration_blockers"]) == [
        ("ciudad", "Tunja", "departamento")
    ]


def test_error_message_includes_invalid_store_path(spark, tmp_path, caplog):
    assert run("publish", tmp_path / "nowhere", tmp_path / "reports") == 1
    assert "nowhere has no table venta" in caplog.text


def test_queries_are_listed_with_descriptions(capsys):
    assert run("queries") == 0
    assert "The amount sold in each city" in capsys.readouterr().out


def test_named_query_writes_to_output_directory(spark, small_store, tmp_path):
    for _ in range(2):
        assert (
            run("query", small_store.folder, "top_product", "--output", tmp_path) == 0
        )
    assert tuples(spark.read.parquet(f"{tmp_path}/top_product")) == [("p1", "p1", 7)]
    assert run("sql", tmp_path, f"SELECT * FROM parquet.`{tmp_path}/top_product`") == 0


def test_statement_command_reads_materialized_accounts(spark, small_store, tmp_path):
    assert run("write-accounts", small_store.folder, tmp_path / "accounts") == 0
    assert (
        run(
            "statement", tmp_path / "accounts", "cliente_fk", "c1", "--output", tmp_path
        )
        == 0
    )
    statement_df = spark.read.parquet(f"{tmp_path}/statement").select(
        "id_venta", "position", "running_total"
    )
    assert_rows_equal(statement_df, [(1, 1, 20), (2, 2, 45), (4, 3, 61.5), (5, 4, 67)])


def test_sql_output_supports_arbitrary_column_names(spark, small_store, tmp_path):
    assert (
        run(
            "sql",
            small_store.folder,
            "SELECT sum(v.cantidad) * 0.5 FROM venta v",
            "--output",
            tmp_path,
        )
        == 0
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/result")) == [(32.5,)]


def test_stream_once_processes_available_files_and_stops(small_copy, tmp_path):
    (tmp_path / "in").mkdir()
    rows = [statement(1, "UPDATE", {"tabla": "sucursal"}, ciudad_fk="Buga")]
    pq.write_table(
        arrow_table(MASTER_STATEMENTS.ddl, rows), tmp_path / "in" / "first.parquet"
    )
    assert (
        run("stream-register-cities", tmp_path / "in", small_copy.folder, "--once") == 0
    )
    assert ("Buga", "Sin definir") in tuples(small_copy.reopen()["ciudad"])
