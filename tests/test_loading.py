"""Tests for loading files from disk. The malformed lines are synthetic test data."""

from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.odd_store import EdgeCaseStoreGenerator
from tests.support import assert_rows_equal, collect_store_rows, create_df, sale, tuples
from tillwright import ConstraintViolation, Store, workspace
from tillwright.plans.loading import queries
from tillwright.plans.loading.bootstrap import bootstrap, count_table_rows
from tillwright.plans.loading.checking import validate_lines
from tillwright.plans.loading.export import compare_restored, export_log
from tillwright.plans.loading.load import load_files
from tillwright.schema import LOAD_LINES, WIDE_LOG
from tillwright.sources.text_files import write_lines

NOW = datetime(2025, 2, 1)


def insert(table="pos_general", **literals):
    return f"INSERT INTO {table} ({', '.join(literals)}) VALUES ({', '.join(map(str, literals.values()))});"


def csv(**fields):
    values = {"id_venta": "1", "metodo_pago": "efectivo", **fields}
    return ",".join(values.get(column, "") for column in WIDE_LOG.columns)


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


# Each case is (format, line, expected), where expected is a validation outcome or the parsed column values.
LINES = [
    (
        "sql",
        insert(cantidad=1),
        {
            "id_venta": None,
            "fecha": NOW,
            "subcategoria": "NA",
            "metodo_pago": "efectivo",
        },
    ),
    (
        "sql",
        insert(fecha="null", subcategoria="NULL"),
        {"fecha": None, "subcategoria": None, "precio_unitario": 0},
    ),
    (
        "sql",
        insert(banco="'it''s, (a) \\'", categoria="'NULL'"),
        {"banco": "it's, (a) \\", "categoria": "NULL"},
    ),
    (
        "sql",
        insert(banco="''", categoria="007", cantidad="'12'"),
        {"banco": "", "categoria": "007", "cantidad": 12},
    ),
    ("sql", insert(precio_unitario="-1.005"), {"precio_unitario": Decimal("-1.01")}),
    ("sql", insert(banco=f"'{'🍎' * 50}  '"), {"banco": "🍎" * 50}),
    (
        "sql",
        insert(fecha="'2024-03-10T02:30:00.5'"),
        {"fecha": datetime(2024, 3, 10, 2, 30, 0, 500000)},
    ),
    ("sql", insert(banco="'" + "a''" * 100_000 + "'"), "rule"),
    ("sql", insert(precio_unitario="9" * 60), "rule"),
    ("sql", insert(id_venta="NULL"), "rule"),
    ("sql", insert(metodo_pago="'tarjeta Credito'"), "rule"),
    ("sql", insert(garantia_meses=-1), "rule"),
    ("sql", insert(id_venta=2**63), "unreadable"),
    ("sql", insert(cantidad="''"), "unreadable"),
    ("sql", insert(cantidad=0, fecha="'2023-02-29 00:00:00'"), "unreadable"),
    ("sql", insert(fecha="'2023-02-28 24:00:00'"), "unreadable"),
    ("sql", insert("pos_general_short", banco="'x'"), "unreadable"),
    ("sql", insert("venta", cantidad=1), "unreadable"),
    (
        "sql",
        "INSERT INTO pos_general (cantidad, cantidad) VALUES (1, 1);",
        "unreadable",
    ),
    ("sql", "INSERT INTO pos_general (cantidad) VALUES (1), (2);", "unreadable"),
    ("sql", "COMMIT;", "skipped"),
    (
        "csv",
        csv(banco='"a,""b"""', categoria='""""', subcategoria="NA"),
        {"banco": 'a,"b"', "categoria": '"'},
    ),
    (
        "csv",
        csv(banco='"\\"', categoria=" a\\ ", subcategoria='""'),
        {"banco": "\\", "categoria": " a\\ "},
    ),
    (
        "csv",
        csv(cantidad='"3"', banco='""'),
        {"cantidad": 3, "banco": None, "fecha": None, "precio_unitario": None},
    ),
    ("csv", csv(metodo_pago=""), "rule"),
    ("csv", csv(banco='"open'), "unreadable"),
    ("csv", csv(cantidad=" 3"), "unreadable"),
    ("csv", csv() + ",", "unreadable"),
    ("csv", ",".join(WIDE_LOG.columns), "skipped"),
    (
        "json",
        '{"id_venta": "1", "fecha": null}',
        {"id_venta": 1, "fecha": None, "subcategoria": "NA"},
    ),
    (
        "json",
        '{"id_venta":1,"precio_unitario":99999999.994}',
        {"precio_unitario": Decimal("99999999.99")},
    ),
    (
        "json",
        r'{"id_venta": 1, "banco": "é\": 5, \\", "categoria": 1.50}',
        {"banco": 'é": 5, \\', "categoria": "1.50"},
    ),
    (
        "json",
        '{"id_venta": 1, "banco": "null=", "categoria": ""}',
        {"banco": "null=", "categoria": ""},
    ),
    (
        "json",
        '{"extra": {"cantidad": [true, ":5"]}, "id_venta": 1}',
        {"id_venta": 1, "cantidad": None},
    ),
    ("json", "{}", "rule"),
    ("json", '{"id_venta": 1, "banco": true}', "unreadable"),
    ("json", '{"id_venta": 1e3}', "unreadable"),
    ("json", '{"id_venta": 01}', "unreadable"),
    ("json", '{"id_venta": 1} {"id_venta": 2}', "unreadable"),
    ("json", '{"id_venta": 1}, {"id_venta": 2}', "unreadable"),
    ("json", "{'id_venta': 1}", "unreadable"),
    ("json", '[{"id_venta": 1}]', "unreadable"),
    ("xml", '{"id_venta": 1}', "unreadable"),
]


@pytest.fixture(scope="module")
def checked(spark):
    rows = [
        (number, file_format, text)
        for number, (file_format, text, _) in enumerate(LINES)
    ]
    lines_df = create_df(
        spark, "number int, formato string, texto string", rows
    ).repartition(2)
    return {
        row["number"]: row
        for row in validate_lines(lines_df, NOW).toArrow().to_pylist()
    }


@pytest.mark.parametrize("number", range(len(LINES)))
def test_line_parsing_and_validation(checked, number):
    *_, expected = LINES[number]
    expected = (
        {"outcome": expected}
        if isinstance(expected, str)
        else {"outcome": "valid", **expected}
    )
    assert {column: checked[number][column] for column in expected} == expected


def test_preserves_order_and_line_numbers_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    inserts_without_id = [insert(cantidad=quantity) for quantity in range(1, 41)]
    folder = write_files(
        tmp_path / "in",
        a=[
            "BEGIN;",
            insert(id_venta=7, cantidad=0),
            *inserts_without_id[:30],
            insert(id_venta=7, cantidad=77),
            "oops",
        ],
        b=[
            insert(id_venta=7, cantidad=88),
            *inserts_without_id[30:],
            insert("pos_general_short", cantidad=5),
        ],
    )
    store = load_files(Store.open(session, tmp_path / "store"), folder, "sql", NOW)

    assert_rows_equal(
        store["pos_general"].select("id_venta", "cantidad"),
        [(7, 77), *zip(range(8, 48), range(1, 41))],
    )
    assert tuples(store["pos_general_short"].select("id_venta", "cantidad")) == [(1, 5)]
    assert_rows_equal(
        store["refused_lines"].selectExpr(
            "right(archivo, 1)", "linea", "reason", "detail"
        ),
        [
            ("a", 2, "rule", "cantidad: range"),
            ("a", 34, "unreadable", None),
            ("b", 1, "duplicate", None),
        ],
    )


def test_incremental_load_ingests_only_new_files_and_ids(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", a=[insert(id_venta=5, cantidad=1), insert(cantidad=2)]
    )
    store = load_files(Store.open(spark, tmp_path / "store"), folder, "sql", NOW)
    write_files(
        tmp_path / "in",
        **{"b [copy] 100%": [insert(id_venta=6, cantidad=3), insert(cantidad=4)]},
    )
    store = load_files(store, folder, "sql", NOW)
    assert_rows_equal(
        store["pos_general"].select("id_venta", "cantidad"), [(5, 1), (6, 2), (7, 4)]
    )
    assert tuples(store["refused_lines"].select("reason", "texto")) == [
        ("duplicate", insert(id_venta=6, cantidad=3))
    ]


@pytest.mark.parametrize("formato", ["sql", "csv", "json"])
def test_export_round_trip_preserves_rows(spark, tmp_path, formato):
    log_df = create_df(
        spark, WIDE_LOG.ddl, EdgeCaseStoreGenerator(seed=3).tables()["pos_general"]
    )
    export_log(log_df, str(tmp_path / "files"), formato)
    store = load_files(
        Store.open(spark, tmp_path / "store"), str(tmp_path / "files"), formato
    )
    assert_rows_equal(
        store["pos_general"],
        tuples(log_df.replace("", None) if formato == "csv" else log_df),
    )


def test_round_trip_files_are_much_smaller_than_uncompressed_export(
    spark, sample_store, tmp_path
):
    def get_size_bytes(folder):
        return sum(file.stat().st_size for file in (tmp_path / folder).rglob("part-*"))

    with patch.object(
        workspace, "shared_folder", return_value=str(tmp_path / "shared")
    ):
        outcomes_df = queries.export_round_trip(spark, sample_store)
    log_df = Store.open(spark, sample_store)["pos_general"]
    assert outcomes_df.count() == log_df.count()
    export_log(log_df, str(tmp_path / "plain"), "json")
    assert 0 < get_size_bytes("shared") < get_size_bytes("plain") / 3


def test_compare_restored_detects_null_field_boundary_and_microsecond_differences(
    spark,
):
    pairs = [
        ({"banco": "é"}, {"banco": "é"}),
        ({"banco": None}, {"banco": ""}),
        ({"banco": None}, {"banco": "-"}),
        ({"categoria": "a"}, {"subcategoria": "a"}),
        (
            {"categoria": "a1:b", "subcategoria": "c"},
            {"categoria": "a", "subcategoria": "b1:c"},
        ),
        ({"fecha": NOW.replace(microsecond=1)}, {"fecha": NOW.replace(microsecond=2)}),
        ({"garantia_meses": 1}, {"garantia_meses": 2}),
    ]
    original_rows, restored_rows = (
        [sale(sale_id, **values) for sale_id, values in enumerate(side)]
        for side in zip(*pairs)
    )
    outcomes_df = compare_restored(
        create_df(spark, WIDE_LOG.ddl, [*original_rows, sale(7)]),
        create_df(spark, WIDE_LOG.ddl, [*restored_rows, sale(8)]),
    )
    assert_rows_equal(
        outcomes_df, enumerate(["restored", *["changed"] * 6, "missing", "unexpected"])
    )


def test_csv_export_rejects_embedded_newlines(spark, tmp_path):
    with pytest.raises(ConstraintViolation):
        export_log(
            create_df(spark, WIDE_LOG.ddl, [sale(1, banco="a\nb")]),
            str(tmp_path / "files"),
            "csv",
        )


def test_bootstrap_resumes_after_interruption_and_is_idempotent(spark, tmp_path):
    script = [
        insert(cliente_documento="'c1'", cliente_nombre="'Ana'"),
        insert(cantidad=1),
    ]
    folder = write_files(tmp_path / "in", a=script)
    load_files(Store.open(spark, tmp_path / "store"), folder, "sql", NOW)
    store = bootstrap(spark, folder, str(tmp_path / "store"), NOW)
    nonzero_counts = {
        name: count for name, count in tuples(count_table_rows(store)) if count
    }
    assert nonzero_counts == {"pos_general": 2, "cliente": 1, "venta": 2}
    assert collect_store_rows(
        bootstrap(spark, folder, str(tmp_path / "store"), NOW)
    ) == collect_store_rows(store)


def test_bootstrap_keeps_logs_on_rejected_migration_and_recovers_with_corrected_data(
    spark, tmp_path
):
    folder = write_files(tmp_path / "in", a=[insert(cliente_ciudad="'Cali'")])
    store = bootstrap(spark, folder, str(tmp_path / "store"))
    assert {
        name: count for name, count in tuples(count_table_rows(store)) if count
    } == {"pos_general": 1}
    assert tuples(store["migration_blockers"]) == [("ciudad", "Cali", "departamento")]

    write_files(
        tmp_path / "in",
        b=[insert(cliente_ciudad="'Cali'", cliente_departamento="'Valle'")],
    )
    recovered_store = bootstrap(spark, folder, str(tmp_path / "store"))
    assert (
        recovered_store["venta"].count(),
        recovered_store["migration_blockers"].count(),
    ) == (2, 0)


def test_rejected_archived_line_is_quarantined_with_original_file_and_line_number(
    spark, tmp_path
):
    lines = [
        (70, "b\t.csv", "csv", csv()),
        (12, "a.csv", "csv", csv()),
        (95, "a.csv", "csv", "cut\tshort"),
    ]
    write_lines(create_df(spark, LOAD_LINES.ddl, lines), str(tmp_path / "files"))
    store = load_files(
        Store.open(spark, tmp_path / "store"),
        str(tmp_path / "files"),
        "csv",
        archived=True,
    )
    rejected_df = store["refused_lines"].select("archivo", "linea", "reason", "texto")
    assert_rows_equal(
        rejected_df,
        [
            ("b\t.csv", 70, "duplicate", csv()),
            ("a.csv", 95, "unreadable", "cut\tshort"),
        ],
    )
