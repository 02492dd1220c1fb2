"""Tests that applying master data statements in a batch matches serial execution."""

import re
from itertools import pairwise
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.odd_store import EdgeCaseStoreGenerator
from tests.serial_masters import SerialStore
from tests.support import (
    STAMP,
    assert_rows_equal,
    collect_store_rows,
    create_df,
    sale,
    statement,
    create_store,
    tuples,
)
from tillwright import Store
from tillwright.functions.images import from_row_image
from tillwright.operators.skew import (
    MAX_GROUP_ROWS,
    can_broadcast,
    create_low_broadcast_session,
)
from tillwright.plans.changes import masters, verdicts
from tillwright.plans.changes.masters import (
    apply_master_changes,
    audited_cascades,
    get_statement_outcomes,
)
from tillwright.schema import NORMALISED_TABLES, TABLES


def master_statement_fields(table, key, new_key=None):
    return {
        "tabla": table,
        "clave": key,
        "clave_nueva": new_key,
        "usuario_bd": key,
        "fecha_operacion": STAMP.time,
    }


def apply_and_compare(session, folder, tables):
    """Apply the changes, compare with serial execution, and return the updated store and the outcomes by seq."""
    store = create_store(session, folder, **tables)
    updated_store = apply_master_changes(store, store["cambio_maestro"])
    serial_store = SerialStore(tables)
    outcomes = serial_store.run(tables["cambio_maestro"])
    assert_rows_equal(
        get_statement_outcomes(updated_store, store["cambio_maestro"]).select(
            "seq", "outcome"
        ),
        outcomes.items(),
    )
    for table in NORMALISED_TABLES:
        assert_rows_equal(updated_store[table.name], serial_store.tuples(table))
    first_audit_id = (
        max((row["id"] for row in tables.get("auditoria_venta", [])), default=0) + 1
    )
    assert_rows_equal(
        audited_cascades(store, updated_store),
        [
            (audit_id, *row)
            for audit_id, row in enumerate(serial_store.audit, first_audit_id)
        ],
    )
    return updated_store, outcomes


def run_script(session, folder, script, **tables):
    """Run a script of (expected outcome, operation, header, values) tuples and return the updated store."""
    queue = [
        statement(seq, *args, **values) for seq, (_, *args, values) in enumerate(script)
    ]
    updated_store, outcomes = apply_and_compare(
        session, folder, {**tables, "cambio_maestro": queue}
    )
    assert list(outcomes.values()) == [expected for expected, *_ in script]
    return updated_store


def test_sample_queue_matches_serial_execution(spark, sample_store, tmp_path):
    table_names = [*(table.name for table in NORMALISED_TABLES), "cambio_maestro"]
    tables = {
        name: pq.read_table(f"{sample_store}/{name}.parquet").to_pylist()
        for name in table_names
    }
    apply_and_compare(spark, tmp_path, tables)


@pytest.mark.parametrize("seed", [2, 15])
def test_conflicting_statements_on_few_keys_match_serial_execution(
    spark, tmp_path, seed
):
    _, outcomes = apply_and_compare(
        spark, tmp_path, EdgeCaseStoreGenerator(seed).tables()
    )
    expected = {
        "applied",
        "duplicate_key",
        "duplicate_name",
        "in_use",
        "not_found",
        "unknown_parent",
    }
    assert expected <= set(outcomes.values())


def test_dependent_statements_match_serial_execution(crowded, tmp_path):
    script = [
        ("in_use", "DELETE", master_statement_fields("proveedor", "1"), {}),
        (
            "duplicate_name",
            "INSERT",
            master_statement_fields("proveedor", None),
            {"nombre": "Acme", "ciudad_fk": "Never"},
        ),
        (
            "applied",
            "UPDATE",
            master_statement_fields("proveedor", "1", "5"),
            {"nombre": "Acme SA", "ciudad_fk": "Tunja"},
        ),
        (
            "applied",
            "INSERT",
            master_statement_fields("proveedor", None),
            {"nombre": "Acme"},
        ),
        (
            "unknown_parent",
            "INSERT",
            master_statement_fields("producto", "p2"),
            {"nombre": "Tea", "proveedor_fk": 1},
        ),
        (
            "applied",
            "UPDATE",
            master_statement_fields("producto", "p1", "p9"),
            {"proveedor_fk": None},
        ),
        ("in_use", "DELETE", master_statement_fields("ciudad", "Tunja"), {}),
        ("applied", "DELETE", master_statement_fields("proveedor", "5"), {}),
        ("applied", "DELETE", master_statement_fields("ciudad", "Tunja"), {}),
        *[
            ("applied", "UPDATE", master_statement_fields("producto", *keys), {})
            for keys in [("p9", "p8"), ("p8", "p9")] * 5
        ],
        ("in_use", "DELETE", master_statement_fields("producto", "p9"), {}),
    ]
    tables = {
        "proveedor": [{"id": 1, "nombre": "Acme"}],
        "producto": [{"codigo": "p1", "nombre": "Rice", "proveedor_fk": 1}],
        "venta": [sale(1, producto_fk="p1"), sale(2)],
    }
    updated_store = run_script(crowded, tmp_path, script, **tables)

    assert tuples(updated_store["proveedor"]) == [(7, "Acme", None)]
    product_cols = [
        from_row_image(image)["producto_fk"]
        for image in ("datos_anteriores", "datos_nuevos")
    ]
    audit_df = updated_store["auditoria_venta"].select(
        "id", "id_venta", *product_cols, "usuario_bd"
    )
    key_changes = enumerate(pairwise(["p1", "p9", *["p8", "p9"] * 5]), 1)
    assert_rows_equal(
        audit_df,
        [
            (audit_id, 1, old_key, new_key, old_key)
            for audit_id, (old_key, new_key) in key_changes
        ],
    )


def test_only_accepted_writes_register_missing_cities_and_new_ids_can_be_referenced(
    spark, tmp_path
):
    script = [
        ("not_found", "DELETE", master_statement_fields("ciudad", "Tunja"), {}),
        (
            "duplicate_name",
            "INSERT",
            master_statement_fields("sucursal", "8"),
            {"nombre": "Norte", "ciudad_fk": "Tunja"},
        ),
        (
            "applied",
            "INSERT",
            master_statement_fields("ciudad", "Tunja"),
            {"departamento": "Boyaca"},
        ),
        (
            "duplicate_name",
            "INSERT",
            master_statement_fields("sucursal", "8"),
            {"nombre": "Norte", "ciudad_fk": "Tunja"},
        ),
        (
            "applied",
            "UPDATE",
            master_statement_fields("cliente", "Pasto"),
            {"telefono": "1"},
        ),
        (
            "duplicate_key",
            "INSERT",
            master_statement_fields("ciudad", "Pasto"),
            {"departamento": "Nariño"},
        ),
        (
            "applied",
            "INSERT",
            master_statement_fields("sucursal", "9"),
            {"nombre": "Sur", "ciudad_fk": "Cali"},
        ),
        (
            "applied",
            "UPDATE",
            master_statement_fields("sucursal", "9"),
            {"nombre": "Este"},
        ),
        ("applied", "UPDATE", master_statement_fields("ciudad", "Cali", "Buga"), {}),
        (
            "duplicate_name",
            "UPDATE",
            master_statement_fields("sucursal", "9"),
            {"nombre": "Sur"},
        ),
        (
            "applied",
            "INSERT",
            master_statement_fields("proveedor", None),
            {"nombre": "Acme"},
        ),
        (
            "applied",
            "INSERT",
            master_statement_fields("producto", "p1"),
            {"nombre": "Tea", "proveedor_fk": 1},
        ),
    ]
    customers = [(city, "Ana", None, city) for city in ("Tunja", "Pasto", "Untouched")]
    branches = [(1, "Norte", "Tunja"), (2, "Sur", "Buga")]
    tables = {"cliente": customers, "sucursal": branches, "ciudad": [("Cali", "Valle")]}
    records_by_table = {
        name: [dict(zip(TABLES[name].columns, row)) for row in rows]
        for name, rows in tables.items()
    }
    updated_store = run_script(spark, tmp_path, script, **records_by_table)
    assert_rows_equal(
        updated_store["ciudad"],
        [("Tunja", "Boyaca"), ("Pasto", "Sin definir"), ("Buga", "Valle")],
    )


def count_statements_per_pass(spark, folder, script, **tables):
    """Run a script alongside 100 unrelated statements and return the number of statements each pass reads."""
    counts = []
    original_meet_rows = verdicts._meet_rows

    def record_statement_count(statements_df, stored_df):
        counts.append(statements_df.count())
        return original_meet_rows(statements_df, stored_df)

    unrelated_statements = [
        (
            "applied",
            "INSERT",
            master_statement_fields("cliente", f"x{n}"),
            {"nombre": "Ana", "ciudad_fk": "Cali"},
        )
        for n in range(100)
    ]
    with patch.object(verdicts, "_meet_rows", record_statement_count):
        run_script(
            spark,
            folder,
            unrelated_statements + script,
            ciudad=[{"nombre": "Cali", "departamento": "Valle"}],
            **tables,
        )
    return counts


def test_long_chain_of_key_conflicts_converges_in_two_passes(spark, tmp_path):
    script = [
        (
            "duplicate_key",
            "UPDATE",
            master_statement_fields("cliente", f"c{n + 1}", f"c{n}"),
            {},
        )
        for n in range(200)
    ]
    customers = [{"documento": f"c{n}", "nombre": "Ana"} for n in range(201)]
    assert (
        len(count_statements_per_pass(spark, tmp_path, script, cliente=customers)) == 2
    )


def test_later_passes_read_only_unconverged_statements(spark, tmp_path):
    script = [
        (
            "duplicate_name",
            "UPDATE",
            master_statement_fields("proveedor", str(n + 1)),
            {"nombre": f"n{n}"},
        )
        for n in range(3)
    ]
    suppliers = [{"id": n, "nombre": f"n{n}", "ciudad_fk": "Cali"} for n in range(4)]
    assert count_statements_per_pass(spark, tmp_path, script, proveedor=suppliers) == [
        103,
        103,
        3,
        3,
    ]


def test_repeated_statements_on_hot_key_converge_within_three_passes(spark, tmp_path):
    statement_specs = [
        ("INSERT", master_statement_fields("cliente", "hot"), {"nombre": "Ana"}),
        (
            "INSERT",
            master_statement_fields("cliente", "hot"),
            {"nombre": "Ana", "ciudad_fk": "Never"},
        ),
        ("DELETE", master_statement_fields("cliente", "hot"), {}),
        (
            "INSERT",
            master_statement_fields("producto", "orphan"),
            {"nombre": "Tea", "proveedor_fk": 404},
        ),
        ("UPDATE", master_statement_fields("proveedor", "1"), {"nombre": "Beta"}),
        ("UPDATE", master_statement_fields("proveedor", "2", "3"), {}),
    ]
    queue = [
        statement(seq, *args, **values)
        for seq, (*args, values) in enumerate(statement_specs * 50)
    ]
    suppliers = [{"id": 1, "nombre": "Acme"}, {"id": 2, "nombre": "Beta"}]
    with patch.object(verdicts, "_reassess", wraps=verdicts._reassess) as mock_reassess:
        apply_and_compare(
            spark, tmp_path, {"proveedor": suppliers, "cambio_maestro": queue}
        )
    assert mock_reassess.call_count <= 3


def test_grouping_excludes_converged_isolated_slots(spark):
    stored_df = create_df(
        spark,
        "slot string, tabla string, link_slot string, name string",
        [("a",), ("b",)],
    )
    queue = [(1, "UPDATE", "a"), (2, "UPDATE", "b"), (3, "UPDATE", "c", "d")]
    statements_df = create_df(
        spark, "seq bigint, operacion string, slot string, new_slot string", queue
    )
    groups = dict(
        tuples(
            verdicts._group_related_slots(
                statements_df.selectExpr("*", "seq = 2 AS corrected"), stored_df
            )
        )
    )
    assert groups.keys() == {"b", "c", "d"}
    assert groups["b"] != groups["c"] == groups["d"]


def test_final_states_are_partition_pruned_by_table_for_queue_with_nulls_and_duplicates(
    spark, tmp_path, capsys
):
    queue = [
        statement(
            1,
            "UPDATE",
            master_statement_fields("cliente", "c1", ""),
            telefono=None,
            ciudad_fk="Cali",
        ),
        statement(2, "UPDATE", master_statement_fields("ciudad", "Cali", "Buga")),
        statement(3, "DELETE", master_statement_fields("cliente", None)),
        statement(
            4, "UPDATE", master_statement_fields("cliente", "c2", "c1"), ciudad_fk=None
        ),
    ]
    tables = {
        "cambio_maestro": queue * 2,
        "cliente": [
            {"documento": key, "nombre": "Ana", "telefono": "1"} for key in ("c1", "c2")
        ],
        "venta": [sale(1, cliente_fk="c1"), sale(2), sale(3, cliente_fk="c2")],
    }
    with patch.object(
        Store, "commit", autospec=True, side_effect=Store.commit
    ) as mock_commit:
        _, outcomes = apply_and_compare(spark, tmp_path, tables)
    assert list(outcomes.values()) == ["applied", "applied", "not_found", "applied"]
    mock_commit.call_args.kwargs["replace"]["cliente"].explain("formatted")
    scanned_partitions = re.findall(
        r"PartitionFilters: .*tabla#\d+ = (\w+)", capsys.readouterr().out
    )
    assert sorted(scanned_partitions) == ["ciudad", "ciudad", "cliente", "cliente"]


def test_apply_master_changes_is_idempotent(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        cambio_maestro=[
            statement(
                1, "INSERT", master_statement_fields("sucursal", None), nombre="Norte"
            )
        ],
    )
    updated_store = apply_master_changes(store, store["cambio_maestro"])
    assert tuples(updated_store["sucursal"]) == [(1, "Norte", None)]
    assert collect_store_rows(
        apply_master_changes(updated_store, store["cambio_maestro"])
    ) == collect_store_rows(updated_store)


def can_broadcast_megabytes(session):
    return can_broadcast(session.range(500_000))


def test_queue_passes_use_low_broadcast_threshold(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        cambio_maestro=[
            statement(1, "DELETE", master_statement_fields("cliente", "c1"))
        ],
    )
    with patch.object(
        masters, "settle", side_effect=InterruptedError
    ) as mock_settle, pytest.raises(InterruptedError):
        apply_master_changes(store, store["cambio_maestro"])
    assert [
        can_broadcast_megabytes(df.sparkSession) for df in mock_settle.call_args.args
    ] == [False] * 3
    assert can_broadcast_megabytes(spark)


def test_low_broadcast_session_preserves_config_and_existing_lower_threshold(crowded):
    session = create_low_broadcast_session(crowded)
    assert session.conf.get(MAX_GROUP_ROWS) == "6"
    assert not can_broadcast(session.range(1))


def test_queue_is_not_broadcast_when_writing_tables_or_listing_outcomes(
    spark, tmp_path, capsys
):
    script = [
        (
            "applied",
            "UPDATE",
            master_statement_fields("cliente", "c1"),
            {"nombre": "Eva"},
        )
    ]
    with patch.object(
        masters, "_changed_table", wraps=masters._changed_table
    ) as mock_changed_table:
        updated_store = run_script(
            spark, tmp_path, script, cliente=[{"documento": "c1", "nombre": "Ana"}]
        )
    assert [
        can_broadcast_megabytes(call.args[1].sparkSession)
        for call in mock_changed_table.call_args_list
    ] == [False] * 6
    assert updated_store.spark is spark
    get_statement_outcomes(updated_store, updated_store["cambio_maestro"]).explain()
    assert "Broadcast" not in capsys.readouterr().out
