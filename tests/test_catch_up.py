"""Test that catch-up stages read the output of earlier stages and that a restart skips completed ones."""

from unittest.mock import patch

import pytest

from tests.small_log import SMALL_LOG
from tests.support import (
    assert_schema_contract,
    assert_rows_equal,
    sale,
    statement,
    tuples,
    write_tables,
)
from tillwright.plans.changes import catch_up, queries


@pytest.fixture
def folder(tmp_path):
    """Write a store where the first delete removes the last reference to customer c2, which only the migration adds."""
    return write_tables(
        tmp_path / "store",
        pos_general=SMALL_LOG,
        venta=[sale(100)],
        auditoria_venta=[{"id": 40, "operacion": "INSERT", "id_venta": 100}],
        cambio_venta=[
            statement(1, "DELETE", {"id_venta": 3}),
            statement(2, "DELETE", {"id_venta": 77}),
        ],
        cambio_maestro=[
            statement(1, "DELETE", {"tabla": "cliente", "clave": "c2"}),
            statement(2, "DELETE", {"tabla": "cliente", "clave": "c1"}),
            statement(
                3, "UPDATE", {"tabla": "producto", "clave": "p1", "clave_nueva": "p0"}
            ),
        ],
    )


def test_reports_and_row_counts_reflect_final_state(spark, folder):
    result_df = queries.catch_up_store(spark, folder)
    assert_schema_contract("catch_up_store", result_df)
    expected = {
        ("revenue_by_city", "Cali", None, 45),
        ("top_product_by_city", "Cali", "p0", 2),
        ("row_count", "cliente", None, 2),
        ("row_count", "venta", None, 9),
        ("row_count", "auditoria_venta", None, 1 + 9 + 1 + 2),
    }
    assert expected <= set(tuples(result_df))


def test_restart_does_not_remigrate_deleted_sale(spark, folder, tmp_path):
    def run_catch_up():
        return catch_up.catch_up_store(
            spark, folder, str(tmp_path / "reports"), "monday"
        )

    with patch.object(
        catch_up, "apply_master_changes", side_effect=OSError
    ), pytest.raises(OSError):
        run_catch_up()
    store = run_catch_up()
    operations = ["INSERT"] * 10 + ["DELETE"] + ["UPDATE"] * 2
    assert_rows_equal(
        store["auditoria_venta"].select("id", "operacion"), enumerate(operations, 40)
    )
    assert tuples(store["cambio_venta_refused"].select("seq", "reason")) == [
        (2, "not_found")
    ]
    assert tuples(store["cambio_maestro_refused"].select("seq", "reason")) == [
        (2, "in_use")
    ]
    assert run_catch_up().version == store.version
