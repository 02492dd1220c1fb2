"""Tests that changes to a sales table too large to broadcast shuffle only a few of the unchanged rows."""

from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import (
    STAMP,
    assert_rows_equal,
    create_df,
    sale,
    count_shuffled_rows,
    statement,
    create_store,
    tuples,
)
from tillwright import Store
from tillwright.operators.sets import (
    find_new_rows_range_partitioned,
    split_by_bloom_filter,
)
from tillwright.plans.changes.keys import to_single_step_hops, remap_sale_foreign_keys
from tillwright.plans.changes.rewriting import merge_changed_sales
from tillwright.plans.changes.sales import apply_sale_changes
from tillwright.plans.migration.migrate import migrate
from tillwright.schema import SALE, WIDE_LOG
from tillwright.sources.store import FileRewrite

N_SALES = 3000


@pytest.fixture(scope="module")
def tight(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "480")
    return session


@pytest.fixture
def laid_out(tight, tmp_path):
    sales = [
        sale(n, fecha=datetime(2024, n % 3 + 1, 1), cliente_fk=f"c{n}", cantidad=1)
        for n in range(N_SALES)
    ]
    unpartitioned_store = create_store(tight, tmp_path, venta=sales)
    return unpartitioned_store.commit(replace={"venta": unpartitioned_store["venta"]})


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(tight):
    df = create_df(
        tight, "key bigint", [(None,), (7,), *((key,) for key in range(1000))]
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, create_df(tight, "key int", [(7,), (7,), (None,), (-1,)]), ["key"]
    )
    assert_rows_equal(candidates_df.union(unmatched_df), tuples(df))
    assert unmatched_df.filter("key = 7 OR key IS NULL").isEmpty()
    assert candidates_df.count() < 20


def test_new_rows_are_found_and_sorted_in_one_shuffle(crowded, capsys):
    existing_df = create_df(crowded, "key bigint", [(1,), (1,), (None,), (9,)])
    candidates_df = create_df(
        crowded, "key bigint, value int", [(3, 0), (1, 1), (None, 2), (2, 3), (2, 3)]
    )
    new_df = find_new_rows_range_partitioned(
        existing_df, candidates_df, ["key"]
    ).orderBy("key")
    assert tuples(new_df) == [(None, 2), (2, 3), (2, 3), (3, 0)]
    assert count_shuffled_rows(new_df, capsys) == 8


def test_foreign_key_remap_avoids_shuffling_unchanged_sales(tight, laid_out, capsys):
    new_keys = [("cliente", f"c{n}", f"d{n}") for n in range(50)]
    mapping_df = create_df(
        tight, "tabla string, clave string, clave_nueva string", new_keys
    )
    rewrite = remap_sale_foreign_keys(
        laid_out, to_single_step_hops(mapping_df, STAMP)
    ).rewrite
    assert len(tuples(rewrite.rows)) == N_SALES
    assert rewrite.in_order and count_shuffled_rows(rewrite.rows, capsys) < N_SALES / 4
    foreign_keys_df = laid_out.commit(rewrite={"venta": rewrite})["venta"].select(
        "id_venta", "cliente_fk"
    )
    assert_rows_equal(
        foreign_keys_df, [(n, f"d{n}" if n < 50 else f"c{n}") for n in range(N_SALES)]
    )


def test_dml_statements_avoid_shuffling_unchanged_sales(tight, laid_out, tmp_path):
    june = datetime(2024, 6, 1)
    statement_rows = [
        statement(1, "UPDATE", {"id_venta": 5}, fecha=june),
        statement(2, "DELETE", {"id_venta": 0}),
    ]
    statements_df = create_store(
        tight, tmp_path / "queue", cambio_venta=statement_rows
    )["cambio_venta"]
    with patch.object(
        Store, "commit", autospec=True, side_effect=Store.commit
    ) as commit_spy:
        updated_store = apply_sale_changes(laid_out, statements_df)
    assert commit_spy.call_args.kwargs["rewrite"]["venta"].in_order
    assert_rows_equal(
        updated_store["venta"].select("id_venta"), [(n,) for n in range(1, N_SALES)]
    )
    assert tuples(updated_store.period("venta", june, None).select("id_venta")) == [
        (5,)
    ]


@pytest.mark.parametrize(("last_changed", "n_scans"), [(4, 1), (200, 2)])
def test_merge_scans_once_for_few_changes_and_handles_null_and_duplicate_ids(
    tight, tmp_path, capsys, last_changed, n_scans
):
    sales = [sale(n, cantidad=1) for n in (None, None, 0, 1, *range(N_SALES))]
    affected = FileRewrite(
        [], create_store(tight, tmp_path, venta=sales)["venta"], in_order=True
    )
    changed_ids = [None, -1, *range(1, last_changed + 1)]
    changes_df = create_df(
        tight, SALE.ddl, [sale(n, cantidad=2) for n in changed_ids]
    ).withColumn("deleted", F.expr("id_venta <=> 3"))
    merged_df = merge_changed_sales(affected, changes_df).rows
    merged_df.explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema") == n_scans
    unchanged = [(n, 1) for n in (0, 0, *range(last_changed + 1, N_SALES))]
    assert_rows_equal(
        merged_df.select("id_venta", "cantidad"),
        [*unchanged, *((n, 2) for n in changed_ids if n != 3)],
    )


def test_large_log_migration_inserts_and_audits_only_new_sales(tight, laid_out):
    new_ids = range(N_SALES, N_SALES + 500)
    log_df = create_df(
        tight,
        WIDE_LOG.ddl,
        [sale(n, cantidad=2) for n in (*reversed(new_ids), *range(500))],
    )
    migrated_store = migrate(log_df, laid_out, STAMP)
    expected_quantities = [(n, 2 if n in new_ids else 1) for n in range(new_ids.stop)]
    assert_rows_equal(
        migrated_store["venta"].select("id_venta", "cantidad"), expected_quantities
    )
    assert_rows_equal(
        migrated_store["auditoria_venta"].select("id", "id_venta"),
        enumerate(new_ids, 1),
    )
