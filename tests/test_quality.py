"""Tests for approximate data quality checks and for how findings are reported to the caller."""

from collections import Counter
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    sale,
    count_shuffled_rows,
    create_store,
    tuples,
)
from tillwright.plans.quality import dependencies, queries
from tillwright.plans.quality.constraints import check_stored_values
from tillwright.plans.quality.findings import write_findings
from tillwright.plans.quality.profile import KEY_COLUMNS, estimate_heavy_hitters
from tillwright.plans.quality.sql import DEPENDENCY_STRENGTHS
from tillwright.schema import TEXT, WIDE_LOG


def test_each_constraint_violation_type_is_detected_and_written(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path / "store",
        cliente=[("c1", None, "9" * 21, None), ("c2", "Ana", "9" * 20 + " ", None)],
        venta=[
            sale(1, cantidad=0),
            sale(2, metodo_pago="Efectivo"),
            sale(3, precio_unitario=-1),
        ],
    )
    assert not write_findings(
        "values", check_stored_values(store), tmp_path / "findings"
    ).passed
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/findings/values"),
        [
            ("cliente", "c1", "nombre", "not_null"),
            ("cliente", "c1", "telefono", "type"),
            ("venta", "1", "cantidad", "range"),
            ("venta", "2", "metodo_pago", "enum"),
        ],
    )


def test_valid_store_passes_constraint_checks(small_store):
    assert write_findings("values", check_stored_values(small_store)).passed


def test_fd_discovery_is_exact_when_hashes_collide(spark, odd_store, monkeypatch):
    monkeypatch.setattr(dependencies, "_hash_of", F.length)
    assert_rows_equal(
        queries.fd_discovery(spark, odd_store),
        tuples(run_duckdb_query(odd_store, DEPENDENCY_STRENGTHS)),
    )


def test_fd_discovery_does_not_shuffle_per_row_column_pairs(spark, tmp_path, capsys):
    text_columns = [field.name for field in WIDE_LOG.fields if field.type == TEXT]
    log_rows = [
        sale(sale_id, **dict.fromkeys(text_columns, str(sale_id % 999)))
        for sale_id in range(1000)
    ]
    store = create_store(spark, tmp_path, pos_general=log_rows)
    actual_df = dependencies.discover_functional_dependencies(store["pos_general"])
    assert_rows_equal(
        actual_df, tuples(run_duckdb_query(tmp_path, DEPENDENCY_STRENGTHS))
    )
    assert 0 < count_shuffled_rows(actual_df, capsys) < 60 * len(log_rows)


@pytest.mark.parametrize("hash_of", [F.xxhash64, F.length])
def test_fd_discovery_is_exact_when_most_values_are_rare(
    spark, odd_store, monkeypatch, hash_of
):
    monkeypatch.setattr(dependencies, "_hash_of", hash_of)
    monkeypatch.setattr(dependencies, "_COMMON_VALUES", 2)
    monkeypatch.setattr(dependencies, "_ROWS_PER_TASK", 100)
    assert_rows_equal(
        queries.fd_discovery(spark, odd_store),
        tuples(run_duckdb_query(odd_store, DEPENDENCY_STRENGTHS)),
    )


def test_fd_discovery_scans_twice_regardless_of_columns_with_rare_values(
    spark, odd_store, monkeypatch, capsys
):
    monkeypatch.setattr(dependencies, "_COMMON_VALUES", 2)
    queries.fd_discovery(spark, odd_store).explain("formatted")
    assert capsys.readouterr().out.count("ReadSchema: struct<ranks:") == 2


@pytest.mark.parametrize("size", [0, 1, 40])
def test_fd_discovery_counts_duplicates_and_distinguishes_null_from_empty_string(
    spark, tmp_path, monkeypatch, size
):
    monkeypatch.setattr(dependencies, "_COMMON_VALUES", 1)
    texts = [None, "", " ", "a", "A"]
    log_rows = [
        sale(
            n % 7, banco=texts[n % 5], categoria=texts[n % 4], subcategoria=texts[n % 3]
        )
        for n in range(size)
    ]
    log_rows += [*log_rows[:9], *[{}] * size]

    def compute_expected_stats(lhs, rhs):
        pair_counts = Counter(
            (row[lhs], row.get(rhs)) for row in log_rows if row.get(lhs) is not None
        )
        mode_counts = {
            value: count for (value, _), count in reversed(pair_counts.most_common())
        }
        return (
            lhs,
            rhs,
            pair_counts.total(),
            len(mode_counts),
            pair_counts.total() - sum(mode_counts.values()),
        )

    actual_df = dependencies.discover_functional_dependencies(
        create_store(spark, tmp_path, pos_general=log_rows)["pos_general"]
    )
    assert_rows_equal(
        actual_df,
        [
            compute_expected_stats(lhs, rhs)
            for lhs, rhs in permutations(WIDE_LOG.columns[1:], 2)
        ],
    )


def test_profile_is_exact_except_for_distinct_counts(spark, any_store):
    log_columns = pq.read_table(f"{any_store}/pos_general.parquet").to_pydict()
    actual = tuples(queries.profile_log(spark, any_store))
    assert sorted(row[0] for row in actual) == sorted(log_columns)
    for column, n_rows, n_null, max_length, n_distinct in actual:
        values = log_columns[column]
        expected_max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        assert (n_rows, n_null, max_length) == (
            len(values),
            values.count(None),
            expected_max_length,
        )
        assert n_distinct == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_approx_hot_keys_reports_all_hot_keys_and_no_rare_keys(spark, any_store):
    log_columns = pq.read_table(f"{any_store}/pos_general.parquet").to_pydict()
    actual = tuples(queries.approx_hot_keys(spark, any_store))
    for column in KEY_COLUMNS:
        counts = Counter(value for value in log_columns[column] if value is not None)
        reported = {
            key: (n_rows, n_total)
            for name, key, n_rows, n_total in actual
            if name == column
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(reported)
        for key, (n_rows, n_total) in reported.items():
            assert n_total == counts.total()
            assert counts[key] >= 0.005 * n_total >= abs(n_rows - counts[key])


def test_hot_key_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id < 2000, 'hot', IF(id < 2900, 'warm', string(id))) AS k"
    )
    ((_, key, n_rows, _),) = tuples(estimate_heavy_hitters(df, ["k"]))
    assert (key, n_rows) == ("hot", pytest.approx(2000, abs=200))
