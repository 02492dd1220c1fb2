"""Tests for physical plan properties that determine whether a job scales to large tables."""

import json
import subprocess
import sys

import pytest

from tests.support import assert_rows_equal, create_df, tuples
from tillwright.plans.access import queries as access
from tillwright.plans.access import searches, statements
from tillwright.plans.audit import queries as audit
from tillwright.plans.learning import queries as learning
from tillwright.plans.migration import queries as migration
from tillwright.plans.reports import queries as reports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        reports.revenue_by_city,
        reports.city_revenue,
        reports.sql_top_product,
        reports.loyal_customers,
        reports.catalogue_gaps,
        reports.top_city_by_supplier,
        reports.province_trade_flows,
        reports.product_revenue_share,
        migration.dim_supplier,
        audit.audit_gaps,
    ],
)
def test_large_table_plans_avoid_broadcast_cartesian_single_partition_and_python(
    crowded, odd_store, plan_of, query
):
    plan = plan_of(query(crowded, odd_store))
    assert [
        keyword
        for keyword in ("Broadcast", "Cartesian", "SinglePartition", "Python")
        if keyword in plan
    ] == []


def test_product_units_prunes_to_two_columns(spark, odd_store, plan_of):
    assert "ReadSchema: struct<cantidad:int,producto_fk:string>" in plan_of(
        access.product_units(spark, odd_store)
    )


def test_sales_in_period_prunes_month_partitions(spark, odd_store, plan_of):
    plan = plan_of(access.sales_in_period(spark, odd_store))
    (partition_filters,) = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert ">= 2023-11-01" in partition_filters
    assert "<= 2024-01-31" in partition_filters


def test_sales_by_key_scans_once_and_pushes_down_filters(
    spark, small_store, plan_of, monkeypatch
):
    keys_df = create_df(
        spark,
        "tabla string, clave string",
        [("cliente", "c2"), ("cliente", "c3"), ("vendedor", "v3")],
    )
    pushdown_df = searches.sales_by_key(small_store["venta"], keys_df)
    monkeypatch.setattr(searches, "MAX_PUSHED_KEYS", 2)
    joined_df = searches.sales_by_key(small_store["venta"], keys_df)
    assert (
        "PushedFilters: [Or(In(cliente_fk, [c2,c3]),EqualTo(vendedor_fk,v3))]"
        in plan_of(pushdown_df)
    )
    assert [
        plan_of(df).count("metodo_pago:string") for df in (pushdown_df, joined_df)
    ] == [1, 1]
    assert pushdown_df.count() == 5
    assert_rows_equal(joined_df, tuples(pushdown_df))


def test_account_statement_reads_one_partition_and_pushes_down_key_filter(
    small_store, plan_of, tmp_path
):
    accounts = statements.write_accounts(
        small_store["venta"], str(tmp_path / "accounts")
    )
    plan = plan_of(statements.read_account_statement(accounts, "vendedor_fk", "v4"))
    (partition_filters,) = [
        line for line in plan.splitlines() if "PartitionFilters" in line
    ]
    assert "= vendedor_fk" in partition_filters and "(bucket" in partition_filters
    assert "EqualTo(clave,v4)" in plan


def test_jobs_stay_within_sales_scan_limits(sample_data, tmp_path):
    limits = {
        "cascade_key_update": 4,
        "publish_reports": 3,
        "update_sales": 3,
        "sales_by_key": 1,
    }
    command = [
        sys.executable,
        "-m",
        "tests.scan_counts",
        sample_data / "sf0.001",
        tmp_path,
        *limits,
    ]
    scans = json.loads(
        subprocess.run(
            command, capture_output=True, check=True, timeout=900
        ).stdout.splitlines()[-1]
    )
    assert {
        name: 0 < scans[name] <= limit for name, limit in limits.items()
    } == dict.fromkeys(limits, True), scans


def test_top_n_limit_is_applied_before_shuffle(spark, odd_store, plan_of):
    assert "10, Partial" in plan_of(learning.product_recommendations(spark, odd_store))
