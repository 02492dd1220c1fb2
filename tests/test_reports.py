"""Tests for reports on the small log, SQL routines and the accuracy of approximate aggregates."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    create_df,
    sale,
    tuples,
    write_tables,
)
from tillwright.plans.changes.bulk import delete_rows
from tillwright.plans.reports import (
    loyalty,
    publish,
    queries,
    rankings,
    revenue,
    routines,
)
from tillwright.plans.reports.publish import publish_reports
from tillwright.schema import SALE


def test_revenue_is_sorted_descending_and_excludes_unmatched_sales(small_store):
    assert tuples(revenue.revenue_by_city(small_store)) == [("Cali", 85), ("Neiva", 41)]
    assert tuples(revenue.revenue_by_supplier(small_store)) == [
        ("Beta", 272),
        ("Acme", 147),
    ]


def test_rankings_return_top_row_per_group(small_store):
    assert_rows_equal(
        rankings.top_product_by_city(small_store),
        [("Cali", "p1", "p1", 6), ("Neiva", "p3", "p3", 4)],
    )
    assert_rows_equal(
        rankings.top_city_by_supplier(small_store),
        [("Acme", "Cali", 85), ("Beta", "Neiva", 22)],
    )
    # Sellers are grouped by name, so the combined total of the two named Sam outranks Alex.
    assert_rows_equal(
        rankings.top_seller_by_branch(small_store),
        [(1, "Norte", "Sam", 45), (2, "Sur", "Kim", 41)],
    )


def test_loyal_customers_are_sorted_by_supplier_and_name(small_store):
    expected = [("c1", "c1", "Acme"), ("c1", "c1", "Beta"), ("c3", "c3", "Beta")]
    assert tuples(loyalty.loyal_customers(small_store)) == expected


def test_null_total_ranks_first(small_store):
    quantity = F.when(
        (F.col("vendedor_fk") != "v4") & (F.col("producto_fk") != "p2"),
        F.col("cantidad"),
    )
    tables = {
        **small_store,
        "venta": small_store["venta"].withColumn("cantidad", quantity),
    }
    assert tuples(rankings.top_product(tables)) == [("p2", "p2", None)]
    assert tuples(revenue.revenue_by_city(tables)) == [("Neiva", None), ("Cali", 60)]


@pytest.mark.parametrize(
    ("city", "total", "best"),
    [
        ("Neiva", 41, [("p3", "p3", 4)]),
        ("Tunja", 0, []),
        ("neiva", 0, []),
        (None, 0, [("p1", "p1", 7)]),
    ],
)
def test_sql_routines_match_python_api(spark, small_store, city, total, best):
    routines.register_all(spark, small_store)
    literal = repr(city) if city else "NULL"
    assert tuples(revenue.city_revenue(small_store, city)) == [(total,)]
    assert tuples(spark.sql(f"SELECT city_revenue({literal})")) == [(total,)]
    assert tuples(rankings.top_product(small_store, city)) == best
    assert tuples(spark.sql(f"SELECT * FROM top_product({literal})")) == best


def test_top_product_city_argument_is_optional(spark, small_store):
    routines.register_top_product(spark, small_store)
    assert tuples(spark.sql("SELECT * FROM top_product()")) == [("p1", "p1", 7)]


def test_rerun_overwrites_all_reports(spark, small_copy, tmp_path):
    first_run = publish_reports(spark, small_copy.folder, str(tmp_path / "reports"))
    assert tuples(first_run["revenue_by_city"]) == [("Cali", 85), ("Neiva", 41)]
    delete_rows(small_copy, SALE, F.lit(True))
    second_run = publish_reports(spark, small_copy.folder, str(tmp_path / "reports"))
    published_dfs = [
        spark.read.parquet(f"{tmp_path}/reports/{name}") for name in second_run
    ]
    assert [(df.dtypes, df.count()) for df in published_dfs] == [
        (df.dtypes, 0) for df in first_run.values()
    ]
    assert len(published_dfs) == 7


def test_single_scan_totals_separate_key_columns_and_count_nulls_and_duplicates(
    crowded,
):
    priced_sale = sale(
        1, vendedor_fk="x", producto_fk="", cantidad=2, precio_unitario=Decimal(5)
    )
    sales_df = create_df(
        crowded, SALE.ddl, [*[priced_sale] * 7, sale(2, producto_fk="x"), sale(3)]
    )
    (per_seller, hot_sellers), (per_product, hot_products) = (
        publish._compute_totals_by_keys(sales_df, "vendedor_fk", "producto_fk")
    )
    assert_rows_equal(per_seller, [("x", 7, 70), (None, 2, None)])
    assert_rows_equal(per_product, [("", 7, 70), ("x", 1, None), (None, 1, None)])
    assert [
        sales_df.filter(hot_keys.matches()).count()
        for hot_keys in (hot_sellers, hot_products)
    ] == [7, 7]


def test_approx_distinct_customers_are_within_five_percent(spark, any_store):
    exact_sql = """
        SELECT ciudad, period, count(*), count(DISTINCT cliente_fk) FROM (
            SELECT ciudad_fk AS ciudad, cliente_fk,
                unnest([strftime(fecha, '%Y-%m'), strftime(fecha, '%Y'), 'all']) AS period
            FROM venta JOIN vendedor ON documento = vendedor_fk JOIN sucursal ON id = sucursal_fk
            WHERE fecha IS NOT NULL AND cliente_fk IS NOT NULL AND ciudad_fk IS NOT NULL
        ) GROUP BY ALL
    """
    expected = sorted(tuples(run_duckdb_query(any_store, exact_sql)))
    actual = sorted(tuples(queries.approx_city_customers(spark, any_store)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )


def test_quantiles_of_large_amounts_preserve_decimal_precision(spark, tmp_path):
    price = Decimal("99999999.99")
    quantities = [1, 123_456_789, 2**31 - 1]
    sales = [
        sale(units, producto_fk="p", cantidad=units, precio_unitario=price)
        for units in quantities
    ]
    folder = write_tables(
        tmp_path, venta=sales, producto=[{"codigo": "p", "nombre": "p"}]
    )
    actual_df = queries.approx_amount_quantiles(spark, folder).select(
        "min_amount", "p50", "p99"
    )
    assert tuples(actual_df) == [tuple(units * price for units in quantities)]


@pytest.mark.parametrize("sign", [1, -1])
def test_quantile_ranks_are_preserved_when_cents_overflow_int64(spark, tmp_path, sign):
    price = sign * Decimal("99999999.99")
    quantities = range(11 * 10**8, 21 * 10**8, 10**7)
    sales = [
        sale(units, producto_fk="p", cantidad=units, precio_unitario=price)
        for units in quantities
    ]
    folder = write_tables(
        tmp_path, venta=sales, producto=[{"codigo": "p", "nombre": "p"}]
    )
    amounts = sorted(units * price for units in quantities)
    actual_df = queries.approx_amount_quantiles(spark, folder).select(
        "p50", "p90", "p99"
    )
    assert tuples(actual_df) == [(amounts[49], amounts[89], amounts[98])]


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, any_store):
    amounts_by_category = defaultdict(list)
    amounts_sql = """SELECT categoria, cantidad * precio_unitario::DECIMAL(20,2)
        FROM venta JOIN producto ON codigo = producto_fk"""
    for category, amount in tuples(run_duckdb_query(any_store, amounts_sql)):
        if amount is not None:
            amounts_by_category[category].append(amount)
    actual = tuples(queries.approx_amount_quantiles(spark, any_store))
    assert {row[0] for row in actual} == set(amounts_by_category)
    for category, count, min_amount, *estimates, max_amount in actual:
        values = amounts_by_category[category]
        assert (count, min_amount, max_amount) == (
            len(values),
            min(values),
            max(values),
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * count - 1
            )
