"""Compare every query with an exact result to its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_schema_contract,
    assert_rows_equal,
    run_duckdb_query,
    tuples,
)
from tillwright.plans.access import queries as access
from tillwright.plans.access import sql as access_sql
from tillwright.plans.audit import queries as audit
from tillwright.plans.audit import sql as audit_sql
from tillwright.plans.changes import queries as changes
from tillwright.plans.changes import sql as changes_sql
from tillwright.plans.learning import queries as learning
from tillwright.plans.learning import sql as learning_sql
from tillwright.plans.loading import queries as loading
from tillwright.plans.loading import sql as loading_sql
from tillwright.plans.migration import queries as migration
from tillwright.plans.migration import sql as migration_sql
from tillwright.plans.quality import queries as quality
from tillwright.plans.quality import sql as quality_sql
from tillwright.plans.reports import queries as reports
from tillwright.plans.reports import sql as reports_sql
from tillwright.streaming import queries as streaming
from tillwright.streaming import sql as streaming_sql

REFERENCE_SQL = {
    loading.bootstrap_store: loading_sql.BOOTSTRAPPED_COUNTS,
    loading.load_pos_script: loading_sql.SCRIPT_WIDE_LOG,
    loading.load_pos_short: loading_sql.SCRIPT_NARROW_LOG,
    loading.load_pos_csv: loading_sql.CSV_WIDE_LOG,
    loading.load_pos_json: loading_sql.JSON_WIDE_LOG,
    loading.load_rejects: loading_sql.REJECTED_LINES,
    loading.export_round_trip: loading_sql.RESTORED_SALES,
    migration.migrate: migration_sql.MIGRATED_KEYS,
    migration.migrate_incremental: migration_sql.ADDED_KEYS,
    migration.log_to_city_revenue: migration_sql.LOGGED_CITY_REVENUE,
    migration.dim_city: migration_sql.CITIES,
    migration.dim_customer: migration_sql.CUSTOMERS,
    migration.dim_supplier: migration_sql.SUPPLIERS,
    migration.dim_branch: migration_sql.BRANCHES,
    migration.dim_seller: migration_sql.SELLERS,
    migration.dim_product: migration_sql.PRODUCTS,
    migration.fact_sales: migration_sql.MERGED_SALES,
    migration.refresh_customers: migration_sql.REFRESHED_CUSTOMERS,
    migration.repair_provinces: migration_sql.REPAIRED_PROVINCES,
    migration.customer_history: migration_sql.CUSTOMER_HISTORY,
    migration.rebuild_wide_log: migration_sql.REBUILT_WIDE_LOG,
    migration.pos_short: migration_sql.NARROWED_LOG,
    migration.lossless_check: migration_sql.LOST_VALUES,
    reports.publish_reports: reports_sql.REPORT_DIGEST,
    reports.revenue_by_city: reports_sql.REVENUE_BY_CITY,
    reports.city_revenue: reports_sql.CITY_REVENUE,
    reports.revenue_by_supplier: reports_sql.REVENUE_BY_SUPPLIER,
    reports.top_product: reports_sql.TOP_PRODUCT,
    reports.top_product_by_city: reports_sql.TOP_PRODUCT_BY_CITY,
    reports.sql_top_product: reports_sql.TOP_PRODUCT_BY_CITY,
    reports.loyal_customers: reports_sql.LOYAL_CUSTOMERS,
    reports.catalogue_gaps: reports_sql.CATALOGUE_GAPS,
    reports.top_city_by_supplier: reports_sql.TOP_CITY_BY_SUPPLIER,
    reports.top_seller_by_branch: reports_sql.TOP_SELLER_BY_BRANCH,
    reports.revenue_rollup: reports_sql.REVENUE_ROLLUP,
    reports.monthly_city_revenue: reports_sql.MONTHLY_CITY_REVENUE,
    reports.payment_mix: reports_sql.PAYMENT_MIX,
    reports.product_revenue_share: reports_sql.PRODUCT_REVENUE_SHARE,
    reports.province_trade_flows: reports_sql.PROVINCE_TRADE_FLOWS,
    reports.unattributed_revenue: reports_sql.UNATTRIBUTED_REVENUE,
    reports.revenue_attribution_shift: reports_sql.REVENUE_ATTRIBUTION_SHIFT,
    reports.warranties_in_force: reports_sql.WARRANTIES_IN_FORCE,
    changes.apply_sale_changes: changes_sql.CHANGED_SALES,
    changes.audit_sales: changes_sql.NEW_AUDIT_ROWS,
    changes.apply_customer_changes: changes_sql.CHANGED_CUSTOMERS,
    changes.insert_products: changes_sql.PRODUCTS_AFTER_INSERTS,
    changes.register_cities: changes_sql.REGISTERED_CITIES,
    changes.cascade_key_update: changes_sql.REMAPPED_FOREIGN_KEYS,
    changes.resolve_key_chains: changes_sql.KEY_CHAINS,
    changes.restrict_delete: changes_sql.DELETE_OUTCOMES,
    changes.merge_duplicate_customers: changes_sql.MERGED_CUSTOMERS,
    changes.update_sales: changes_sql.TRIMMED_BANKS,
    changes.delete_sales: changes_sql.PURGED_SALES,
    changes.demo_mutations: changes_sql.SAMPLE_CHANGE_SUMMARY,
    access.write_tables: access_sql.ROWS_PER_MONTH,
    access.sales_in_period: access_sql.SALES_IN_PERIOD,
    access.sales_by_key: access_sql.SALES_OF_KEYS_PENDING_DELETE,
    access.account_statement: access_sql.ACCOUNT_STATEMENTS,
    access.product_units: access_sql.PRODUCT_UNITS,
    quality.check_column_rules: quality_sql.PENDING_CONSTRAINT_VIOLATIONS,
    quality.check_stored_values: quality_sql.STORED_CONSTRAINT_VIOLATIONS,
    quality.check_unique: quality_sql.DUPLICATE_KEYS,
    quality.check_foreign_keys: quality_sql.ORPHANED_FOREIGN_KEYS,
    quality.reconcile_counts: quality_sql.RECONCILED_COUNTS,
    quality.reconcile_sales: quality_sql.RECONCILED_SALES,
    quality.fd_violations: quality_sql.DEPENDENCY_VIOLATIONS,
    quality.fd_discovery: quality_sql.DEPENDENCY_STRENGTHS,
    quality.duplicate_sales: quality_sql.DUPLICATE_SALES,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.duplicate_customer_groups: quality_sql.CUSTOMER_GROUPS,
    quality.city_spellings: quality_sql.CITY_SPELLINGS,
    audit.latest_audit: audit_sql.LATEST_AUDIT,
    audit.audit_history: audit_sql.EDITED_SALES_AUDIT_TRAILS,
    audit.audit_field_changes: audit_sql.FIELD_CHANGES,
    audit.audit_gaps: audit_sql.AUDIT_GAPS,
    audit.sales_as_of: audit_sql.SALES_AS_OF,
    audit.recover_deleted_sales: audit_sql.DELETED_SALES,
    learning.frequent_product_sets: learning_sql.FREQUENT_ITEMSETS,
    streaming.stream_audit: changes_sql.APPLIED_SALE_STATEMENTS,
    streaming.stream_register_cities: changes_sql.REGISTERED_CITIES,
    streaming.stream_city_revenue: streaming_sql.DAILY_CITY_REVENUE,
    streaming.stream_top_products: streaming_sql.TOP_PRODUCTS,
    streaming.stream_loyal_customers: streaming_sql.COMPLETED_CATALOGUES,
    streaming.stream_sale_replica: streaming_sql.SALE_REPLICA,
    streaming.stream_revenue_changes: streaming_sql.DAILY_USER_CHANGES,
}


@pytest.fixture(scope="module")
def stores(spark, crowded, sample_store, odd_store, empty_store):
    """Pair each store folder with its own Spark session. The edge-case data exercises the large-table code paths."""
    return {
        "sample": (spark, sample_store),
        "odd": (crowded, odd_store),
        "empty": (spark.newSession(), empty_store),
    }


@pytest.fixture(scope="module")
def results(request, stores):
    """Submit the selected cases to a thread pool up front, since a single query leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["store"]): pool.submit(
            _run, case["query"], *stores[case["store"]]
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


def _run(query, session, folder):
    df = query(session, folder)
    assert_schema_contract(query.__name__, df)
    return df.toArrow()


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("store", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, stores, query, store):
    _, folder = stores[store]
    actual = results[query, store].result()
    expected = run_duckdb_query(folder, REFERENCE_SQL[query])
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, tuples(expected))
