"""Denormalise the tables back into the log schemas and measure round-trip data loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.errors import verify_equal
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join
from tillwright.plans.migration import dimensions
from tillwright.plans.migration.migrate import derive_master_tables
from tillwright.schema import FK_TO_LOG_COLUMN, NARROW_LOG, SALE, WIDE_LOG, Tables
from tillwright.sources.store import Store
from tillwright.workspace import materialize, new_work_folder


def rebuild_wide_log(tables: Tables) -> DataFrame:
    """Denormalise all sales into the 22 wide log columns. Null or unmatched foreign keys yield null attributes."""
    sales = tables["venta"].withColumnsRenamed(FK_TO_LOG_COLUMN)
    wide_df = sales
    for join_key, lookup in _build_dimension_lookups(tables).items():
        wide_df = lookup_join(wide_df, lookup, join_key, "left", keys_like=sales)
    return wide_df.select(*WIDE_LOG.columns)


def to_narrow_log(wide_log: DataFrame) -> DataFrame:
    """Select the seven narrow log columns from the wide log."""
    return wide_log.select(*NARROW_LOG.columns)


def lossless_check(log: DataFrame) -> DataFrame:
    """Return ``n_diff`` per log column: the number of rows whose value would change in a migration round trip.

    Log rows with identical customer, seller or product attributes are pre-aggregated before the join, so the
    full log is never shuffled. Raises ``VerificationFailed`` if the join changes the number of sales.
    """
    spark = log.sparkSession
    master_tables = derive_master_tables(
        log,
        Store.create(spark, new_work_folder(spark, "empty")),
        dimensions.branch_votes(log),
    )
    comparisons = [_compare_sales(log)]
    for join_key, lookup in _build_dimension_lookups(master_tables).items():
        columns = [column for column in lookup.columns if column != join_key]
        logged = (
            log.groupBy(join_key, *columns)
            .count()
            .select(join_key, "count", F.struct(*columns).alias("logged"))
        )
        rebuilt = lookup.select(join_key, F.struct(*columns).alias("rebuilt"))
        comparisons.append(
            _count_differences(
                lookup_join(logged, rebuilt, join_key, "left", keys_like=log), columns
            )
        )

    differences = materialize(union_all(comparisons))
    n_sales = log.count()
    for n_rebuilt in differences.agg(F.min("n_rows"), F.max("n_rows")).first():
        verify_equal("sales after joining back", n_sales, n_rebuilt)
    return differences.drop("n_rows")


def _compare_sales(log: DataFrame) -> DataFrame:
    """Count the values changed by casting to the sale table's types. These columns need no join."""
    column_types = {
        FK_TO_LOG_COLUMN.get(field.name, field.name): field.type
        for field in SALE.attributes
    }
    cast_columns = [
        F.col(column).cast(type_name).alias(column)
        for column, type_name in column_types.items()
    ]
    pairs = log.select(
        F.lit(1).alias("count"),
        F.struct(*column_types).alias("logged"),
        F.struct(*cast_columns).alias("rebuilt"),
    )
    return _count_differences(pairs, list(column_types))


def _count_differences(pairs: DataFrame, columns: list[str]) -> DataFrame:
    diff_exprs = [
        f"coalesce(sum(IF(logged.{name} <=> rebuilt.{name}, 0, count)), 0) AS {name}"
        for name in columns
    ]
    counts = pairs.selectExpr("coalesce(sum(count), 0) AS n_rows", *diff_exprs)
    return counts.unpivot("n_rows", columns, "column_name", "n_diff")


def _build_dimension_lookups(tables: Tables) -> dict[str, DataFrame]:
    """Build a denormalised lookup for each of a sale's three foreign keys, using the log's column names."""

    def with_province(df: DataFrame, prefix: str) -> DataFrame:
        provinces = tables["ciudad"].selectExpr(
            f"nombre AS {prefix}_ciudad", f"departamento AS {prefix}_departamento"
        )
        return lookup_join(df, provinces, f"{prefix}_ciudad", "left")

    customers = tables["cliente"].selectExpr(
        "documento AS cliente_documento",
        "nombre AS cliente_nombre",
        "telefono AS cliente_telefono",
        "ciudad_fk AS cliente_ciudad",
    )
    sellers = tables["vendedor"].withColumnsRenamed(
        {"documento": "vendedor_documento", "nombre": "vendedor_nombre"}
    )
    branches = tables["sucursal"].selectExpr(
        "id AS sucursal_fk", "nombre AS vendedor_sucursal"
    )
    products = tables["producto"].withColumnsRenamed(
        {"codigo": "producto_codigo", "nombre": "producto_nombre"}
    )
    suppliers = tables["proveedor"].selectExpr(
        "id AS proveedor_fk",
        "nombre AS proveedor_nombre",
        "ciudad_fk AS proveedor_ciudad",
    )
    suppliers_with_province = with_province(suppliers, "proveedor")
    return {
        "vendedor_documento": lookup_join(
            sellers, branches, "sucursal_fk", "left"
        ).drop("sucursal_fk"),
        "cliente_documento": with_province(customers, "cliente"),
        "producto_codigo": lookup_join(
            products, suppliers_with_province, "proveedor_fk", "left"
        ).drop("proveedor_fk"),
    }
