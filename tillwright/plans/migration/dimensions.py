"""Derive the rows of each normalised table from a sales log.

Customers, suppliers, sellers and products take all their attributes, including nulls, from their latest log
row, ordered by ``fecha`` descending (nulls last) and then ``id_venta`` descending. Each step pre-aggregates
map-side before shuffling and reads only the columns it needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.numbering import add_row_numbers
from tillwright.operators.ranking import greatest_per_group, least_per_group
from tillwright.operators.skew import lookup_join
from tillwright.schema import FK_TO_LOG_COLUMN, SALE

_RECENCY_COLUMNS = ["fecha", "id_venta"]


def extract_city_province_pairs(log: DataFrame) -> DataFrame:
    """Return the distinct city (``nombre``) and province (``departamento``) pairs of customers and suppliers."""
    pairs = [
        F.struct(
            F.col(f"{role}_ciudad").alias("nombre"),
            F.col(f"{role}_departamento").alias("departamento"),
        )
        for role in ("cliente", "proveedor")
    ]
    return (
        log.select(F.inline(F.array(*pairs))).filter(F.isnotnull("nombre")).distinct()
    )


def cities(log: DataFrame) -> DataFrame:
    """Return one row per city, taking the maximum province so that rows with a null province are ignored."""
    return (
        extract_city_province_pairs(log)
        .groupBy("nombre")
        .agg(F.max("departamento").alias("departamento"))
    )


def customers(log: DataFrame) -> DataFrame:
    """Return each customer with the name, phone and city from their latest sale."""
    return _get_latest_per_key(
        log,
        documento="cliente_documento",
        nombre="cliente_nombre",
        telefono="cliente_telefono",
        ciudad_fk="cliente_ciudad",
    )


def suppliers(log: DataFrame) -> DataFrame:
    """Return the latest record for each supplier, without a surrogate key."""
    return _get_latest_per_key(
        log, nombre="proveedor_nombre", ciudad_fk="proveedor_ciudad"
    )


def branch_votes(log: DataFrame) -> DataFrame:
    """Count sales per branch and customer city as ``votes``, used to infer the branch city that the log lacks."""
    branch_cities = log.selectExpr(
        "vendedor_sucursal AS nombre", "cliente_ciudad AS ciudad_fk"
    ).dropna()
    return branch_cities.groupBy("nombre", "ciudad_fk").agg(F.count("*").alias("votes"))


def branches(city_counts: DataFrame) -> DataFrame:
    """Return each branch, without an id, with its most frequent customer city. Break ties by lowest city name."""
    return least_per_group(
        city_counts, ["nombre"], [-F.col("votes"), "ciudad_fk"]
    ).drop("votes")


def assign_surrogate_keys(df: DataFrame, offset: int = 0) -> DataFrame:
    """Assign sequential ids to suppliers or branches in name order, starting after ``offset``."""
    return add_row_numbers(df, ["nombre"], "id", offset).select(
        "id", "nombre", "ciudad_fk"
    )


def get_seller_assignments(log: DataFrame) -> DataFrame:
    """Return the latest row for each combination of seller and branch name."""
    assignments = log.selectExpr(
        "vendedor_documento AS documento",
        "vendedor_sucursal AS sucursal",
        "vendedor_nombre AS nombre",
        *_RECENCY_COLUMNS,
    )
    return greatest_per_group(
        assignments.filter(F.isnotnull("documento")),
        ["documento", "sucursal"],
        _RECENCY_COLUMNS,
    )


def build_sellers(
    assignments: DataFrame, known_branches: DataFrame, break_ties_by_name: bool = False
) -> DataFrame:
    """Return each seller with the branch id of their latest assignment, or null if that branch is unknown.

    Duplicate branch names resolve to the lowest id. Timestamp ties prefer a known branch, then the lowest
    branch id, or the lowest branch name if ``break_ties_by_name`` is set.
    """
    branch_ids = known_branches.groupBy(F.col("nombre").alias("sucursal")).agg(
        F.min("id").alias("sucursal_fk")
    )
    sort_keys = [
        F.isnull("fecha"),
        F.expr("TIMESTAMP_NTZ '1970-01-01' - fecha"),
        F.isnull("sucursal_fk"),
        F.when(
            F.isnotnull("sucursal_fk"),
            F.col("sucursal" if break_ties_by_name else "sucursal_fk"),
        ),
        F.bitwise_not("id_venta"),
    ]
    latest = least_per_group(
        lookup_join(assignments, branch_ids, "sucursal", "left"),
        ["documento"],
        sort_keys,
    )
    return latest.select("documento", "nombre", "sucursal_fk")


def extract_product_listings(log: DataFrame) -> DataFrame:
    """Return the latest record for each product, with the supplier name as ``proveedor``."""
    return _get_latest_per_key(
        log,
        codigo="producto_codigo",
        nombre="producto_nombre",
        categoria="categoria",
        subcategoria="subcategoria",
        garantia_meses="garantia_meses",
        proveedor="proveedor_nombre",
    )


def build_products(listings: DataFrame, known_suppliers: DataFrame) -> DataFrame:
    """Replace each product's supplier name with the supplier's id."""
    supplier_ids = known_suppliers.groupBy(F.col("nombre").alias("proveedor")).agg(
        F.min("id").alias("proveedor_fk")
    )
    return lookup_join(listings, supplier_ids, "proveedor", "left").drop("proveedor")


def sales(log: DataFrame) -> DataFrame:
    """Map each log row to a sale, preserving its id for one-to-one lineage."""
    return log.selectExpr(
        *(
            f"{FK_TO_LOG_COLUMN.get(column, column)} AS {column}"
            for column in SALE.columns
        )
    )


def _get_latest_per_key(log: DataFrame, **columns: str) -> DataFrame:
    """Return the latest row per non-null key. ``columns`` maps output names to log columns; the first is the key."""
    key = next(iter(columns))
    projected = log.selectExpr(
        *(f"{source} AS {name}" for name, source in columns.items()), *_RECENCY_COLUMNS
    )
    return greatest_per_group(
        projected.filter(F.isnotnull(key)), [key], _RECENCY_COLUMNS
    ).select(*columns)
