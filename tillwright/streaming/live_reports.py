"""Reports updated incrementally as sales arrive.

Running totals are held in Spark's state store, and each micro-batch writes only those that changed. Master tables
are read once, at stream start. If they include historical sales, those are used to detect hot join keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.times import truncate_to_day
from tillwright.operators.ranking import greatest_per_group, top_per_group
from tillwright.operators.sets import find_new_rows
from tillwright.operators.skew import lookup_join
from tillwright.operators.timeline import Timeline
from tillwright.plans.reports.attribution import aggregate_sales, get_seller_branches
from tillwright.plans.reports.loyalty import build_supplier_catalogues
from tillwright.schema import SALE, Tables
from tillwright.sources.store import Store
from tillwright.streaming.sink import create_store_writer, create_upsert_writer
from tillwright.workspace import materialize

DAILY_CITY_REVENUE = "daily_city_revenue"
CITY_PRODUCT_UNITS = "city_product_units"
TOP_PRODUCTS = "top_products"
LOYAL_CUSTOMERS = "loyal_customers"
COMPLETED_CATALOGUE_PAGES = "full_catalogue_pages"
LEADERBOARD_SIZE = 3

_PAGE_SIZE = 64
_CITY_PRODUCT_KEY = ["ciudad", "codigo"]


def stream_city_revenue(
    sales: DataFrame, masters: Tables, output: Store
) -> DataStreamWriter:
    """Maintain sales and revenue per branch city and day in ``daily_city_revenue``. Null keys form their own groups."""
    seller_cities = get_seller_branches(masters).select("vendedor_fk", "ciudad")
    totals = aggregate_sales(
        _join_static_table(sales, seller_cities, "vendedor_fk", masters),
        "ciudad",
        truncate_to_day("fecha").alias("day"),
    )
    return create_upsert_writer(
        totals.withColumnRenamed("monto", "monto_total"),
        output,
        DAILY_CITY_REVENUE,
        ["day", "ciudad"],
    )


def stream_top_products(
    sales: DataFrame, masters: Tables, output: Store
) -> DataStreamWriter:
    """Publish each registered city's three best-selling products to ``top_products`` after every micro-batch."""
    seller_cities = lookup_join(
        get_seller_branches(masters),
        masters["ciudad"].selectExpr("nombre AS ciudad"),
        "ciudad",
    )
    product_names = masters["producto"].select("codigo", "nombre")
    totals = (
        _join_static_table(
            sales, seller_cities.select("vendedor_fk", "ciudad"), "vendedor_fk", masters
        )
        .groupBy("ciudad", F.col("producto_fk").alias("codigo"))
        .agg(F.sum("cantidad").alias("total_unidades"))
    )

    def publish_leaderboard(store: Store, updated_totals: DataFrame) -> Store:
        updated_totals = updated_totals.join(product_names, "codigo").select(
            *_CITY_PRODUCT_KEY, "nombre", "total_unidades"
        )
        sort_order = [F.desc_nulls_first("total_unidades"), "codigo"]
        leaderboard = top_per_group(
            _get_leaderboard_candidates(store, updated_totals),
            ["ciudad"],
            sort_order,
            LEADERBOARD_SIZE,
        )
        return store.commit(
            replace={
                TOP_PRODUCTS: leaderboard.select(
                    "ciudad", "position", "codigo", "nombre", "total_unidades"
                )
            },
            append={
                CITY_PRODUCT_UNITS: updated_totals.withColumn(
                    "version", F.lit(store.version)
                )
            },
        )

    return create_store_writer(totals, output, TOP_PRODUCTS, publish_leaderboard)


def stream_loyal_customers(
    sales: DataFrame, masters: Tables, output: Store
) -> DataStreamWriter:
    """Append a customer and supplier to ``loyal_customers`` as soon as the customer has bought the whole catalogue.

    Catalogues are split into pages of 64 products, and the state per customer and page is a bitmask of purchases.
    Repeat purchases are thus merged before the shuffle, and state entries have a fixed size. Bits map to catalogue
    positions, so after products are added or moved the stream must be restarted with a new output store.
    """
    customers = masters["cliente"].select("documento")
    completed_pages = (
        _join_static_table(
            sales.filter(F.isnotnull("cliente_fk")),
            _build_paged_catalogues(masters),
            "producto_fk",
            masters,
        )
        .groupBy(
            F.col("cliente_fk").alias("documento"),
            "proveedor_fk",
            "proveedor",
            "n_productos",
            "page",
        )
        .agg(F.bit_or("bit").alias("bought"))
        .filter(
            f"bit_count(bought) = least({_PAGE_SIZE}, n_productos - page * {_PAGE_SIZE})"
        )
        .drop("bought")
    )

    def append_loyal_customers(store: Store, batch_pages: DataFrame) -> Store:
        customer_supplier_key = ["documento", "proveedor_fk"]
        existing_pages = (
            store[COMPLETED_CATALOGUE_PAGES].join(
                batch_pages, customer_supplier_key, "left_semi"
            )
            if COMPLETED_CATALOGUE_PAGES in store
            else batch_pages.filter("false")
        )
        new_pages = find_new_rows(
            existing_pages, batch_pages, [*customer_supplier_key, "page"]
        )
        completed_catalogues = (
            new_pages.withColumn("is_new", F.lit(True))
            .unionByName(existing_pages, allowMissingColumns=True)
            .groupBy(*customer_supplier_key, "proveedor", "n_productos")
            .agg(F.count("*").alias("n_pages"), F.bool_or("is_new").alias("has_new"))
            .filter(f"has_new AND n_pages * {_PAGE_SIZE} >= n_productos")
            .join(customers, "documento")
            .select("documento", "proveedor", "n_productos")
        )
        return store.commit(
            append={
                COMPLETED_CATALOGUE_PAGES: new_pages,
                LOYAL_CUSTOMERS: completed_catalogues,
            }
        )

    return create_store_writer(
        completed_pages, output, LOYAL_CUSTOMERS, append_loyal_customers
    )


def _build_paged_catalogues(masters: Tables) -> DataFrame:
    products = masters["producto"].select("codigo", "proveedor_fk").dropna()
    indexed_products = (
        Timeline.of(products, ["proveedor_fk"], ["codigo"])
        .look_back(total={"place": F.lit(1)})
        .rows
    )
    paged_products = indexed_products.selectExpr(
        "codigo",
        "proveedor_fk",
        f"place DIV {_PAGE_SIZE} AS page",
        f"shiftleft(1L, int(place % {_PAGE_SIZE})) AS bit",
    )
    return build_supplier_catalogues(paged_products, masters["proveedor"])


def _join_static_table(
    stream_df: DataFrame, static_df: DataFrame, join_key: str, masters: Tables
) -> DataFrame:
    return lookup_join(
        stream_df, materialize(static_df), join_key, keys_like=masters.get(SALE.name)
    )


def _get_leaderboard_candidates(store: Store, updated_totals: DataFrame) -> DataFrame:
    """Return the candidates for the next leaderboard: updated products and those on the current leaderboard.

    Other products can only move up if a ranked product's total drops or becomes non-null (nulls rank first).
    For those cities, totals are reloaded from ``city_product_units``, which holds their full history.
    """
    if TOP_PRODUCTS not in store:
        return updated_totals
    previous_totals = store[TOP_PRODUCTS].drop("position")
    cities_to_reload = (
        updated_totals.join(
            previous_totals.selectExpr(*_CITY_PRODUCT_KEY, "total_unidades AS earlier"),
            _CITY_PRODUCT_KEY,
        )
        .filter(
            "total_unidades < earlier OR (earlier IS NULL AND total_unidades IS NOT NULL)"
        )
        .select("ciudad")
        .distinct()
    )
    if not cities_to_reload.isEmpty():
        history = lookup_join(
            store[CITY_PRODUCT_UNITS],
            materialize(cities_to_reload),
            "ciudad",
            "left_semi",
        )
        reloaded_totals = greatest_per_group(
            history, _CITY_PRODUCT_KEY, ["version"]
        ).drop("version")
        previous_totals = find_new_rows(
            cities_to_reload, previous_totals, ["ciudad"]
        ).unionByName(reloaded_totals)
    return find_new_rows(
        updated_totals, previous_totals, _CITY_PRODUCT_KEY
    ).unionByName(updated_totals)
