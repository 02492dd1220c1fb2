"""Revenue reports by location, supplier, month and payment method."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.money import (
    MONEY_TYPE,
    amount,
    coalesce_zero,
    total,
    sum_or_zero,
)
from tillwright.functions.times import truncate_to_month
from tillwright.operators.numbering import rank_with_running_total
from tillwright.operators.skew import lookup_join
from tillwright.operators.timeline import Timeline
from tillwright.plans.reports.attribution import (
    get_branch_cities,
    sales_rollup_aggregates,
    get_product_suppliers,
    aggregate_sales,
    get_seller_branches,
)
from tillwright.schema import PAYMENT_METHODS, Tables
from tillwright.workspace import materialize


def compute_seller_totals(
    tables: Tables, per_seller: DataFrame | None = None
) -> DataFrame:
    """Return sales and revenue per seller, joined to branch and city. Sellers without a branch are excluded.

    Throughout this module, ``per_seller`` and ``per_product`` are optional precomputed results of
    ``aggregate_sales``, grouped by the corresponding foreign key.
    """
    per_seller = (
        aggregate_sales(tables["venta"], "vendedor_fk")
        if per_seller is None
        else per_seller
    )
    return per_seller.join(get_seller_branches(tables), "vendedor_fk")


def sort_by_measure_desc(report: DataFrame, measure: str) -> DataFrame:
    """Sort by ``measure`` descending, nulls first. A total is null when none of its amounts are known."""
    return report.orderBy(F.desc_nulls_first(measure))


def revenue_by_city(tables: Tables, per_seller: DataFrame | None = None) -> DataFrame:
    """Return revenue per branch city in descending order. Branches with a null city are grouped into one row."""
    per_city = (
        compute_seller_totals(tables, per_seller)
        .groupBy("ciudad")
        .agg(total("monto").alias("monto_total"))
    )
    return sort_by_measure_desc(per_city, "monto_total")


def city_revenue(tables: Tables, city: str | None) -> DataFrame:
    """Return one row with the city's ``total`` revenue, which is 0 if the city is unknown, null or has no sales."""
    return (
        compute_seller_totals(tables)
        .filter(F.col("ciudad") == F.lit(city))
        .agg(sum_or_zero("monto").alias("total"))
    )


def revenue_by_supplier(
    tables: Tables, per_product: DataFrame | None = None
) -> DataFrame:
    """Return revenue per supplier in descending order."""
    per_product = (
        aggregate_sales(tables["venta"], "producto_fk")
        if per_product is None
        else per_product
    )
    with_supplier = per_product.join(get_product_suppliers(tables), "producto_fk")
    return sort_by_measure_desc(
        with_supplier.groupBy("proveedor").agg(total("monto").alias("facturacion")),
        "facturacion",
    )


def payment_mix(tables: Tables) -> DataFrame:
    """Return revenue per branch, pivoted by payment method. Branches without sales show zeros."""
    method_totals = [
        total(F.when(F.col("metodo_pago") == label, F.col("monto"))).alias(name)
        for name, label in PAYMENT_METHODS.items()
    ]
    per_branch = (
        aggregate_sales(tables["venta"], "vendedor_fk", "metodo_pago")
        .join(
            tables["vendedor"].selectExpr(
                "documento AS vendedor_fk", "sucursal_fk AS sucursal_id"
            ),
            "vendedor_fk",
        )
        .groupBy("sucursal_id")
        .agg(*method_totals, total("monto").alias("monto_total"))
    )
    amounts = [
        coalesce_zero(name).alias(name) for name in (*PAYMENT_METHODS, "monto_total")
    ]
    return (
        get_branch_cities(tables)
        .join(per_branch, "sucursal_id", "left")
        .select("sucursal_id", "sucursal", *amounts)
    )


def revenue_rollup(tables: Tables) -> DataFrame:
    """Roll up sale count, distinct customers and revenue by branch, city and province, with a grand total."""
    sales = tables["venta"].select(
        "id_venta", "vendedor_fk", "cliente_fk", "cantidad", "precio_unitario"
    )
    sellers = tables["vendedor"].selectExpr(
        "documento AS vendedor_fk", "sucursal_fk AS sucursal_id"
    )
    locations = lookup_join(
        get_branch_cities(tables),
        tables["ciudad"].withColumnRenamed("nombre", "ciudad"),
        "ciudad",
        "left",
    )
    # Pre-aggregate by branch and customer, because the rollup duplicates its input once per level.
    per_customer = aggregate_sales(
        lookup_join(sales, sellers, "vendedor_fk"), "sucursal_id", "cliente_fk"
    )
    level = (
        F.when(F.grouping("departamento") == 1, "total")
        .when(F.grouping("ciudad") == 1, "province")
        .when(F.grouping("sucursal_id") == 1, "city")
        .otherwise("branch")
    )
    rollup_df = (
        lookup_join(per_customer, locations, "sucursal_id")
        .rollup("departamento", "ciudad", "sucursal_id")
        .agg(
            level.alias("level"),
            F.count_distinct("cliente_fk").alias("n_clientes"),
            *sales_rollup_aggregates()
        )
    )
    # Add a placeholder grand total row, because a rollup of empty input does not produce one.
    grand_total = sales.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_ventas", "n_clientes")
    ]
    return (
        rollup_df.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "departamento", "ciudad", "sucursal_id")
        .agg(*counts, sum_or_zero("monto_total").alias("monto_total"))
    )


def monthly_city_revenue(tables: Tables) -> DataFrame:
    """Return monthly revenue per city, with the year-to-date total and the same month of the prior year.

    Months without sales between a city's first and last sale are filled with zeros.
    """
    per_month = (
        aggregate_sales(
            tables["venta"].filter(F.isnotnull("fecha")),
            "vendedor_fk",
            truncate_to_month("fecha").alias("month"),
        )
        .join(get_seller_branches(tables).filter(F.isnotnull("ciudad")), "vendedor_fk")
        .groupBy("ciudad", "month")
        .agg(*sales_rollup_aggregates())
    )
    city_window = Window.partitionBy("ciudad").orderBy("month")
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month").over(city_window), -1), F.col("month")
    )
    gap_filled = (
        per_month.withColumn("until", fill_end_month)
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(0), F.months_between("until", "month").cast("int"))
            ),
        )
        .select(
            "ciudad",
            F.add_months("month", "offset").alias("month"),
            F.when(F.col("offset") == 0, F.col("n_ventas"))
            .otherwise(0)
            .alias("n_ventas"),
            coalesce_zero(F.when(F.col("offset") == 0, F.col("monto_total"))).alias(
                "monto_total"
            ),
        )
    )
    ytd_window = Window.partitionBy("ciudad", F.year("month")).orderBy("month")
    return gap_filled.withColumns(
        {
            "year_to_date": F.sum("monto_total").over(ytd_window).cast(MONEY_TYPE),
            "year_before": F.lag("monto_total", 12).over(city_window),
        }
    )


def product_revenue_share(tables: Tables) -> DataFrame:
    """Rank all products by revenue, overall and per supplier, with the cumulative share of total revenue."""
    per_product = aggregate_sales(tables["venta"], F.col("producto_fk").alias("codigo"))
    products = tables["producto"].join(per_product, "codigo", "left")
    ranked = materialize(
        rank_with_running_total(
            products.select(
                "codigo", "proveedor_fk", coalesce_zero("monto").alias("facturacion")
            ),
            [F.desc("facturacion"), "codigo"],
            "facturacion",
        )
    )
    grand_total = float(ranked.agg(sum_or_zero("facturacion")).first()[0])
    supplier_timeline = Timeline.of(ranked, ["proveedor_fk"], ["position"]).look_back(
        total={"ahead": F.lit(1)}
    )
    return supplier_timeline.rows.select(
        "codigo",
        "proveedor_fk",
        "facturacion",
        "position",
        (F.col("ahead") + 1).alias("supplier_position"),
        F.col("running_total").cast(MONEY_TYPE),
        F.try_divide(F.col("running_total").cast("double"), F.lit(grand_total)).alias(
            "running_share"
        ),
    )


def province_trade_flows(tables: Tables) -> DataFrame:
    """Aggregate sales and revenue by supplier, branch and customer province. Unmatched keys give a null province."""
    provinces = tables["ciudad"].selectExpr("nombre AS ciudad_fk", "departamento")

    def get_provinces(table: str, key: str) -> DataFrame:
        return lookup_join(
            tables[table].select(key, "ciudad_fk"), provinces, "ciudad_fk"
        ).select(key, "departamento")

    def get_provinces_via_parent(
        table: str, key: str, fk: str, parent: str
    ) -> DataFrame:
        parent_provinces = get_provinces(parent, "id").withColumnRenamed("id", fk)
        return lookup_join(tables[table].select(key, fk), parent_provinces, fk).select(
            key, "departamento"
        )

    province_lookups = {
        "supplier_province": (
            "producto_fk",
            get_provinces_via_parent("producto", "codigo", "proveedor_fk", "proveedor"),
        ),
        "branch_province": (
            "vendedor_fk",
            get_provinces_via_parent(
                "vendedor", "documento", "sucursal_fk", "sucursal"
            ),
        ),
        "customer_province": ("cliente_fk", get_provinces("cliente", "documento")),
    }
    sales = tables["venta"].select(
        "id_venta", "producto_fk", "vendedor_fk", "cliente_fk", amount().alias("monto")
    )
    flows = sales
    for province_col, (fk, lookup_df) in province_lookups.items():
        flows = lookup_join(
            flows, lookup_df.toDF(fk, province_col), fk, "left", keys_like=sales
        ).drop(fk)
    return flows.groupBy(*province_lookups).agg(
        F.count("*").alias("n_ventas"), sum_or_zero("monto").alias("monto_total")
    )
