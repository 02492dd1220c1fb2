"""Lookups by key. For time range lookups, see ``Store.period``."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.skew import lookup_join
from tillwright.plans.changes.references import ROW_KEY_COLUMNS, unpivot_foreign_keys
from tillwright.schema import SALE
from tillwright.workspace import materialize

MAX_PUSHED_KEYS = 1000


def sales_by_key(sales: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Return the sales of the customers, sellers and products identified by ``tabla`` and ``clave``, in one scan.

    A sale appears once per matching foreign key, whose name is in ``fk_column``. Up to ``MAX_PUSHED_KEYS`` keys
    are pushed down as a predicate to the Parquet dictionaries and bloom filters; larger key sets use a semi join.
    """
    keys_df = (
        requested_df.filter(F.col("tabla").isin(*(fk.parent for fk in SALE.links)))
        .select(*ROW_KEY_COLUMNS)
        .dropna()
        .distinct()
    )
    collected_keys = keys_df.take(MAX_PUSHED_KEYS + 1)
    if len(collected_keys) > MAX_PUSHED_KEYS:
        matched_df = lookup_join(
            unpivot_foreign_keys(sales, SALE.links, *SALE.columns),
            materialize(keys_df),
            ROW_KEY_COLUMNS,
            "left_semi",
        )
        return matched_df.select("fk_column", *SALE.columns)
    predicates = {
        fk.name: F.col(fk.name).isin(
            sorted(key for table, key in collected_keys if table == fk.parent)
        )
        for fk in SALE.links
    }
    fk_names = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    return sales.filter(reduce(or_, predicates.values())).select(
        F.explode(fk_names).alias("fk_column"), *SALE.columns
    )


def product_units(sales: DataFrame) -> DataFrame:
    """Sum units and count sales per product code, including null and unknown codes. Reads only two columns."""
    return sales.groupBy("producto_fk").agg(
        F.sum("cantidad").alias("total_unidades"), F.count("*").alias("n_ventas")
    )
