"""Account statements for a single customer, seller or product, without a full scan of the sales.

Sales are duplicated once per foreign key, partitioned into hash buckets and sorted by key. A lookup reads one
partition and uses file- and page-level min/max statistics to skip unrelated data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.money import MONEY_TYPE, amount, coalesce_zero
from tillwright.operators.timeline import Timeline
from tillwright.schema import SALE

_NUM_BUCKETS = 16
_FK_COLUMNS = [fk.name for fk in SALE.links]


def write_accounts(sales_df: DataFrame, path: str) -> DataFrame:
    """Write each sale once per non-null foreign key to a new folder, and read the result back.

    Rows are range-partitioned by key and sale id, so a hot key is written by as many tasks as it needs.
    """
    fk_structs = [
        F.struct(F.lit(name).alias("fk_column"), F.col(name).alias("clave"))
        for name in _FK_COLUMNS
    ]
    entries_df = sales_df.select(
        "id_venta", "fecha", amount().alias("monto"), F.inline(F.array(*fk_structs))
    )
    entries_df = entries_df.filter(F.isnotnull("clave")).withColumn(
        "bucket", _bucket_id(F.col("clave"))
    )
    order = ["fk_column", "bucket", "clave", "id_venta"]
    entries_df.repartitionByRange(*order).sortWithinPartitions(
        *order
    ).write.partitionBy(*order[:2]).parquet(path)
    return sales_df.sparkSession.read.schema(entries_df.schema).parquet(path)


def read_account_statement(
    accounts_df: DataFrame, fk_column: str, key: str
) -> DataFrame:
    """Return the sales whose ``fk_column`` equals ``key``, from the output of ``write_accounts``.

    ``position`` is the 1-based row number, ordered by timestamp (nulls last) and then by id. ``running_total`` is
    the cumulative amount, treating null amounts as 0.
    """
    if fk_column not in _FK_COLUMNS:
        raise ValueError(
            f"unknown link {fk_column!r}; choose from {', '.join(_FK_COLUMNS)}"
        )
    matches_key = (
        (F.col("fk_column") == fk_column)
        & (F.col("bucket") == _bucket_id(F.lit(key)))
        & (F.col("clave") == key)
    )
    entries_df = accounts_df.filter(matches_key).select(
        "fk_column", "id_venta", "fecha", "monto", F.isnull("fecha").alias("undated")
    )
    timeline = Timeline.of(entries_df, ["fk_column"], ["undated", "fecha", "id_venta"])
    return timeline.look_back(
        total={"n_before": F.lit(1), "total_before": F.col("monto")}
    ).rows.select(
        "fk_column",
        "id_venta",
        "fecha",
        "monto",
        (F.col("n_before") + 1).alias("position"),
        (F.col("total_before") + coalesce_zero("monto"))
        .cast(MONEY_TYPE)
        .alias("running_total"),
    )


def _bucket_id(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(_NUM_BUCKETS))
