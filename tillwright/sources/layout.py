"""Physical Parquet layout of the tables, which uses data skipping in place of database indexes.

* Sales and audit rows are partitioned by month, so date range reads can prune partitions.
* Each partition is sorted by primary key, so id lookups can use file and page min/max statistics.
* Bloom filters on foreign keys let lookups by customer, seller, product or sale skip row groups.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.times import truncate_to_month
from tillwright.schema import AUDIT, SALE, TABLES
from tillwright.workspace import HIGH_COMPRESSION_CODEC

MONTH_COLUMN = "month"

_LOOKUP_COLUMNS = {SALE.name: [fk.name for fk in SALE.links], AUDIT.name: ["id_venta"]}


def conform_to_schema(name: str, rows: DataFrame) -> DataFrame:
    """Select and cast columns to the schema of table ``name``. Return ``rows`` unchanged for undeclared tables."""
    if name not in TABLES:
        return rows
    return rows.selectExpr(
        *(f"CAST({field.name} AS {field.type})" for field in TABLES[name].fields)
    )


def write_table(name: str, rows: DataFrame, path: str, in_order: bool = False) -> None:
    """Write ``rows`` to a new Parquet folder using the layout of table ``name``.

    Tables partitioned by month are first range-partitioned by month and key, which spreads a skewed month across
    tasks. Set ``in_order`` to skip this shuffle when the input is already ordered, so each task holds few months.
    """
    table = TABLES.get(name)
    if table is None or table.dated_by is None:
        rows.write.parquet(path)
        return
    sort_cols = [MONTH_COLUMN, table.key.name]
    with_month = rows.withColumn(MONTH_COLUMN, truncate_to_month(table.dated_by))
    partitioned = with_month if in_order else with_month.repartitionByRange(*sort_cols)
    option_suffixes = [
        "adaptive.enabled",
        *(f"enabled#{column}" for column in _LOOKUP_COLUMNS[name]),
    ]
    bloom_filter_options = {
        f"parquet.bloom.filter.{suffix}": "true" for suffix in option_suffixes
    }
    writer = partitioned.sortWithinPartitions(*sort_cols).write.options(
        **bloom_filter_options
    )
    writer.partitionBy(MONTH_COLUMN).parquet(path, compression=HIGH_COMPRESSION_CODEC)


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so it can eliminate joins against it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(ddl)
    ]
    return spark.range(0).selectExpr(*null_exprs).filter(F.lit(False))
