"""Helpers for building small test tables and comparing results."""

import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwright import Store
from tillwright.plans.audit.recording import AuditStamp
from tillwright.schema import NARROW_LOG, TABLES

STAMP = AuditStamp("tester", datetime(2025, 3, 9, 2, 30, 0, 123456))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,3)": pa.decimal128(14, 3),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def arrow_table(ddl, rows):
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns become null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, ddl, rows):
    return spark.createDataFrame(arrow_table(ddl, rows), ddl)


def write_tables(folder, **tables):
    """Write the tables to ``folder`` as plain Parquet files. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in TABLES.keys() - {NARROW_LOG.name}:
        pq.write_table(
            arrow_table(TABLES[name].ddl, tables.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def create_store(spark, folder, **tables):
    return Store.open(spark, write_tables(folder, **tables))


def sale(id_venta, **values):
    return {"id_venta": id_venta, "metodo_pago": "efectivo", **values}


def statement(seq, operacion, target, **values):
    """Build a pending statement. ``target`` holds the columns that identify the affected row."""
    return {
        "seq": seq,
        "operacion": operacion,
        "columnas": list(values),
        **target,
        **values,
    }


def tuples(data):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(
        zip(*(map(_comparable, column.to_pylist()) for column in table.columns))
    )


def assert_rows_equal(actual, expected):
    """Assert that the rows match, including duplicate counts but ignoring order."""
    actual_counts = Counter(tuples(actual))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def run_duckdb_query(folder, sql):
    with duckdb.connect() as connection:
        for name in TABLES.keys() - {NARROW_LOG.name}:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_schema_contract(query_name, df):
    """A query whose result other systems read keeps the columns and types in ``result_columns.txt``."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    expected_schemas = dict(line.split(": ") for line in lines)
    if query_name in expected_schemas:
        assert ", ".join(map(" ".join, df.dtypes)) == expected_schemas[query_name]


def count_shuffled_rows(executed_df, capsys):
    """Return the shuffled row count from the final plan of a DataFrame that has already been collected."""
    executed_df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
            ),
        )
    )


def collect_store_rows(store):
    return {name: Counter(tuples(df)) for name, df in store.items()}


def _comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value
