"""Column helpers for adding operator results to DataFrames with arbitrary column names."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitise_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def add_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Append the fields of ``struct_col`` as the columns ``names``, replacing existing columns with those names.

    The struct is expanded by a generator, which blocks filter and projection pushdown. It is therefore
    evaluated once per row, regardless of how often its fields are referenced downstream.
    """
    output_names = {name.lower() for name in names}
    passthrough_cols = [
        named(column) for column in df.columns if column.lower() not in output_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)).alias(*names))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
