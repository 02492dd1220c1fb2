"""Insert missing cities so that customers, suppliers and branches are not rejected for referencing them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.rules import violated_rule, cast_to_field_type
from tillwright.operators.sets import find_new_rows
from tillwright.plans.changes.pending import specifies_column, is_operation
from tillwright.schema import CITY, INSERT, UNDEFINED_PROVINCE, UPDATE, get_child_tables
from tillwright.sources.store import Store


def build_missing_cities(cities_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a city row with an undefined province for each ``ciudad_fk`` in ``rows`` missing from ``cities_df``."""
    referenced_df = rows.selectExpr("ciudad_fk AS nombre").dropna().distinct()
    return find_new_rows(cities_df, referenced_df, ["nombre"]).withColumn(
        "departamento", F.lit(UNDEFINED_PROVINCE)
    )


def get_referenced_cities(statements_df: DataFrame) -> DataFrame:
    """Return the valid ``ciudad_fk`` values in master data statements, even from statements that otherwise fail."""
    city = F.col("ciudad_fk")
    has_city_fk = F.col("tabla").isin(
        *(child.name for child, _ in get_child_tables(CITY))
    )
    sets_valid_city = (
        has_city_fk
        & is_operation(INSERT, UPDATE)
        & specifies_column("ciudad_fk")
        & violated_rule(CITY.key, city).isNull()
    )
    return statements_df.filter(sets_valid_city).select(
        cast_to_field_type(CITY.key, city).alias("ciudad_fk")
    )


def register_cities(store: Store, rows: DataFrame) -> Store:
    """Insert the cities referenced by ``ciudad_fk`` in ``rows`` that are missing from the store."""
    return store.commit(
        append={CITY.name: build_missing_cities(store[CITY.name], rows)}
    )
