"""Constraint checks for the data model. Each check returns all violations."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.rules import violated_rule, violations_array, null_string
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join
from tillwright.plans.changes import pending
from tillwright.schema import (
    AUDIT,
    INSERT,
    LOG_TABLES,
    MASTER_STATEMENTS,
    NORMALISED_TABLES,
    SALE,
    SALE_STATEMENTS,
    TABLES,
    Field,
    Table,
    Tables,
)


def find_constraint_violations(
    df: DataFrame, table: Table, columns: Collection[str]
) -> DataFrame:
    """Return ``table_name``, ``row_key``, ``column_name`` and ``rule`` for each invalid value in ``columns``."""
    rules = [
        (field.name, violated_rule(field, F.col(field.name)))
        for field in table.fields
        if field.name in columns
    ]
    return _list_violations(
        df, table, F.col(table.key.name).cast("string").alias("row_key"), rules
    )


def find_orphaned_rows(
    df: DataFrame, table: Table, foreign_key: Field, parent_tables: Tables
) -> DataFrame:
    """Return ``table_name``, ``row_key``, ``fk_column`` and ``fk_value`` for each unmatched non-null foreign key."""
    parent_keys = parent_tables[foreign_key.parent].selectExpr(
        f"{TABLES[foreign_key.parent].key.name} AS {foreign_key.name}"
    )
    child_rows = df.select(table.key.name, foreign_key.name).filter(
        F.isnotnull(foreign_key.name)
    )
    return lookup_join(
        child_rows, parent_keys, foreign_key.name, "left_anti"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"CAST({table.key.name} AS string) AS row_key",
        f"'{foreign_key.name}' AS fk_column",
        f"CAST({foreign_key.name} AS string) AS fk_value",
    )


def check_stored_values(tables: Tables) -> DataFrame:
    """Return all column rule violations in the logs, the normalised tables and the audit log."""
    existing_tables = [
        table
        for table in (*LOG_TABLES, *NORMALISED_TABLES, AUDIT)
        if table.name in tables
    ]
    return union_all(
        find_constraint_violations(tables[table.name], table, table.columns)
        for table in existing_tables
    )


def check_foreign_keys(tables: Tables) -> DataFrame:
    """Return all stored non-null foreign keys that have no matching parent row."""
    return union_all(
        find_orphaned_rows(tables[table.name], table, fk, tables)
        for table in NORMALISED_TABLES
        for fk in table.links
    )


def check_column_rules(tables: Tables) -> DataFrame:
    """Return all column rule violations in pending inserts and updates, by ``seq`` and ``column_name``."""
    return union_all(
        _list_violations(
            _get_pending_statements(table, tables),
            table,
            F.col("seq"),
            pending.build_constraint_checks(table),
        )
        for table in NORMALISED_TABLES
    ).distinct()


def check_unique(tables: Tables) -> DataFrame:
    """Return the primary and unique keys that would have duplicates after applying all pending inserts."""

    def find_duplicate_keys(
        table: Table, rule: str, key_columns: Collection[str]
    ) -> DataFrame:
        inserts = (
            _get_pending_statements(table, tables)
            .filter(pending.is_operation(INSERT))
            .select("seq", *key_columns)
            .distinct()
        )
        # Statements hold master table keys as strings, so cast the stored keys to match.
        stored_keys = tables[table.name].select(
            *(F.col(name).cast(dtype) for name, dtype in inserts.dtypes[1:])
        )
        value_column, *city_columns = key_columns
        return (
            inserts.unionByName(stored_keys, allowMissingColumns=True)
            .dropna(subset=list(key_columns))
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull("seq")).alias("n_stored"),
            )
            .filter(F.col("n_rows") > 1)
            .select(
                F.lit(table.name).alias("table_name"),
                F.lit(rule).alias("rule"),
                F.col(value_column).cast("string").alias("key_value"),
                (F.col(city_columns[0]) if city_columns else null_string()).alias(
                    "key_city"
                ),
                "n_rows",
                "n_stored",
            )
        )

    pk_violations = [
        find_duplicate_keys(table, "primary", [table.key.name])
        for table in NORMALISED_TABLES
    ]
    return union_all(
        [
            *pk_violations,
            *(
                find_duplicate_keys(table, "unique", table.unique)
                for table in NORMALISED_TABLES
                if table.unique
            ),
        ]
    )


def _get_pending_statements(table: Table, tables: Tables) -> DataFrame:
    return pending.get_table_statements(
        table, tables[SALE_STATEMENTS.name if table is SALE else MASTER_STATEMENTS.name]
    )


def _list_violations(
    df: DataFrame, table: Table, row_id: Column, rules: list[tuple[str, Column]]
) -> DataFrame:
    rule_results = df.select(
        F.lit(table.name).alias("table_name"), row_id, F.inline(violations_array(rules))
    )
    return rule_results.filter(F.isnotnull("rule"))
