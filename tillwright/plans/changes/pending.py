"""Read, validate and track queues of pending single-row statements.

A statement *specifies* the columns listed in its ``columnas``. An insert writes all columns, using defaults for
omitted ones, and an update writes only the specified ones. Rows with the same ``seq`` are the same statement.

Each queue has two ledger tables in the store: ``<queue>_applied`` and ``<queue>_refused``. They are
committed together with the changes, so no statement is ever processed twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.rules import (
    violated_rule,
    cast_to_field_type,
    default_value,
    first_violation,
)
from tillwright.operators.skew import lookup_join
from tillwright.schema import DELETE, INSERT, SALE, TABLES, TEXT, UPDATE, Table, Tables

# Rejection reasons. A column constraint violation is reported as "<column>: <rule>" instead.
DUPLICATE_KEY = "duplicate_key"
DUPLICATE_NAME = "duplicate_name"
IN_USE = "in_use"
NOT_FOUND = "not_found"
UNKNOWN_OPERATION = "unknown_operation"
UNKNOWN_PARENT = "unknown_parent"
UNKNOWN_TABLE = "unknown_table"


def applied_table_name(queue: Table) -> str:
    """Return the name of the table that records the ``seq`` of every applied statement."""
    return f"{queue.name}_applied"


def rejected_table_name(queue: Table) -> str:
    """Return the name of the table that stores every rejected statement in full, with its ``reason``."""
    return f"{queue.name}_refused"


def is_operation(*operations: str) -> Column:
    """Return whether a statement's operation is one of ``operations``."""
    return F.col("operacion").isin(*operations)


def specifies_column(column: str) -> Column:
    """Return whether a statement lists the column in ``columnas``."""
    return F.expr(f"array_contains(columnas, '{column}') IS TRUE")


def writes_column(column: str) -> Column:
    """Return whether a statement sets the column, either to an explicit value or to its default."""
    return is_operation(INSERT) | (is_operation(UPDATE) & specifies_column(column))


def get_unprocessed_statements(
    store: Tables, queue: Table, statements: DataFrame
) -> DataFrame:
    """Return the statements not yet applied or rejected, deduplicated by ``seq``."""
    unprocessed = statements.dropDuplicates(["seq"])
    ledgers = [
        store[name]
        for name in (applied_table_name(queue), rejected_table_name(queue))
        if name in store
    ]
    if ledgers:
        # Statements arrive roughly in order, so this lower bound prunes most ledger files.
        min_seq = statements.agg(F.min("seq")).first()[0]
        for ledger in ledgers:
            unprocessed = unprocessed.join(
                ledger.filter(F.col("seq") >= F.lit(min_seq)), "seq", "left_anti"
            )
    return unprocessed


def get_table_statements(table: Table, statements: DataFrame) -> DataFrame:
    """Return one table's statements using that table's column names, with defaults for omitted columns.

    A master table's key remains a string. The original row is preserved in the ``statement`` struct.
    """
    table_statements = (
        statements if table is SALE else statements.filter(F.col("tabla") == table.name)
    )
    operation_time = F.col("fecha_operacion")
    attribute_columns = [
        F.when(specifies_column(field.name), F.col(field.name))
        .otherwise(default_value(field, operation_time))
        .alias(field.name)
        for field in table.attributes
    ]
    key = F.col("id_venta" if table is SALE else "clave").alias(table.key.name)
    return table_statements.select(
        "seq",
        "operacion",
        "columnas",
        key,
        *attribute_columns,
        F.struct("*").alias("statement"),
    )


def build_constraint_checks(table: Table) -> list[tuple[str, Column]]:
    """Build per-column checks for ``get_table_statements`` output, each yielding the rule a written value violates."""
    rules = [
        (
            field.name,
            F.when(writes_column(field.name), violated_rule(field, F.col(field.name))),
        )
        for field in table.attributes
    ]
    if table.key.type != TEXT:
        return rules
    return [
        (
            table.key.name,
            F.when(
                is_operation(INSERT), violated_rule(table.key, F.col(table.key.name))
            ),
        ),
        *rules,
    ]


def validate_statements(
    table: Table, statements: DataFrame, extra_rules: Sequence[tuple[str, Column]] = ()
) -> DataFrame:
    """Cast ``get_table_statements`` output to storage types and set ``reason`` where a stateless check fails."""
    key = F.col(table.key.name)
    reason = F.coalesce(
        F.when(~is_operation(INSERT, UPDATE, DELETE), UNKNOWN_OPERATION),
        first_violation([*build_constraint_checks(table), *extra_rules]),
        F.when(key.isNull() & ~is_operation(INSERT), NOT_FOUND),
    )
    cast_columns = {
        field.name: cast_to_field_type(field, F.col(field.name))
        for field in table.attributes
    }
    if table.key.type == TEXT:
        cast_columns[table.key.name] = F.when(
            is_operation(INSERT), cast_to_field_type(table.key, key)
        ).otherwise(key)
    return get_table_statements(table, statements).withColumns(
        {"reason": reason, **cast_columns}
    )


def reject_where(statements: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on the statements that match the condition and are not already rejected."""
    return statements.withColumn(
        "reason", F.coalesce("reason", F.when(condition, reason))
    )


def reject_fk_violations(
    statements: DataFrame, table: Table, parent_tables: Tables
) -> DataFrame:
    """Reject the validated statements that write a foreign key with no matching parent row."""
    validated = statements
    for fk in table.links:
        parent_keys = parent_tables[fk.parent].selectExpr(
            f"{TABLES[fk.parent].key.name} AS {fk.name}", "true AS known"
        )
        validated = lookup_join(
            validated, parent_keys, fk.name, "left", keys_like=statements
        )
        violates_fk = writes_column(fk.name) & F.isnotnull(fk.name) & F.isnull("known")
        validated = reject_where(validated, violates_fk, UNKNOWN_PARENT).drop("known")
    return validated


def find_no_op_statements(replayed: DataFrame) -> DataFrame:
    """Return ``seq`` and ``reason`` for replayed statements skipped because of a duplicate or missing key."""
    reason = F.when(is_operation(INSERT), DUPLICATE_KEY).otherwise(NOT_FOUND)
    return replayed.filter(~F.col("applied")).select("seq", reason.alias("reason"))


def build_ledger_entries(
    queue: Table, validated: DataFrame, applied: DataFrame, rejected_on_apply: DataFrame
) -> Tables:
    """Build the rows to append to a queue's two ledger tables.

    ``validated`` holds the output of validation, including failures; ``rejected_on_apply`` holds the ``seq`` and
    ``reason`` of the statements that passed validation but could not be applied.
    """
    invalid = validated.filter(F.isnotnull("reason"))
    rejected = invalid.unionByName(
        validated.drop("reason").join(rejected_on_apply, "seq")
    )
    return {
        applied_table_name(queue): applied,
        rejected_table_name(queue): rejected.select("statement.*", "reason"),
    }
