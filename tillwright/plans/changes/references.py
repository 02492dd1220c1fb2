"""Master keys and their foreign key references, identified as in the queue by ``tabla`` and a string ``clave``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.sets import union_all
from tillwright.plans.changes.pending import is_operation
from tillwright.schema import (
    DELETE,
    MASTER_TABLES,
    NORMALISED_TABLES,
    Field,
    Table,
    Tables,
)
from tillwright.sources.store import Store
from tillwright.workspace import materialize

BLOCKED_DELETES = "blocked_deletes"
ROW_KEY_COLUMNS = ["tabla", "clave"]


def get_master_keys(tables: Tables) -> DataFrame:
    """Return ``tabla`` and ``clave`` for every master row."""
    return union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS tabla", f"CAST({table.key.name} AS string) AS clave"
        )
        for table in MASTER_TABLES
    )


def unpivot_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[Field], *passthrough_exprs: str
) -> DataFrame:
    """Unpivot non-null foreign keys into rows of ``fk_column``, ``tabla`` and ``clave`` in a single scan."""
    stack_args = ", ".join(
        f"'{fk.name}', '{fk.parent}', CAST({fk.name} AS string)" for fk in foreign_keys
    )
    return df.selectExpr(
        *passthrough_exprs,
        f"stack({len(foreign_keys)}, {stack_args}) AS (fk_column, tabla, clave)",
    ).dropna(subset="clave")


def count_references(
    tables: Tables, parent_tables: tuple[Table, ...] = MASTER_TABLES
) -> DataFrame:
    """Count referencing rows (``n_rows``) per ``tabla``, ``clave`` and ``child_table``, including orphaned references."""
    parent_names = {parent.name for parent in parent_tables}
    fks_by_child = {
        child.name: [fk for fk in child.links if fk.parent in parent_names]
        for child in NORMALISED_TABLES
    }
    references = union_all(
        unpivot_foreign_keys(tables[name], foreign_keys, f"'{name}' AS child_table")
        for name, foreign_keys in fks_by_child.items()
        if foreign_keys
    )
    return references.groupBy(*ROW_KEY_COLUMNS, "child_table").agg(
        F.count("*").alias("n_rows")
    )


def restrict_delete(store: Store, statements: DataFrame) -> tuple[Store, DataFrame]:
    """Apply the pending deletes of master rows that are unreferenced in the current store (ON DELETE RESTRICT).

    Returns the new store and the outcomes: one row per blocking child table, also written to the
    ``blocked_deletes`` table, and one row with a null child table for each deleted row.
    """
    delete_keys = (
        statements.filter(is_operation(DELETE)).select(*ROW_KEY_COLUMNS).distinct()
    )
    outcomes = materialize(
        get_master_keys(store)
        .join(delete_keys, ROW_KEY_COLUMNS, "left_semi")
        .join(count_references(store), ROW_KEY_COLUMNS, "left")
        .selectExpr(
            "tabla AS table_name",
            "clave AS parent_key",
            "child_table",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )

    def apply_deletes(table: Table) -> DataFrame:
        unreferenced = outcomes.filter(
            (F.col("table_name") == table.name) & (F.col("n_rows") == 0)
        )
        return store[table.name].join(
            unreferenced,
            F.col(table.key.name).cast("string") == F.col("parent_key"),
            "left_anti",
        )

    updated_tables = {table.name: apply_deletes(table) for table in MASTER_TABLES}
    return (
        store.commit(
            replace={
                **updated_tables,
                BLOCKED_DELETES: outcomes.filter(F.col("n_rows") > 0),
            }
        ),
        outcomes,
    )
