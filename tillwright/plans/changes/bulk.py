"""Bulk insert, update and delete on any normalised table.

Each operation is atomic: it either commits in full or raises ``ConstraintViolation`` and writes nothing. Missing
cities are inserted and changed sales are audited in the same commit. The table is scanned once for matches. Only
files that contain a matching row are rewritten, without a shuffle if they already have the target layout.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.errors import raise_on_violations
from tillwright.functions.rules import cast_to_field_type, default_value
from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators.numbering import highest_id, add_row_numbers
from tillwright.operators.sets import union_all
from tillwright.plans.audit import recording
from tillwright.plans.audit.recording import AuditStamp
from tillwright.plans.changes.cities import build_missing_cities
from tillwright.plans.changes.references import count_references
from tillwright.plans.changes.sales import get_max_sale_id
from tillwright.plans.quality.constraints import (
    find_constraint_violations,
    find_orphaned_rows,
)
from tillwright.schema import AUDIT, CITY, ID, SALE, Table, Tables
from tillwright.sources.store import Store
from tillwright.workspace import materialize


def apply_defaults(df: DataFrame, table: Table, stamp: AuditStamp) -> DataFrame:
    """Add the non-key columns missing from ``df`` with their defaults. Nulls in existing columns are preserved."""
    missing_fields = [
        field for field in table.attributes if field.name not in df.columns
    ]
    return df.withColumns(
        {
            field.name: default_value(field, timestamp_ntz_literal(stamp.time))
            for field in missing_fields
        }
    )


def insert_rows(
    store: Store, table: Table, df: DataFrame, stamp: AuditStamp | None = None
) -> Store:
    """Insert rows. Omitted columns get their defaults, and omitted ids auto-increment from the current maximum."""
    _check_columns(table, df.columns, table.columns)
    stamp = stamp or AuditStamp.now(store.spark)
    df = apply_defaults(df, table, stamp)
    if table.key.type == ID and table.key.name not in df.columns:
        max_id = (
            get_max_sale_id(store)
            if table is SALE
            else highest_id(store[table.name].select("id"))
        )
        df = add_row_numbers(df, table.columns[1:], table.key.name, after=max_id)
    else:
        df = materialize(df)

    inserted_df = df.select(
        *(
            cast_to_field_type(field, F.col(field.name)).alias(field.name)
            for field in table.fields
        )
    )
    unique_keys = [[table.key.name], *([table.unique] if table.unique else [])]
    violations = [
        find_constraint_violations(df, table, table.columns),
        *_find_fk_violations(store, table, inserted_df, table.columns),
        *(
            _find_unique_violations(table, store[table.name], inserted_df, key)
            for key in unique_keys
        ),
    ]
    raise_on_violations(union_all(violations), f"insert into {table.name}")
    side_effects = _build_side_effect_rows(
        store,
        table,
        inserted_df,
        lambda: recording.build_insert_changes(inserted_df, stamp),
    )
    return store.commit(append={table.name: inserted_df, **side_effects})


def update_rows(
    store: Store,
    table: Table,
    condition: Column,
    values: Mapping[str, Column],
    stamp: AuditStamp | None = None,
) -> Store:
    """Update non-key columns of matching rows. Expressions are evaluated on the old row and must be deterministic.

    Every matched sale is audited, even if its values do not change.
    """
    _check_columns(table, values, table.columns[1:])
    # An untyped (void) null cannot be written, so cast it to the target column's type.
    dtypes = dict(store[table.name].withColumns(dict(values)).dtypes)
    staged_cols = {
        f"given_{name}": (
            value.cast(table.types[name]) if dtypes[name] == "void" else value
        )
        for name, value in values.items()
    }
    matched_df = materialize(
        store.with_files(table.name).filter(condition).withColumns(staged_cols)
    )
    affected = store.files_of(table.name, matched_df)
    if not affected.files:
        return store

    fields = [field for field in table.attributes if field.name in values]
    is_match = F.coalesce(condition, F.lit(False))
    staged_df = matched_df.withColumns(
        {
            "before": F.struct(*table.columns[1:]),
            **dict(zip(values, map(F.col, staged_cols))),
        }
    )
    updated_df = staged_df.withColumns(
        {field.name: cast_to_field_type(field, F.col(field.name)) for field in fields}
    )
    violations = [
        find_constraint_violations(staged_df, table, values),
        *_find_fk_violations(store, table, updated_df, values),
    ]
    if set(table.unique) & set(values):
        violations.append(
            _find_unique_violations(
                table, store[table.name].filter(~is_match), updated_df, table.unique
            )
        )
    raise_on_violations(union_all(violations), f"update of {table.name}")

    side_effects = _build_side_effect_rows(
        store,
        table,
        updated_df,
        lambda: recording.build_update_changes(
            updated_df, stamp or AuditStamp.now(store.spark)
        ),
    )
    update_exprs = {
        field.name: F.when(
            is_match, cast_to_field_type(field, values[field.name])
        ).otherwise(F.col(field.name))
        for field in fields
    }
    return store.commit(
        rewrite={
            table.name: replace(affected, rows=affected.rows.withColumns(update_exprs))
        },
        append=side_effects,
    )


def delete_rows(
    store: Store, table: Table, condition: Column, stamp: AuditStamp | None = None
) -> Store:
    """Delete matching rows. Fails if any of them is still referenced by a foreign key."""
    matched_df = materialize(store.with_files(table.name).filter(condition))
    side_effects = {}
    affected = store.files_of(table.name, matched_df)
    if not affected.files:
        return store
    if table is SALE:
        changes_df = recording.build_delete_changes(
            matched_df, stamp or AuditStamp.now(store.spark)
        )
        side_effects[AUDIT.name] = recording.build_audit_rows(
            store, changes_df, ["id_venta"]
        )
    else:
        keys_df = matched_df.select(F.col(table.key.name).cast("string").alias("clave"))
        raise_on_violations(
            count_references(store, (table,)).join(keys_df, "clave", "left_semi"),
            f"delete from {table.name}",
        )
    remaining_df = affected.rows.filter(~F.coalesce(condition, F.lit(False)))
    return store.commit(
        rewrite={table.name: replace(affected, rows=remaining_df)}, append=side_effects
    )


def _check_columns(
    table: Table, columns: Collection[str], allowed: Collection[str]
) -> None:
    if invalid_columns := sorted(set(columns) - set(allowed)):
        raise ValueError(
            f"cannot write {', '.join(invalid_columns)} of {table.name} in this statement"
        )


def _find_fk_violations(
    tables: Tables, table: Table, df: DataFrame, columns: Collection[str]
) -> list[DataFrame]:
    return [
        find_orphaned_rows(df, table, fk, tables).selectExpr(
            "table_name", "row_key", "fk_column AS column_name", "'link' AS rule"
        )
        for fk in table.links
        if fk.name in columns and fk.parent != CITY.name
    ]


def _find_unique_violations(
    table: Table, existing_df: DataFrame, new_df: DataFrame, key: Collection[str]
) -> DataFrame:
    """Find key values duplicated within ``new_df`` or already in ``existing_df``. Keys with nulls never conflict."""
    counts_df = new_df.select(*key).dropna().groupBy(*key).count()
    duplicates_df = (
        counts_df.filter(F.col("count") > 1)
        .select(*key)
        .union(existing_df.join(counts_df, list(key)).select(*key))
    )
    return duplicates_df.select(
        F.lit(table.name).alias("table_name"),
        F.concat_ws(", ", *key).alias("row_key"),
        F.lit(", ".join(key)).alias("column_name"),
        F.lit("unique").alias("rule"),
    )


def _build_side_effect_rows(
    tables: Tables,
    table: Table,
    new_df: DataFrame,
    build_changes: Callable[[], DataFrame],
) -> Tables:
    """Build the rows that a write to ``table`` appends to other tables: audit rows or missing cities."""
    if table is SALE:
        return {
            AUDIT.name: recording.build_audit_rows(
                tables, build_changes(), ["id_venta"]
            )
        }
    if "ciudad_fk" in table.columns:
        return {CITY.name: build_missing_cities(tables[CITY.name], new_df)}
    return {}
