"""Update the primary keys of master rows and cascade the changes to every foreign key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.errors import verify_equal
from tillwright.functions.images import sale_values_struct
from tillwright.functions.rules import (
    violated_rule,
    cast_to_field_type,
    is_canonical_id,
)
from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators.graphs import resolve_chains
from tillwright.operators.ranking import least_per_group
from tillwright.operators.replay import get_final_rows
from tillwright.operators.sets import split_by_bloom_filter, union_all
from tillwright.operators.skew import can_broadcast, lookup_join
from tillwright.operators.timeline import Timeline
from tillwright.plans.audit.recording import AuditStamp, build_audit_rows
from tillwright.plans.changes.pending import DUPLICATE_KEY, NOT_FOUND, is_operation
from tillwright.plans.changes.references import (
    ROW_KEY_COLUMNS,
    unpivot_foreign_keys,
    count_references,
    get_master_keys,
)
from tillwright.plans.changes.rewriting import merge_changed_sales
from tillwright.schema import AUDIT, MASTER_TABLES, SALE, UPDATE, Field, Table, Tables
from tillwright.sources.store import FILE_COLUMN, FileRewrite, Store
from tillwright.workspace import in_scratch, materialize

DROPPED_KEY_CHANGES = "dropped_key_changes"
REMAPPED_FOREIGN_KEYS = "rewritten_links"

_STEP_COLUMNS = ["seq", "usuario_bd", "fecha_operacion"]


@dataclass(frozen=True)
class RemappedSales:
    """The sale table ``rewrite``, its audit rows with ``seq`` (``audited``) and the remapped foreign keys (``links``)."""

    rewrite: FileRewrite
    audited: DataFrame
    links: DataFrame


def extract_key_changes(statements: DataFrame) -> DataFrame:
    """Return ``seq``, ``tabla``, ``clave`` and ``clave_nueva`` for each update that sets a new key."""
    return (
        statements.filter(is_operation(UPDATE))
        .select("seq", *ROW_KEY_COLUMNS, "clave_nueva")
        .dropna()
        .distinct()
    )


def resolve_key_chains(tables: Tables, statements: DataFrame) -> DataFrame:
    """Resolve each existing key through its successive changes to ``clave_final``, without validating them.

    A change's successor is the first later change to the key it produced.
    """
    changes = materialize(extract_key_changes(statements))
    # Events are in descending seq order, so look_back finds the next change from a key. Within one seq, the
    # new-key event sorts before the old-key event, so a no-op change does not become its own successor.
    key_events = changes.selectExpr(
        "tabla",
        "seq",
        "~seq AS countdown",
        "stack(2, clave_nueva, false, clave, true) AS (clave, departs)",
    )
    new_key_events = (
        Timeline.of(key_events, ROW_KEY_COLUMNS, ["countdown", "departs"])
        .look_back(last={"next": F.when(F.col("departs"), F.col("seq"))})
        .rows.filter(~F.col("departs"))
    )
    resolved_chains = resolve_chains(
        new_key_events.selectExpr("seq AS node", "next", "struct(clave, seq) AS value")
    )
    first_hops = get_master_keys(tables).join(
        changes.groupBy(*ROW_KEY_COLUMNS).agg(F.min("seq").alias("node")),
        ROW_KEY_COLUMNS,
    )
    return first_hops.join(resolved_chains, "node").selectExpr(
        *ROW_KEY_COLUMNS,
        "value.clave AS clave_final",
        "length AS n_hops",
        "value.seq AS last_seq",
    )


@in_scratch
def cascade_key_update(
    store: Store, statements: DataFrame, stamp: AuditStamp | None = None
) -> Store:
    """Apply the first pending change to each existing key in a single batch, without chaining.

    Trailing spaces beyond a key's maximum length are truncated. A change is then rejected and recorded in
    ``dropped_key_changes`` if its new key already exists, is invalid or is the target of an earlier change.
    Every remapped foreign key is listed in ``rewritten_links`` and every changed sale is audited.
    """
    changes = extract_key_changes(statements)
    existing_keys = get_master_keys(store)
    taken_keys = existing_keys.selectExpr(
        "tabla", "clave AS clave_nueva", "true AS is_taken"
    )
    reason = F.when(F.col("is_taken"), DUPLICATE_KEY).when(
        F.isnull("clave_nueva"), "clave_nueva: type"
    )
    first_changes = (
        least_per_group(changes, ROW_KEY_COLUMNS, ["seq"])
        .join(existing_keys, ROW_KEY_COLUMNS)
        .withColumn("clave_nueva", _try_cast_new_key())
    )
    validated = materialize(
        lookup_join(
            first_changes, taken_keys, ["tabla", "clave_nueva"], "left"
        ).withColumn("reason", reason)
    )
    mapping = materialize(
        least_per_group(
            validated.filter(F.isnull("reason")), ["tabla", "clave_nueva"], ["seq"]
        )
    )

    rekeyed_tables = {
        table.name: _apply_key_mapping(
            remap_foreign_keys(store[table.name], table, mapping),
            [(table.key, table.name)],
            mapping,
        )
        for table in MASTER_TABLES
    }
    remapped_sales = remap_sale_foreign_keys(
        store, to_single_step_hops(mapping, stamp or AuditStamp.now(store.spark))
    )
    log_tables = {
        DROPPED_KEY_CHANGES: _find_dropped_key_changes(changes, validated, mapping),
        REMAPPED_FOREIGN_KEYS: _list_remapped_foreign_keys(
            store, mapping, remapped_sales.links
        ),
    }
    return store.commit(
        replace={**rekeyed_tables, **log_tables},
        rewrite={SALE.name: remapped_sales.rewrite},
        append={AUDIT.name: remapped_sales.audited},
        verify=partial(
            _verify_no_orphaned_foreign_keys,
            mapping,
            remapped_sales.audited.select("after.*"),
        ),
    )


def remap_foreign_keys(df: DataFrame, table: Table, mapping: DataFrame) -> DataFrame:
    """Remap a table's foreign keys using a mapping from ``tabla`` and ``clave`` to ``clave_nueva``."""
    return _apply_key_mapping(df, [(fk, fk.parent) for fk in table.links], mapping)


def to_single_step_hops(mapping: DataFrame, stamp: AuditStamp) -> DataFrame:
    """Convert a key mapping to hops in one step, so a sale is audited once even if several foreign keys change."""
    return mapping.withColumns(
        dict(
            zip(
                _STEP_COLUMNS,
                (F.lit(0), F.lit(stamp.user), timestamp_ntz_literal(stamp.time)),
            )
        )
    )


def remap_sale_foreign_keys(store: Store, hops: DataFrame) -> RemappedSales:
    """Remap sale foreign keys in ``seq`` order, producing one audit row per affected sale and step.

    Each row of ``hops`` sets the foreign keys stored as ``clave`` of ``tabla`` to ``clave_nueva`` at step ``seq``,
    attributed to ``usuario_bd`` and ``fecha_operacion``. Affected sales are found by scanning only ids and foreign
    keys, and only their files are fully read and rewritten. Other sales are filtered out before each join.
    """
    sale_fks = unpivot_foreign_keys(
        store.with_files(SALE.name), SALE.links, "id_venta", FILE_COLUMN
    )
    key_changes = hops.select(*ROW_KEY_COLUMNS, "clave_nueva", *_STEP_COLUMNS)
    if not can_broadcast(key_changes):
        sale_fks, _ = split_by_bloom_filter(sale_fks, key_changes, ROW_KEY_COLUMNS)
    remapped_fks = materialize(lookup_join(sale_fks, key_changes, ROW_KEY_COLUMNS))
    affected_files = store.files_of(SALE.name, remapped_fks)
    candidates, _ = split_by_bloom_filter(
        affected_files.rows, remapped_fks, ["id_venta"]
    )

    fk_columns = [fk.name for fk in SALE.links]
    steps = remapped_fks.groupBy("id_venta", *_STEP_COLUMNS).agg(
        *(
            F.max(F.when(F.col("fk_column") == name, F.col("clave_nueva"))).alias(
                f"to_{name}"
            )
            for name in fk_columns
        )
    )
    steps_with_sales = lookup_join(
        steps, candidates, "id_venta", keys_like=remapped_fks
    )
    history = Timeline.of(
        steps_with_sales, ["id_venta"], ["seq"], keys_like=remapped_fks
    )
    sale_versions = history.look_back(
        last={f"from_{name}": F.col(f"to_{name}") for name in fk_columns}
    ).rows
    for image, prefix in (("before", "from"), ("after", "to")):
        sale_versions = sale_versions.withColumns(
            {name: F.coalesce(f"{prefix}_{name}", name) for name in fk_columns}
        )
        sale_versions = sale_versions.withColumn(image, sale_values_struct())
    changes = sale_versions.select(
        F.lit(UPDATE).alias("operacion"), "id_venta", "before", "after", *_STEP_COLUMNS
    )
    audit_rows = build_audit_rows(store, changes, ["seq", "id_venta"])
    updated_sales = get_final_rows(
        audit_rows.withColumn("applied", F.lit(True)), "id_venta"
    )
    return RemappedSales(
        merge_changed_sales(affected_files, updated_sales), audit_rows, remapped_fks
    )


def _apply_key_mapping(
    df: DataFrame, key_fields: Sequence[tuple[Field, str]], mapping: DataFrame
) -> DataFrame:
    """Replace old keys with new ones. ``key_fields`` pairs each field with the table whose keys it holds."""
    remapped = df
    for field, table_name in key_fields:
        new_keys = mapping.filter(F.col("tabla") == table_name).select(
            F.col("clave").try_cast(field.type).alias(field.name),
            F.col("clave_nueva").try_cast(field.type).alias("new_key"),
        )
        remapped = lookup_join(remapped, new_keys, field.name, "left", keys_like=df)
        remapped = remapped.withColumn(
            field.name, F.coalesce("new_key", field.name)
        ).select(*df.columns)
    return remapped


def _try_cast_new_key() -> Column:
    """Return the new key as its table would store it, or null if it is invalid."""
    new_key = F.col("clave_nueva")

    def cast_if_valid(key_field: Field) -> Column:
        if key_field.length:
            return F.when(
                violated_rule(key_field, new_key).isNull(),
                cast_to_field_type(key_field, new_key),
            )
        return F.when(is_canonical_id(new_key), new_key)

    return F.coalesce(
        *(
            F.when(F.col("tabla") == table.name, cast_if_valid(table.key))
            for table in MASTER_TABLES
        )
    )


def _find_dropped_key_changes(
    changes: DataFrame, validated: DataFrame, mapping: DataFrame
) -> DataFrame:
    first_changes = validated.selectExpr(*ROW_KEY_COLUMNS, "seq AS first_seq", "reason")
    reason = (
        F.when(F.isnull("first_seq"), NOT_FOUND)
        .when(F.col("seq") > F.col("first_seq"), "superseded")
        .otherwise(F.coalesce("reason", F.lit(DUPLICATE_KEY)))
    )
    dropped = lookup_join(
        changes.join(mapping, "seq", "left_anti"),
        first_changes,
        ROW_KEY_COLUMNS,
        "left",
    )
    return dropped.select(*changes.columns, reason.alias("reason"))


def _list_remapped_foreign_keys(
    tables: Tables, mapping: DataFrame, remapped_sale_fks: DataFrame
) -> DataFrame:
    def build_child_exprs(table: Table) -> list[str]:
        return [
            f"'{table.name}' AS child_table",
            f"CAST({table.key.name} AS string) AS child_key",
        ]

    master_fks = union_all(
        unpivot_foreign_keys(tables[table.name], table.links, *build_child_exprs(table))
        for table in MASTER_TABLES
        if table.links
    )
    change_exprs = ["fk_column", "clave AS old_value", "clave_nueva AS new_value"]
    remapped_master_fks = lookup_join(
        master_fks, mapping.select(*ROW_KEY_COLUMNS, "clave_nueva"), ROW_KEY_COLUMNS
    ).selectExpr("child_table", "child_key", *change_exprs)
    return remapped_master_fks.union(
        remapped_sale_fks.selectExpr(*build_child_exprs(SALE), *change_exprs)
    )


def _verify_no_orphaned_foreign_keys(
    mapping: DataFrame, changed_sales: DataFrame, written: Store
) -> None:
    affected_keys = mapping.selectExpr(
        "tabla", "explode(array(clave, clave_nueva)) AS clave"
    )
    tables = {
        SALE.name: changed_sales,
        **{table.name: written[table.name] for table in MASTER_TABLES},
    }
    orphaned = (
        count_references(tables)
        .join(affected_keys, ROW_KEY_COLUMNS, "left_semi")
        .join(get_master_keys(tables), ROW_KEY_COLUMNS, "left_anti")
    )
    verify_equal("changed keys that links hold and no row has", 0, orphaned.count())
