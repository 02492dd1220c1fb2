"""Apply the full queue of pending statements to the six master tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.images import from_row_image
from tillwright.functions.rules import (
    violated_rule,
    cast_to_field_type,
    is_canonical_id,
    null_string,
)
from tillwright.operators.numbering import highest_id, add_row_numbers
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join, create_low_broadcast_session
from tillwright.plans.changes import pending
from tillwright.plans.changes.keys import remap_foreign_keys, remap_sale_foreign_keys
from tillwright.plans.changes.references import count_references
from tillwright.plans.changes.verdicts import extract_slot_key, settle, encode_slot
from tillwright.schema import (
    AUDIT,
    CITY,
    DELETE,
    ID,
    INSERT,
    MASTER_STATEMENTS,
    MASTER_TABLES,
    SALE,
    UNDEFINED_PROVINCE,
    UPDATE,
    Table,
    Tables,
)
from tillwright.sources.layout import create_empty_df
from tillwright.sources.store import Store
from tillwright.workspace import (
    run_in_parallel,
    in_scratch,
    materialize,
    materialize_partitioned,
)

# Maps the ``audit_id`` of each audit row caused by a key change to the ``seq`` of its statement.
CASCADES = "audited_cascades"

_ATTRIBUTES = list(
    dict.fromkeys(field.name for table in MASTER_TABLES for field in table.attributes)
)


@in_scratch
def apply_master_changes(store: Store, statements: DataFrame) -> Store:
    """Apply all master statements in one commit, with the same result as running them serially in ``seq`` order.

    Column, primary key, unique name and foreign key constraints are enforced, and a referenced row cannot be
    deleted. Writing a row adds its city if missing. A key change cascades to foreign keys, and every affected
    sale is audited with the statement's user and timestamp. Rejected statements go to ``cambio_maestro_refused``
    with their reason.

    Suppliers and branches inserted without an id get sequential ids, above every id in their table or assigned
    by a valid statement, so later statements can reference them. A rejected insert leaves a gap in the sequence.
    """
    # Limit broadcasts, because every pass joins many tables that are as large as the queue.
    low_broadcast_store = store.in_session(create_low_broadcast_session(store.spark))
    unprocessed = materialize(
        pending.get_unprocessed_statements(store, MASTER_STATEMENTS, statements),
        low_broadcast_store.spark,
    )
    if pending.applied_table_name(MASTER_STATEMENTS) in store and unprocessed.isEmpty():
        return store
    validated = materialize(_validate_master_statements(unprocessed))
    valid = materialize(
        _with_slots(
            _assign_missing_ids(
                validated.filter(F.isnull("reason")).drop("reason", "statement"), store
            )
        )
    )

    constraint_inputs = valid.select(
        "seq",
        "tabla",
        "operacion",
        "slot",
        "new_slot",
        "sets_link",
        "link_slot",
        "name",
    )
    outcomes = settle(
        constraint_inputs, *_load_related_rows(low_broadcast_store, constraint_inputs)
    )
    accepted = outcomes.statements.filter(F.isnull("reason"))
    applied = valid.join(accepted, "seq")
    final_states, hops = run_in_parallel(
        store.spark,
        {
            "endings": lambda: materialize_partitioned(
                _compute_final_row_states(applied, accepted), "tabla"
            ),
            "hops": lambda: materialize(
                _build_sale_key_hops(applied, outcomes.heirs), store.spark
            ),
        },
    ).values()

    final_keys = outcomes.heirs.join(final_states, "row").select(
        "tabla", extract_slot_key("slot"), "final_key"
    )
    mapping = materialize(
        final_keys.toDF("tabla", "clave", "clave_nueva").filter("clave != clave_nueva")
    )
    updated_tables = {
        table.name: _changed_table(
            table,
            remap_foreign_keys(low_broadcast_store[table.name], table, mapping),
            final_states,
        )
        for table in MASTER_TABLES
    }
    rejected = outcomes.statements.select("seq", "reason").dropna()
    ledger_entries = pending.build_ledger_entries(
        MASTER_STATEMENTS, validated, accepted.select("seq"), rejected
    )
    if hops.isEmpty():
        empty_cascades = create_empty_df(store.spark, f"audit_id {ID}, seq {ID}")
        return store.commit(
            replace=updated_tables, append={**ledger_entries, CASCADES: empty_cascades}
        )
    remapped_sales = remap_sale_foreign_keys(store, hops)
    audit_entries = {
        AUDIT.name: remapped_sales.audited,
        CASCADES: remapped_sales.audited.selectExpr("id AS audit_id", "seq"),
    }
    return store.commit(
        replace=updated_tables,
        rewrite={SALE.name: remapped_sales.rewrite},
        append={**ledger_entries, **audit_entries},
    )


def get_statement_outcomes(store: Tables, statements: DataFrame) -> DataFrame:
    """Return each processed master statement's ``outcome`` (``applied`` or a rejection reason) and remapped sale count."""
    applied = store[pending.applied_table_name(MASTER_STATEMENTS)].selectExpr(
        "seq", "'applied' AS outcome"
    )
    rejected = store[pending.rejected_table_name(MASTER_STATEMENTS)].select(
        "seq", "reason"
    )
    cascade_counts = (
        store[CASCADES].groupBy("seq").agg(F.count("*").alias("n_relinked"))
    )
    statement_metadata = statements.select(
        "seq", "tabla", "operacion", "clave", "clave_nueva"
    ).distinct()
    # Use sort-merge joins: every side grows with the queue, so none is worth broadcasting.
    outcomes = statement_metadata.join(applied.union(rejected).hint("merge"), "seq")
    return outcomes.join(cascade_counts.hint("merge"), "seq", "left").fillna(
        {"n_relinked": 0}
    )


def audited_cascades(before: Store, after: Store) -> DataFrame:
    """Return the audit rows added by key changes between two snapshots, with ``seq`` and old and new foreign keys."""
    fk_exprs = [
        f"{image}.{fk.name} AS {image}_{fk.name}"
        for image in ("old", "new")
        for fk in SALE.links
    ]
    return (
        after.appended_since(before, AUDIT.name)
        .join(after[CASCADES].withColumnRenamed("audit_id", "id"), "id")
        .withColumns(
            {
                "old": from_row_image("datos_anteriores"),
                "new": from_row_image("datos_nuevos"),
            }
        )
        .selectExpr("id", "seq", "id_venta", *fk_exprs, "usuario_bd", "fecha_operacion")
    )


def _validate_master_statements(statements: DataFrame) -> DataFrame:
    """Validate all statements, returning the queue's columns plus each one's resulting key and written foreign key."""
    unknown_table_statements = statements.filter(
        ~F.col("tabla").isin(*(table.name for table in MASTER_TABLES))
    )
    validated = unknown_table_statements.select(
        "seq",
        F.struct("*").alias("statement"),
        F.lit(pending.UNKNOWN_TABLE).alias("reason"),
    )
    for table in MASTER_TABLES:
        validated = validated.unionByName(
            _validate_for_table(table, statements), allowMissingColumns=True
        )
    return validated.select("*", "statement.usuario_bd", "statement.fecha_operacion")


def _validate_for_table(table: Table, statements: DataFrame) -> DataFrame:
    new_key = F.when(pending.is_operation(UPDATE), F.col("statement.clave_nueva"))
    if table.key.type == ID:
        key_rules = [
            (
                "id",
                F.when(
                    pending.is_operation(INSERT) & ~is_canonical_id(F.col("id")), "type"
                ),
            ),
            ("clave_nueva", F.when(~is_canonical_id(new_key), "type")),
        ]
    else:
        key_rules = [
            (
                "clave_nueva",
                F.when(new_key.isNotNull(), violated_rule(table.key, new_key)),
            )
        ]
        new_key = cast_to_field_type(table.key, new_key)
    validated = pending.validate_statements(
        table, statements, key_rules
    ).withColumnRenamed(table.key.name, "clave")
    writes_fk = (
        pending.writes_column(table.links[0].name) if table.links else F.lit(False)
    )
    enriched = validated.withColumns(
        {**_constraint_columns(table), "final_key": F.coalesce(new_key, "clave")}
    )
    return enriched.withColumns(
        {"sets_link": writes_fk, "link_slot": F.when(writes_fk, F.col("link_slot"))}
    )


def _assign_missing_ids(valid: DataFrame, tables: Tables) -> DataFrame:
    """Assign an auto-increment id to each insert that does not specify one."""

    def assign_table_ids(table: Table) -> DataFrame:
        table_statements = valid.filter(F.col("tabla") == table.name)
        key_assignments = table_statements.filter(
            pending.is_operation(INSERT) | (F.col("final_key") != F.col("clave"))
        )
        max_id = highest_id(
            tables[table.name].select("id"),
            key_assignments.select(F.col("final_key").try_cast(ID)),
        )
        numbered = add_row_numbers(
            table_statements.filter(F.isnull("clave")), ["seq"], "clave", after=max_id
        )
        return numbered.withColumns(
            dict.fromkeys(("clave", "final_key"), F.col("clave").cast("string"))
        )

    tasks = {
        table.name: partial(assign_table_ids, table)
        for table in MASTER_TABLES
        if table.key.type == ID
    }
    return union_all(
        [
            valid.filter(F.isnotnull("clave")),
            *run_in_parallel(valid.sparkSession, tasks).values(),
        ]
    )


def _with_slots(valid: DataFrame) -> DataFrame:
    table, key = F.col("tabla"), F.col("clave")
    return valid.withColumns(
        {
            "slot": encode_slot(table, key),
            "new_slot": encode_slot(table, F.nullif("final_key", key)),
        }
    )


def _constraint_columns(table: Table) -> dict[str, Column]:
    """Return the columns needed for cross-row constraint checks. A master table has at most one foreign key."""
    fk_slots = [encode_slot(F.lit(fk.parent), F.col(fk.name)) for fk in table.links]
    return {
        "tabla": F.lit(table.name),
        "link_slot": fk_slots[0] if fk_slots else null_string(),
        "name": F.col("nombre") if table.unique else null_string(),
    }


def _load_related_rows(
    tables: Tables, statements: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Load the rows matching the statements by key or name, their cities, and reference counts for the keys used.

    This is the only read of the store for constraint resolution, so each pass scales only with the queue size.
    """
    master_rows = union_all(
        tables[table.name]
        .withColumns(
            {
                **_constraint_columns(table),
                "slot": encode_slot(F.lit(table.name), F.col(table.key.name)),
            }
        )
        .select("tabla", "slot", "link_slot", "name")
        for table in MASTER_TABLES
    )
    slots = statements.selectExpr(
        "explode(array(slot, new_slot, link_slot)) AS slot"
    ).distinct()
    key_matches = master_rows.join(slots, "slot", "left_semi")
    names = statements.select("name").union(key_matches.select("name")).distinct()
    name_matches = lookup_join(
        master_rows.filter(F.isnotnull("name")), names, "name", "left_semi"
    )
    reference_counts = count_references(tables).select(
        encode_slot(F.col("tabla"), F.col("clave")).alias("slot"), "n_rows"
    )
    matched_rows, matched_reference_counts = run_in_parallel(
        statements.sparkSession,
        {
            "rows": lambda: materialize(key_matches.unionByName(name_matches)),
            "references": lambda: materialize(
                reference_counts.join(slots, "slot", "left_semi")
            ),
        },
    ).values()
    cities = master_rows.filter(F.col("tabla") == CITY.name).join(
        matched_rows.selectExpr("link_slot AS slot").distinct(), "slot"
    )
    return (
        materialize(matched_rows.unionByName(cities).distinct()),
        matched_reference_counts,
    )


def _compute_final_row_states(applied: DataFrame, accepted: DataFrame) -> DataFrame:
    """Compute each written row's final state: its keys, a deleted flag and the last value written to each column.

    ``accepted`` holds only the outcomes of the ``applied`` statements, which are enough to add their missing cities.
    """
    city_inserts = accepted.filter(F.isnotnull("registers")).select(
        "seq",
        F.lit(CITY.name).alias("tabla"),
        F.lit(INSERT).alias("operacion"),
        F.col("parent").alias("row"),
        extract_slot_key("registers").alias("final_key"),
        F.lit(UNDEFINED_PROVINCE).alias("departamento"),
    )
    seq = F.col("seq")
    # Wrap values in a struct to distinguish a written null from a column that was never written.
    last_written = [
        F.max_by(F.struct(name), F.when(pending.writes_column(name), seq)).alias(
            f"last_{name}"
        )
        for name in _ATTRIBUTES
    ]
    return (
        applied.unionByName(city_inserts, allowMissingColumns=True)
        .groupBy("tabla", "row")
        .agg(
            F.min_by(F.when(~pending.is_operation(INSERT), F.col("clave")), seq).alias(
                "stored_key"
            ),
            F.max_by("final_key", seq).alias("final_key"),
            F.bool_or(pending.is_operation(DELETE)).alias("deleted"),
            F.max_by("parent", F.when(F.col("sets_link"), seq)).alias("parent"),
            *last_written,
        )
    )


def _build_sale_key_hops(applied: DataFrame, heirs: DataFrame) -> DataFrame:
    """Expand each key change to one hop per stored foreign key value that resolves to its row at that ``seq``."""
    key_changes = applied.filter(
        F.isnotnull("new_slot") & F.col("tabla").isin(*(fk.parent for fk in SALE.links))
    )
    key_changes = key_changes.selectExpr(
        "row",
        "tabla",
        "final_key AS clave_nueva",
        "seq",
        "usuario_bd",
        "fecha_operacion",
    )
    return (
        lookup_join(key_changes, heirs, "row")
        .filter("since IS NULL OR since < seq")
        .withColumn("clave", extract_slot_key("slot"))
    )


def _changed_table(table: Table, stored: DataFrame, endings: DataFrame) -> DataFrame:
    """Merge the final row states (``endings``) into ``stored``. A written foreign key gets its parent's final key."""
    final_states = endings.filter(F.col("tabla") == table.name)
    if table.links:
        parent_states = endings.filter(F.col("tabla") == table.links[0].parent)
        final_states = lookup_join(
            final_states,
            parent_states.selectExpr("row AS parent", "final_key AS parent_key"),
            "parent",
            "left",
        )
    key = F.col(table.key.name)
    merged = stored.join(
        final_states.filter(F.isnotnull("stored_key")),
        key.cast("string") == F.col("stored_key"),
        "left",
    )
    merged = merged.unionByName(
        final_states.filter(F.isnull("stored_key")), allowMissingColumns=True
    )

    output_columns = [
        F.coalesce(F.col("final_key").cast(table.key.type), key).alias(table.key.name)
    ]
    for field in table.attributes:
        last_write = F.col(f"last_{field.name}")
        new_value = last_write[field.name]
        if field.parent:
            new_value = F.coalesce(F.col("parent_key").cast(field.type), new_value)
        output_columns.append(
            F.when(last_write.isNotNull(), new_value)
            .otherwise(F.col(field.name))
            .alias(field.name)
        )
    return merged.filter("deleted IS NOT TRUE").select(*output_columns)
