"""Apply the queue of pending sale statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.images import from_row_image
from tillwright.operators.id_ranges import build_id_range_filter
from tillwright.operators.numbering import highest_id, add_row_numbers
from tillwright.operators.replay import get_final_rows, replay_statements
from tillwright.plans.audit.recording import (
    AUDIT_ID_WATERMARK,
    build_audit_rows,
    get_max_audit_id,
)
from tillwright.plans.changes import pending
from tillwright.plans.changes.rewriting import merge_changed_sales
from tillwright.schema import AUDIT, SALE, SALE_STATEMENTS, Tables
from tillwright.sources.store import FILE_COLUMN, Store
from tillwright.workspace import (
    run_in_parallel,
    in_scratch,
    materialize,
    materialize_with_metrics,
)


@in_scratch
def apply_sale_changes(
    store: Store, statements: DataFrame, new_ids_after: int | None = None
) -> Store:
    """Apply inserts, updates and deletes in ``seq`` order, and commit them together with their audit rows.

    A statement that violates a column or foreign key constraint, inserts a duplicate id or matches no sale
    has no effect and is written to ``cambio_venta_refused``. Inserts without an id are assigned one greater than
    ``new_ids_after`` and every id in the sales table, the audit log and the statements.

    Data files are sorted by id. Only files near the referenced ids are read, and only those containing a changed
    sale are rewritten.
    """
    unprocessed = pending.validate_statements(
        SALE, pending.get_unprocessed_statements(store, SALE_STATEMENTS, statements)
    )
    validated, metrics = materialize_with_metrics(
        pending.reject_fk_violations(unprocessed, SALE, store),
        size=F.count("*"),
        highest_id=F.max("id_venta"),
    )
    if metrics["size"] == 0 and pending.applied_table_name(SALE_STATEMENTS) in store:
        return store

    id_lower_bound = max(
        (
            bound
            for bound in (metrics["highest_id"], new_ids_after)
            if bound is not None
        ),
        default=None,
    )
    valid_statements, referenced_sales, last_audit_id = run_in_parallel(
        store.spark,
        {
            "statements": lambda: _assign_ids_to_valid_statements(
                validated, get_max_sale_id(store, at_least=id_lower_bound)
            ),
            "sales": lambda: _load_referenced_sales(store, validated),
            "audit id": lambda: get_max_audit_id(store),
        },
    ).values()
    update_conditions = {
        name: pending.specifies_column(name) for name in SALE.columns[1:]
    }
    replayed = materialize(
        replay_statements(
            referenced_sales.drop(FILE_COLUMN),
            valid_statements,
            "id_venta",
            update_conditions,
        )
    )

    audit_rows, affected_files = run_in_parallel(
        store.spark,
        {
            "audit": lambda: build_audit_rows(
                store,
                replayed.filter("applied").drop("columnas"),
                ["seq"],
                last_audit_id,
            ),
            "files": lambda: store.files_of(
                SALE.name,
                referenced_sales.join(
                    _distinct_sale_ids(replayed.filter("applied")), "id_venta"
                ),
            ),
        },
    ).values()
    applied = audit_rows.selectExpr("seq", "given_id", "id AS audit_id")
    ledger_entries = pending.build_ledger_entries(
        SALE_STATEMENTS, validated, applied, pending.find_no_op_statements(replayed)
    )
    merged = merge_changed_sales(affected_files, get_final_rows(replayed, "id_venta"))
    return store.with_mark(AUDIT_ID_WATERMARK, last_audit_id).commit(
        rewrite={SALE.name: merged}, append={AUDIT.name: audit_rows, **ledger_entries}
    )


def get_max_sale_id(
    tables: Tables, *extra_dfs: DataFrame, at_least: int | None = None
) -> int:
    """Return the maximum sale id, including the audit log so that ids of deleted sales are not reused."""
    sources = (tables[SALE.name], tables[AUDIT.name], *extra_dfs)
    return highest_id(*(df.select("id_venta") for df in sources), at_least=at_least)


def get_statement_audit_rows(before: Store, after: Store) -> DataFrame:
    """Return the audit rows that statements added between two snapshots, with their ``seq`` and ``given_id``.

    The before and after row images are flattened into typed ``old_`` and ``new_`` columns.
    """
    statements = after[pending.applied_table_name(SALE_STATEMENTS)].withColumnRenamed(
        "audit_id", "id"
    )
    image_columns = [
        f"{prefix}.{field.name} AS {prefix}_{field.name}"
        for prefix in ("old", "new")
        for field in SALE.attributes
    ]
    return (
        after.appended_since(before, AUDIT.name)
        .join(statements, "id")
        .withColumns(
            {
                "old": from_row_image("datos_anteriores"),
                "new": from_row_image("datos_nuevos"),
            }
        )
        .selectExpr(
            "id",
            "seq",
            "operacion",
            "id_venta",
            "given_id",
            *image_columns,
            "usuario_bd",
            "fecha_operacion",
        )
    )


def _distinct_sale_ids(statements: DataFrame) -> DataFrame:
    return statements.select("id_venta").distinct()


def _load_referenced_sales(store: Store, statements: DataFrame) -> DataFrame:
    """Load the stored sales referenced by ``statements``, each with its source file."""
    candidates = store.with_files(SALE.name).filter(
        build_id_range_filter(statements, "id_venta")
    )
    return materialize(
        candidates.join(_distinct_sale_ids(statements), "id_venta", "left_semi")
    )


def _assign_ids_to_valid_statements(validated: DataFrame, max_id: int) -> DataFrame:
    valid_statements = validated.filter(F.isnull("reason")).selectExpr(
        "* EXCEPT (statement, reason)",
        "id_venta AS given_id",
        "statement.usuario_bd",
        "statement.fecha_operacion",
    )
    with_generated_ids = add_row_numbers(
        valid_statements.filter(F.isnull("id_venta")), ["seq"], "id_venta", after=max_id
    )
    return valid_statements.filter(F.isnotnull("id_venta")).unionByName(
        with_generated_ids
    )
