"""Update the normalised tables incrementally as log rows and statements arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.operators.sets import find_new_rows
from tillwright.plans.changes.cities import get_referenced_cities, register_cities
from tillwright.plans.changes.sales import apply_sale_changes
from tillwright.plans.migration import dimensions
from tillwright.plans.migration.migrate import (
    find_new_rows_by_table,
    derive_master_tables,
    incomplete_rows,
)
from tillwright.schema import SALE
from tillwright.sources.store import Store
from tillwright.streaming.sink import create_store_writer
from tillwright.workspace import materialize

BRANCH_VOTES = "branch_votes"
INCOMPLETE_ROWS = "incomplete_rows"
# A stream cannot know which ids the tills will assign later, so generated ids start far higher to avoid collisions.
STREAMING_ID_OFFSET = 1 << 62


def stream_migrate(log_df: DataFrame, store: Store) -> DataStreamWriter:
    """Insert each micro-batch's new keys into the seven tables in one commit, preserving referential integrity.

    A branch's city is inferred from the votes of all rows seen so far. A new row with a missing name or province
    does not fail the stream: it is stored with the null and recorded in ``incomplete_rows``.
    """
    return create_store_writer(log_df, store, "migrate", _migrate_batch)


def stream_audit(
    statements: DataFrame, store: Store, new_ids_after: int = STREAMING_ID_OFFSET
) -> DataStreamWriter:
    """Apply and audit sale statements, ignoring redeliveries. Micro-batches must arrive in ``seq`` order.

    Each micro-batch reads only the files near the ids it references, and rewrites only the files it changes.
    """
    apply_batch = partial(apply_sale_changes, new_ids_after=new_ids_after)
    return create_store_writer(statements, store, "audit", apply_batch)


def stream_register_cities(statements: DataFrame, store: Store) -> DataStreamWriter:
    """Register unknown cities referenced by incoming master statements."""
    return create_store_writer(
        get_referenced_cities(statements), store, "register_cities", register_cities
    )


def _migrate_batch(store: Store, batch_df: DataFrame) -> Store:
    new_rows = _deduplicate_new_rows(store, batch_df)
    votes = dimensions.branch_votes(new_rows)
    if BRANCH_VOTES in store:
        votes = (
            votes.union(store[BRANCH_VOTES])
            .groupBy("nombre", "ciudad_fk")
            .agg(F.sum("votes").alias("votes"))
        )
    masters = find_new_rows_by_table(
        store, derive_master_tables(new_rows, store, votes, ties_by_name=True)
    )
    return store.commit(
        append={
            **masters,
            SALE.name: dimensions.sales(new_rows),
            INCOMPLETE_ROWS: incomplete_rows(masters),
        },
        replace={BRANCH_VOTES: votes},
    )


def _deduplicate_new_rows(store: Store, batch_df: DataFrame) -> DataFrame:
    """Return one row per sale id not yet in the store, so redelivered rows add no duplicate sales or votes."""
    sale_id = F.col("id_venta")
    id_stats = batch_df.agg(
        F.min(sale_id), F.max(sale_id), F.count("*") == F.count_distinct(sale_id)
    )
    min_id, max_id, all_distinct = id_stats.first()
    # Sales arrive roughly in id order, so this range filter skips most stored files, and often all of them.
    existing_in_range = store[SALE.name].filter(
        sale_id.between(F.lit(min_id), F.lit(max_id))
    )
    if all_distinct and existing_in_range.isEmpty():
        return batch_df
    return materialize(
        find_new_rows(
            existing_in_range, batch_df.dropDuplicates(["id_venta"]), ["id_venta"]
        )
    )
