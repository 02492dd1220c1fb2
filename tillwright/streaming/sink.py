"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwright.operators.id_ranges import build_id_range_filter
from tillwright.operators.replay import DELETED, merge, filter_by_keys_null_safe
from tillwright.schema import ID
from tillwright.sources.store import FileRewrite, Store
from tillwright.workspace import materialize, scratch

BatchHandler = Callable[[Store, DataFrame], Store]


def create_store_writer(
    stream_df: DataFrame, store: Store, name: str, batch_handler: BatchHandler
) -> DataStreamWriter:
    """Return a writer, ready for a trigger and ``start()``, that commits each micro-batch via ``batch_handler``.

    The batch id is stored in the same commit as the data. If the query stops between that commit and Spark's own, the
    replayed batch is detected and not written again. The checkpoint is inside the store, under the stream's ``name``.
    """
    spark, folder = store.spark, store.folder
    cached_snapshot: Store | None = None

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal cached_snapshot
        snapshot, cached_snapshot = (
            Store.open(spark, folder) if cached_snapshot is None else cached_snapshot
        ), None
        # Key the marker by query id: a new checkpoint restarts batch ids at 0 and gets a new query id.
        marker_key = (
            f"{name} {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        )
        with scratch(spark):
            # Compute even a replayed batch, so that Spark rebuilds its streaming state.
            materialized_df = materialize(batch_df, spark)
            is_new = batch_id > snapshot.marks.get(marker_key, -1)
            cached_snapshot = (
                batch_handler(snapshot.with_mark(marker_key, batch_id), materialized_df)
                if is_new
                else snapshot
            )

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_streams/{name}")
        .foreachBatch(commit_batch)
    )


def create_upsert_writer(
    stream_df: DataFrame, store: Store, table: str, key_columns: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's changed aggregate rows into a table.

    The table is range-partitioned by ``key_columns``, and only files that contain a changed key are rewritten. If the
    first key column is an id, which must not be null, files outside the changed id ranges are also skipped on read.
    """

    def upsert(snapshot: Store, updates_df: DataFrame) -> Store:
        if table not in snapshot:
            empty_df = updates_df.drop(DELETED).filter("false")
            return snapshot.commit(
                replace={
                    table: merge(empty_df, updates_df, key_columns).orderBy(
                        *key_columns
                    )
                }
            )
        target_df = snapshot.with_files(table)
        if dict(updates_df.dtypes)[key_columns[0]] == ID:
            target_df = target_df.filter(
                build_id_range_filter(updates_df, key_columns[0])
            )
        affected = snapshot.files_of(
            table, filter_by_keys_null_safe(target_df, updates_df, key_columns)
        )
        return snapshot.commit(
            rewrite={
                table: FileRewrite(
                    affected.files,
                    merge(affected.rows, updates_df, key_columns).orderBy(*key_columns),
                )
            }
        )

    return create_store_writer(stream_df, store, table, upsert)
