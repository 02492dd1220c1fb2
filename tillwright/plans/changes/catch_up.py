"""Bring a live store up to date in one run: migrate, apply both statement queues, and publish the reports."""

from pyspark.sql import SparkSession

from tillwright.plans.changes.masters import apply_master_changes
from tillwright.plans.changes.sales import apply_sale_changes
from tillwright.plans.migration.migrate import migrate_or_report
from tillwright.plans.reports.publish import publish_reports
from tillwright.schema import MASTER_STATEMENTS, SALE_STATEMENTS, WIDE_LOG
from tillwright.sources.store import Store
from tillwright.workspace import scratch


def catch_up_store(
    spark: SparkSession, store_folder: str, reports_folder: str, run: str
) -> Store:
    """Run the four stages in sequence on the store's own log and queues, each on the previous stage's output.

    Each stage commits a checkpoint along with its data, keyed by ``run`` (such as the date). Rerunning with the same
    ``run`` resumes after the last completed stage; repeating the migration would reinsert the sales just deleted.
    Rejected statements and a rejected migration are recorded in their tables and do not block later stages.
    """

    def publish(store: Store) -> Store:
        publish_reports(spark, store.folder, reports_folder)
        return store.commit()

    stages = (
        lambda store: migrate_or_report(store[WIDE_LOG.name], store),
        lambda store: apply_sale_changes(store, store[SALE_STATEMENTS.name]),
        lambda store: apply_master_changes(store, store[MASTER_STATEMENTS.name]),
        publish,
    )
    current_store = Store.open(spark, store_folder)
    checkpoint_key = f"catch-up {run}"
    for stage_number, stage in enumerate(stages, 1):
        if stage_number > current_store.marks.get(checkpoint_key, 0):
            with scratch(spark):
                current_store = stage(
                    current_store.with_mark(checkpoint_key, stage_number)
                )
    return current_store
