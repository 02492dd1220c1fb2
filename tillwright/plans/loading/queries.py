"""Entry points for the load jobs. Each takes a Spark session and a folder with raw lines archived in ``carga_pos``.

The archived lines are unpacked into files in their original order, then loaded into a new store.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.plans.loading.bootstrap import bootstrap, count_table_rows
from tillwright.plans.loading.export import compare_restored, export_log
from tillwright.plans.loading.load import REJECTED_LINES, load_files, quarantine_lines
from tillwright.schema import LOAD_LINES, NARROW_LOG, WIDE_LOG
from tillwright.sources.store import Store
from tillwright.sources.text_files import write_lines
from tillwright.workspace import new_work_folder

# Default timestamp for archived sales that omit one.
ARCHIVE_LOAD_TIME = datetime(2025, 2, 1)


def bootstrap_store(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a store from the legacy script and return the row counts of its ten tables."""
    scripts_folder = _unpack_archive(spark, folder, "sql")
    return count_table_rows(
        bootstrap(
            spark,
            scripts_folder,
            new_work_folder(spark, "store"),
            ARCHIVE_LOAD_TIME,
            archived=True,
        )
    )


def load_pos_script(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy script and return the wide log."""
    return _load_archive(spark, folder, "sql")[WIDE_LOG.name]


def load_pos_short(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy script and return the narrow log."""
    return _load_archive(spark, folder, "sql")[NARROW_LOG.name]


def load_pos_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports and return the wide log."""
    return _load_archive(spark, folder, "csv")[WIDE_LOG.name]


def load_pos_json(spark: SparkSession, folder: str) -> DataFrame:
    """Load the JSON exports and return the wide log."""
    return _load_archive(spark, folder, "json")[WIDE_LOG.name]


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every archived line that a load would reject, with the reason."""
    quarantine = Store.open(spark, new_work_folder(spark, "quarantine"))
    rejected = quarantine_lines(quarantine, Store.open(spark, folder)[LOAD_LINES.name])[
        REJECTED_LINES
    ]
    return rejected.select("linea_id", "archivo", "formato", "reason")


def export_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the wide log as JSON Lines, reload it into a new store, and compare each sale with the original."""
    log = Store.open(spark, folder)[WIDE_LOG.name]
    export_folder = new_work_folder(spark, "export")
    export_log(log, export_folder, "json", compressed=True)
    restored = load_files(
        Store.open(spark, new_work_folder(spark, "store")), export_folder, "json"
    )
    return compare_restored(log, restored[WIDE_LOG.name])


def _unpack_archive(spark: SparkSession, folder: str, file_format: str) -> str:
    output_folder = new_work_folder(spark, f"{file_format}-files")
    write_lines(
        Store.open(spark, folder)[LOAD_LINES.name].filter(
            F.col("formato") == file_format
        ),
        output_folder,
    )
    return output_folder


def _load_archive(spark: SparkSession, folder: str, file_format: str) -> Store:
    store = Store.open(spark, new_work_folder(spark, "store"))
    return load_files(
        store,
        _unpack_archive(spark, folder, file_format),
        file_format,
        ARCHIVE_LOAD_TIME,
        archived=True,
    )
