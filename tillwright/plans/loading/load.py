"""Load files into the sales logs. Each line is loaded, quarantined with a reason, or skipped as non-data."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.errors import verify_equal
from tillwright.operators.numbering import highest_id, add_row_numbers
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join, ensure_min_parallelism
from tillwright.plans.loading.checking import (
    RULE,
    SKIPPED,
    UNREADABLE,
    VALID,
    validate_lines,
)
from tillwright.plans.loading.line_forms import FORMATS
from tillwright.schema import LOG_TABLES, WIDE_LOG, Table, Tables
from tillwright.sources.store import Store
from tillwright.sources.text_files import (
    READ_ORDER_COLUMNS,
    add_line_numbers,
    read_lines,
    list_unread_files,
)
from tillwright.workspace import (
    HIGH_COMPRESSION_CODEC,
    run_in_parallel,
    in_scratch,
    materialize,
    materialize_with_metrics,
)

REJECTED_LINES = "refused_lines"
LOADED_FILES = "loaded_files"
DUPLICATE = "duplicate"


@in_scratch
def load_files(
    store: Store,
    path: str,
    file_format: str,
    loaded_at: datetime | None = None,
    archived: bool = False,
) -> Store:
    """Append sales from the files under ``path`` to the store's logs, and rejected lines to ``refused_lines``.

    Files are read in filename order. The first valid line per id is kept, unless the id already exists in the
    log; SQL lines without an id get sequential ids after the maximum. Previously loaded files are skipped, so
    the job is safe to rerun after an interruption or when new files arrive.
    Set ``archived`` for files that ``write_lines`` generated from a table of raw lines.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMATS)}"
        )
    spark = store.spark
    logs = LOG_TABLES if file_format == "sql" else (WIDE_LOG,)
    store = Store.create(spark, store.folder, logs)
    paths = (
        list_unread_files(spark, path, store[LOADED_FILES])
        if LOADED_FILES in store
        else [path]
    )
    if not paths:
        return store

    lines = read_lines(spark, paths, archived).withColumn("formato", F.lit(file_format))
    with_outcomes = validate_lines(lines, loaded_at or datetime.now(), [file_format])
    validated, metrics = materialize_with_metrics(
        with_outcomes, HIGH_COMPRESSION_CODEC, **_build_load_metrics(logs)
    )
    existing_logs = {
        log.name: store[log.name] for log in logs if store.was_written(log.name)
    }
    tasks = {
        log.name: partial(_assign_new_ids, log, validated, metrics, existing_logs)
        for log in logs
    }
    results = run_in_parallel(
        spark,
        {
            **tasks,
            DUPLICATE: partial(
                _find_duplicate_lines, validated, READ_ORDER_COLUMNS, existing_logs
            ),
        },
    )
    duplicates = results[DUPLICATE]
    with_id = validated.filter(F.isnotnull("id_venta")).join(
        duplicates, READ_ORDER_COLUMNS, "left_anti"
    )
    sales = {
        log.name: _select_valid_lines(log, with_id).unionByName(results[log.name])
        for log in logs
    }
    metadata_tables = {
        REJECTED_LINES: add_line_numbers(
            _refused(validated, duplicates, "origin"), among=validated
        ),
        LOADED_FILES: validated.select("archivo").distinct(),
    }

    def verify(updated_store: Store) -> None:
        appended = [
            updated_store.appended_since(store, name)
            for name in (*sales, REJECTED_LINES)
        ]
        _verify_line_counts(metrics["data lines"], appended)

    return store.commit(append={**sales, **metadata_tables}, verify=verify)


@in_scratch
def quarantine_lines(store: Store, lines: DataFrame) -> Store:
    """Dry-run a load of raw lines in any mix of formats, writing only the rejected lines and their reasons."""
    validated = materialize(
        validate_lines(ensure_min_parallelism(lines), datetime.now()).drop(
            *WIDE_LOG.columns[1:]
        )
    )
    duplicates = _find_duplicate_lines(validated, ["linea_id", "archivo"], {})
    non_rejected = _filter_by_outcome(validated, VALID, SKIPPED).join(
        duplicates, "linea_id", "left_anti"
    )
    return store.commit(
        replace={REJECTED_LINES: _refused(validated, duplicates)},
        verify=lambda updated_store: _verify_line_counts(
            lines.count(), [updated_store[REJECTED_LINES], non_rejected]
        ),
    )


def _filter_by_outcome(validated: DataFrame, *outcomes: str) -> DataFrame:
    return validated.filter(F.col("outcome").isin(*outcomes))


def _find_duplicate_lines(
    validated: DataFrame, order: Sequence[str], logs: Tables
) -> DataFrame:
    """Return the ``order`` columns of valid lines with a duplicate id.

    An id is a duplicate if it exists in the target table in ``logs``, or on an earlier valid line with the same
    format and table. Only keys and line positions are shuffled.
    """
    dedup_keys = ["formato", "tabla", "id_venta"]
    occurrences = (
        _filter_by_outcome(validated, VALID)
        .filter(F.isnotnull("id_venta"))
        .select(*dedup_keys, F.struct(*order).alias("place"))
    )
    key_stats = occurrences.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("copies")
    )
    duplicates = [
        lookup_join(occurrences, key_stats.filter("copies > 1"), dedup_keys).filter(
            "place > first"
        )
    ]
    for name, log in logs.items():
        duplicates.append(
            lookup_join(
                occurrences.filter(F.col("tabla") == name),
                log.select("id_venta"),
                "id_venta",
            )
        )
    return materialize(union_all(lines.select("place.*") for lines in duplicates))


def _build_load_metrics(logs: Sequence[Table]) -> dict[str, Column]:
    """Build the aggregate metrics to collect while the validated lines are materialized."""
    metrics = {"data lines": F.count_if(F.col("outcome") != SKIPPED)}
    for log in logs:
        is_valid_for_log = (F.col("outcome") == VALID) & (F.col("tabla") == log.name)
        metrics[f"{log.name} without id"] = F.count_if(
            is_valid_for_log & F.isnull("id_venta")
        )
        metrics[f"{log.name} highest id"] = F.max(
            F.when(is_valid_for_log, F.col("id_venta"))
        )
    return metrics


def _select_valid_lines(log: Table, validated: DataFrame) -> DataFrame:
    return (
        _filter_by_outcome(validated, VALID)
        .filter(F.col("tabla") == log.name)
        .select(*READ_ORDER_COLUMNS, *log.columns)
    )


def _assign_new_ids(
    log: Table,
    validated: DataFrame,
    metrics: Mapping[str, int | None],
    existing_logs: Tables,
) -> DataFrame:
    """Assign sequential ids to valid lines without one, starting after the maximum id in the log or this batch."""
    without_id = _select_valid_lines(log, validated).filter(F.isnull("id_venta"))
    if not metrics[f"{log.name} without id"]:
        return without_id.filter("false")
    max_id = metrics[f"{log.name} highest id"]
    if log.name in existing_logs:
        max_id = highest_id(existing_logs[log.name].select("id_venta"), at_least=max_id)
    return add_row_numbers(without_id, READ_ORDER_COLUMNS, "id_venta", max_id or 0)


def _refused(
    validated: DataFrame, duplicates: DataFrame, *extra_columns: str
) -> DataFrame:
    position_columns = duplicates.columns
    duplicate_lines = validated.join(
        duplicates, position_columns, "left_semi"
    ).withColumn("outcome", F.lit(DUPLICATE))
    rejected = _filter_by_outcome(validated, UNREADABLE, RULE).unionByName(
        duplicate_lines
    )
    return rejected.selectExpr(
        *position_columns,
        "formato",
        "outcome AS reason",
        "detail",
        "texto",
        *extra_columns,
    )


def _verify_line_counts(expected_count: int, outputs: Sequence[DataFrame]) -> None:
    output_rows = union_all(df.select() for df in outputs)
    verify_equal("lines accounted for", expected_count, output_rows.count())
