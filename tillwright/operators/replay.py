"""Replay single-row inserts, updates and deletes in order, for all keys in parallel.

No iteration is needed. A key always exists after an insert, even a duplicate one, and never exists after a
delete, so the most recent insert or delete before a statement determines whether that statement is applied.
Each column then holds the value from the last applied statement that wrote to it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import greatest_per_group
from tillwright.operators.timeline import Timeline
from tillwright.schema import DELETE, INSERT, UPDATE

DELETED = "deleted"


def replay_statements(
    existing: DataFrame,
    statements: DataFrame,
    key: str,
    update_conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute the before and after images of the row that each statement targets.

    ``statements`` has a unique ``seq``, an ``operacion``, the key and a value for every other column of
    ``existing``, which only needs to contain the targeted rows. An insert writes all columns; ``update_conditions``
    maps each column to the condition under which an update writes it. The statements are returned without their
    value columns, and with ``applied`` and the structs ``before`` and ``after``, each null if the row does not exist.
    """
    columns = list(update_conditions)
    operation = F.col("operacion")
    # Treat each existing row as an insert with a null seq, which sorts before every statement.
    initial_inserts = existing.withColumn("operacion", F.lit(INSERT))
    events = Timeline.of(
        statements.unionByName(initial_inserts, allowMissingColumns=True),
        [key],
        ["seq"],
    )

    exists = F.coalesce("_exists", F.lit(False))
    applied = exists != (operation == INSERT)
    is_written = {
        column: applied
        & ((operation == INSERT) | ((operation == UPDATE) & update_conditions[column]))
        for column in columns
    }
    # Wrap values in a struct to distinguish an explicitly written null from no write.
    history = events.look_back(
        last={"_exists": F.when(operation != UPDATE, operation == INSERT)}
    ).look_back(
        last={
            f"_old_{column}": F.when(is_written[column], F.struct(column))
            for column in columns
        }
    )

    old = {column: F.col(f"_old_{column}")[column] for column in columns}
    before = F.struct(*(old[column].alias(column) for column in columns))
    after = F.struct(
        *(
            F.when(is_written[name], F.col(name)).otherwise(old[name]).alias(name)
            for name in columns
        )
    )
    return history.rows.filter(F.col("seq").isNotNull()).select(
        *(column for column in statements.columns if column not in columns),
        applied.alias("applied"),
        F.when(exists, before).alias("before"),
        F.when((operation == INSERT) | (exists & (operation != DELETE)), after).alias(
            "after"
        ),
    )


def get_final_rows(replayed: DataFrame, key: str) -> DataFrame:
    """Return one row per key changed by a replay, with its final values and a ``deleted`` flag."""
    latest = greatest_per_group(
        replayed.filter("applied").select(key, "seq", "after"), [key], ["seq"]
    )
    return latest.select(key, "after.*", F.col("after").isNull().alias(DELETED))


def filter_by_keys_null_safe(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join ``df`` to ``other`` using null-safe key equality."""
    other_keys = other.select(
        *(F.col(column).alias(f"other_{column}") for column in key)
    )
    return df.join(
        other_keys,
        [F.col(column).eqNullSafe(F.col(f"other_{column}")) for column in key],
        how,
    )


def merge(existing: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``existing`` with ``changes`` upserted by key and any keys flagged as ``deleted`` removed."""
    upserts = (
        changes.filter(~F.col(DELETED)).drop(DELETED)
        if DELETED in changes.columns
        else changes
    )
    return filter_by_keys_null_safe(existing, changes, key, "left_anti").unionByName(
        upserts
    )
