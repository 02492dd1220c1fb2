"""Validate the functional dependencies that normalisation assumes, and discover those that hold in the wide log."""

import json
import math
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import top_per_group
from tillwright.operators.sets import union_all
from tillwright.operators.skew import lookup_join, get_shuffle_partitions
from tillwright.schema import WIDE_LOG
from tillwright.workspace import materialize, materialize_in_files

# The functional dependencies behind the seven normalised tables, as (determinant, dependent columns).
ASSUMED_DEPENDENCIES = {
    "DF1": (
        "id_venta",
        [
            "fecha",
            "cliente_documento",
            "vendedor_documento",
            "producto_codigo",
            "cantidad",
            "precio_unitario",
            "metodo_pago",
            "banco",
        ],
    ),
    "DF2": (
        "cliente_documento",
        ["cliente_nombre", "cliente_telefono", "cliente_ciudad"],
    ),
    "DF3": ("cliente_ciudad", ["cliente_departamento"]),
    "DF4": ("vendedor_documento", ["vendedor_nombre", "vendedor_sucursal"]),
    "DF5": (
        "producto_codigo",
        [
            "producto_nombre",
            "categoria",
            "subcategoria",
            "proveedor_nombre",
            "garantia_meses",
        ],
    ),
    "DF6": ("proveedor_nombre", ["proveedor_ciudad"]),
    "DF7": ("proveedor_ciudad", ["proveedor_departamento"]),
}

# These two settings affect discovery performance, never its result. A common value's rank must fit in a signed byte.
_COMMON_VALUES = 127
_ROWS_PER_TASK = 100_000
# Sentinel ranks for rare and null values. A column's common values are ranked from 1.
_RARE, _NULL = 0, -1


def fd_violations(log: DataFrame) -> DataFrame:
    """Return determinant values with multiple combinations of dependent values. Null dependents count as values."""

    def find_violations(
        fd_name: str, determinant: str, dependents: list[str]
    ) -> DataFrame:
        df = log.select(determinant, *dependents).filter(F.isnotnull(determinant))
        if determinant == WIDE_LOG.key.name:
            # Only duplicate ids can violate this dependency, and finding them needs one column instead of nine.
            duplicate_ids = materialize(
                df.groupBy(determinant).count().filter(F.col("count") > 1)
            )
            df = lookup_join(df, duplicate_ids, determinant, "left_semi")
        return (
            df.groupBy(determinant, *dependents)
            .count()
            .groupBy(
                F.lit(fd_name).alias("fd"),
                F.col(determinant).cast("string").alias("determinant"),
            )
            .agg(F.count("*").alias("n_variants"), F.sum("count").alias("n_rows"))
            .filter(F.col("n_variants") > 1)
        )

    return union_all(
        find_violations(fd_name, *dependency)
        for fd_name, dependency in ASSUMED_DEPENDENCIES.items()
    )


def discover_functional_dependencies(log: DataFrame) -> DataFrame:
    """For each ordered column pair, count the fewest rows to remove for the first column to determine the second.

    Each determinant value retains the rows with its most frequent dependent value: one row plus that value pair's
    repeats. Only repeated pairs therefore matter, and they are counted once for both directions. Each row has 210
    pairs, too many to shuffle. Pairs of common values have low cardinality and are aggregated map-side. The other
    pairs are generated only after shuffling the row by each of its rare values, none of which can be a hot key.

    Common values are dictionary-encoded as one-byte ranks. Rare values are encoded as 64-bit hashes, falling back
    to strings if any column has a hash collision.
    """
    columns = WIDE_LOG.columns[1:]
    string_columns = [F.col(column).cast("string") for column in columns]
    value_counts = materialize(_value_counts(log, string_columns))
    column_stats = materialize(_compute_column_stats(value_counts))
    stats_by_column = {stats["a"]: stats for stats in column_stats.collect()}
    use_hashes = not any(stats["hashes_collide"] for stats in stats_by_column.values())

    common_codes = [[] for _ in columns]
    rare_row_counts = {a: stats["n_rows"] for a, stats in stats_by_column.items()}
    top_values = top_per_group(
        value_counts, ["a"], [F.desc("count"), "value"], _COMMON_VALUES
    )
    for a, _, code, count in sorted(
        top_values.select(
            "a", "position", _encode_value("value", use_hashes), "count"
        ).collect()
    ):
        common_codes[a].append(code)
        rare_row_counts[a] -= count
    # Each row is shuffled once per rare value. Smaller files offset this fan-out to limit shuffle output per task.
    n_rows = max((stats["n_rows"] for stats in stats_by_column.values()), default=0)
    rows_per_file = math.ceil(
        _ROWS_PER_TASK * n_rows / max(sum(rare_row_counts.values()), 1)
    )
    encoded = _encode_rows(
        log.select(*string_columns).toDF(*columns), common_codes, use_hashes
    )
    encoded = materialize_in_files(encoded, rows_per_file)

    # A pair of rare values is counted under the higher-cardinality column.
    column_order = sorted(
        (a for a in rare_row_counts if rare_row_counts[a]),
        key=lambda a: (stats_by_column[a]["n_groups"], -a),
    )
    # Pairs need far more memory than the shuffle size suggests, especially at high cardinality.
    loads = {
        a: rare_row_counts[a] + stats_by_column[a]["n_groups"] for a in column_order
    }
    load_per_task = min(
        _ROWS_PER_TASK, sum(loads.values()) / get_shuffle_partitions(log.sparkSession)
    )
    partition_counts = {a: math.ceil(load / load_per_task) for a, load in loads.items()}
    rare_pair_counts = (
        [_count_rare_pairs(encoded, partition_counts)] if partition_counts else []
    )
    # Map-side aggregation of common pairs is more effective in partitions as large as the log's.
    common_pair_counts = _count_common_pairs(
        encoded.coalesce(max(log.rdd.getNumPartitions(), 1))
    )
    repeats = _sum_mode_repeats(
        union_all([common_pair_counts, *rare_pair_counts]), len(columns)
    )

    pairs_sql = ", ".join(map(str, permutations(range(len(columns)), 2)))
    column_pairs = log.sparkSession.sql(f"VALUES {pairs_sql} AS pairs (a, b)")
    pair_stats = (
        column_pairs.join(column_stats, "a", "left")
        .join(repeats, ["a", "b"], "left")
        .fillna(0)
    )
    return pair_stats.select(
        F.lit(columns)[F.col("a")].alias("determinant"),
        F.lit(columns)[F.col("b")].alias("dependent"),
        "n_rows",
        "n_groups",
        F.expr("n_rows - n_groups - repeats AS n_exceptions"),
    )


def _hash_of(text: Column) -> Column:
    return F.xxhash64(text)


def _encode_value(text: str, use_hashes: bool) -> Column:
    return (
        F.when(F.isnotnull(text), _hash_of(F.col(text))) if use_hashes else F.col(text)
    )


def _value_counts(rows: DataFrame, string_columns: list[Column]) -> DataFrame:
    return (
        rows.select(F.posexplode(F.array(*string_columns)).alias("a", "value"))
        .dropna()
        .groupBy("a", "value")
        .count()
    )


def _compute_column_stats(value_counts: DataFrame) -> DataFrame:
    return value_counts.groupBy("a").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_groups"),
        (F.count_distinct(_hash_of(F.col("value"))) < F.count("*")).alias(
            "hashes_collide"
        ),
    )


def _encode_rows(
    df: DataFrame, common_codes: list[list], use_hashes: bool
) -> DataFrame:
    """Encode each row as the ``ranks`` of its values in ``common_codes``, plus a ``code_<n>`` for each rare value."""
    codes = df.select(
        *(
            _encode_value(column, use_hashes).alias(f"code_{a}")
            for a, column in enumerate(df.columns)
        )
    )
    ranks = {
        f"rank_{a}": F.array_position(
            F.from_json(F.lit(json.dumps(common_codes[a])), f"array<{dtype}>"),
            F.col(code),
        )
        for a, (code, dtype) in enumerate(codes.dtypes)
    }
    return codes.withColumns(ranks).select(
        F.array(
            *(F.coalesce(rank, F.lit(_NULL)).cast("tinyint") for rank in ranks)
        ).alias("ranks"),
        *(
            F.when(F.col(rank) == _RARE, F.col(code)).alias(code)
            for rank, code in zip(ranks, codes.columns)
        ),
    )


def _count_common_pairs(encoded: DataFrame) -> DataFrame:
    """Count the value pairs of columns ``a`` and ``b`` in which neither value is rare."""
    null_code = F.lit(None).cast(encoded.schema["code_0"].dataType)
    return (
        encoded.selectExpr("ranks", "posexplode(ranks) AS (a, a_rank)")
        .filter(F.col("a_rank") != _RARE)
        .selectExpr("a", "a_rank", "posexplode(ranks) AS (b, b_rank)")
        .filter((F.col("a") < F.col("b")) & (F.col("b_rank") != _RARE))
        .groupBy("a", "a_rank", "b", "b_rank")
        .count()
        .withColumns({"a_code": null_code, "b_code": null_code})
    )


def _count_rare_pairs(
    encoded: DataFrame, partition_counts: dict[int, int]
) -> DataFrame:
    """Count pairs of a rare value and any value that is not rare or whose column is earlier in ``partition_counts``.

    A single scan shuffles each row once per rare value, carrying only the codes of earlier columns. Each column gets
    its own range of partitions, sized by ``partition_counts``, which co-locates similar rows for better compression.
    """
    column_order = list(partition_counts)
    end_offsets = list(accumulate(partition_counts.values()))
    position = F.col("place")
    partition_id = F.lit([0, *end_offsets])[position] + F.pmod(
        F.hash("a_code"), F.lit(list(partition_counts.values()))[position]
    )
    exploded = (
        encoded.select(
            "ranks", F.array(*(f"code_{a}" for a in column_order)).alias("codes")
        )
        .selectExpr("*", "posexplode(codes) AS (place, a_code)")
        .filter(F.isnotnull("a_code"))
        .select(
            partition_id.alias("task"),
            "ranks",
            F.slice("codes", 1, position).alias("earlier"),
            "a_code",
        )
    )
    b_position = F.coalesce(
        *(F.when(F.col("b") == b, column_order.index(b)) for b in column_order)
    )
    column_index = F.coalesce(
        *(F.when(F.col("task") < end, a) for a, end in zip(column_order, end_offsets))
    )
    return (
        exploded.repartitionById(end_offsets[-1], "task")
        .selectExpr("*", "posexplode(ranks) AS (b, b_rank)")
        .withColumn("b_code", F.get("earlier", b_position))
        .filter((F.col("b_rank") != _RARE) | F.isnotnull("b_code"))
        .groupBy("task", "a_code", "b", "b_rank", "b_code")
        .count()
        .withColumns({"a": column_index, "a_rank": F.lit(_RARE).cast("tinyint")})
        .drop("task")
    )


def _sum_mode_repeats(pair_counts: DataFrame, n_columns: int) -> DataFrame:
    """For each ordered column pair, sum the repeats (count - 1) of the most frequent ``b`` value per ``a`` value."""
    dependents = range(n_columns)
    return (
        pair_counts.filter(F.col("count") > 1)
        .selectExpr(
            "count",
            "stack(2, a, a_rank, a_code, b, b, b_rank, b_code, a) AS (a, rank, code, b)",
        )
        .filter(F.col("rank") != _NULL)
        .groupBy("a", "rank", "code")
        .agg(
            *(
                F.max(F.when(F.col("b") == b, F.col("count") - 1).otherwise(0)).alias(
                    f"in_{b}"
                )
                for b in dependents
            )
        )
        .groupBy("a")
        .agg(F.array(*(F.sum(f"in_{b}") for b in dependents)).alias("repeats"))
        .selectExpr("a", "posexplode(repeats) AS (b, repeats)")
    )
