"""Build the SCD Type 2 history of customer cities and phone numbers, which normalisation discards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.timeline import Timeline

_KEYS = ["documento", "attribute"]


def customer_history(log: DataFrame) -> DataFrame:
    """Return one effective-dated version per run of a customer's consecutive sales with the same city or phone.

    Rows with a null customer, timestamp or value are skipped. A version is valid until the next one
    starts, and reverting to an earlier value starts a new version.
    """
    observations = (
        log.selectExpr(
            "cliente_documento AS documento",
            "fecha",
            "id_venta",
            "cliente_ciudad AS ciudad",
            "cliente_telefono AS telefono",
        )
        .unpivot(
            ["documento", "fecha", "id_venta"],
            ["ciudad", "telefono"],
            "attribute",
            "value",
        )
        .dropna()
    )
    is_new_version = ~F.col("value").eqNullSafe(F.col("previous"))
    versioned = (
        Timeline.of(observations, _KEYS, ["fecha", "id_venta"])
        .look_back(last={"previous": F.col("value")})
        .look_back(total={"earlier_versions": is_new_version.cast("int")})
        .rows.withColumn(
            "own_version", F.col("earlier_versions") + is_new_version.cast("int")
        )
    )
    # Also emit each version's first row under the previous version to set its valid_to. This avoids a self-join.
    belongs_to_version = F.col("version") == F.col("own_version")
    return (
        versioned.withColumn(
            "version",
            F.explode(
                F.sequence(F.greatest("earlier_versions", F.lit(1)), "own_version")
            ),
        )
        .groupBy(
            *_KEYS,
            "version",
            F.when(belongs_to_version, F.col("value"))
            .otherwise(F.col("previous"))
            .alias("value")
        )
        .agg(
            F.min("fecha").alias("valid_from"),
            F.max(F.when(~belongs_to_version, F.col("fecha"))).alias("valid_to"),
            F.count_if(belongs_to_version).alias("n_rows"),
        )
    )
