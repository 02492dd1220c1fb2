"""Helpers for applying Python functions to size-limited Arrow batches and broadcasting models."""

import pickle
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwright.llm.columns import add_struct_fields

MAX_BROADCAST_BYTES = 256 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


class _PickleWrapper:
    """Wraps a cloudpickle payload, since broadcasts use plain pickle and executors cannot import the object's class."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model after checking its size. Workers reuse the model and its caches across tasks."""
    payload = cloudpickle.dumps(model)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(model).__name__} of {len(payload):,} bytes is too large to give to every task"
        )
    return spark.sparkContext.broadcast(_PickleWrapper(payload))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured; text processing uses many times its input in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[..., Sequence], output_ddl: str, *inputs: Column
) -> DataFrame:
    """Append the columns in ``output_ddl``. ``func`` takes one array per input and returns one per output field."""

    def compute_batch(
        struct_type: pa.StructType, arrays: Sequence[pa.Array]
    ) -> pa.Array:
        results = zip(func(*arrays), struct_type, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in results],
            type=struct_type,
        )

    return _append(df, compute_batch, output_ddl, inputs)


def map_rows(
    df: DataFrame, func: Callable[..., tuple], output_ddl: str, *inputs: Column
) -> DataFrame:
    """Append the columns in ``output_ddl``. ``func`` takes one value per input and returns one per output field."""

    def compute_batch(
        struct_type: pa.StructType, arrays: Sequence[pa.Array]
    ) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), struct_type
        )

    return _append(df, compute_batch, output_ddl, inputs)


def _append(
    df: DataFrame, compute_batch: Callable, output_ddl: str, inputs: Sequence[Column]
) -> DataFrame:
    schema = StructType.fromDDL(output_ddl)
    struct_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def batch_udf(*arrays: pa.Array) -> pa.Array:
        return compute_batch(struct_type, arrays)

    limit_arrow_batch_size(df.sparkSession)
    return add_struct_fields(df, batch_udf(*inputs), schema.names)
