"""Fault tolerance tests: jobs must recompute shuffle output after executor loss and return the same rows."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest

from tests.support import assert_rows_equal, run_duckdb_query, tuples
from tillwright.plans.changes.queries import audit_sales
from tillwright.plans.changes.sql import NEW_AUDIT_ROWS
from tillwright.workspace import shared_folder

# One fewer than the number of consecutive failures that makes Spark abort a stage.
N_FAILURES = 3


def test_audit_ids_and_row_images_are_stable_after_shuffle_output_loss(
    crowded, odd_store
):
    spark_env = crowded._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: audit_sales(crowded, odd_store).toArrow())
        for _ in range(N_FAILURES):
            time.sleep(1.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(
        future.result(), tuples(run_duckdb_query(odd_store, NEW_AUDIT_ROWS))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)
