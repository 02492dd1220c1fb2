"""Tests that commits are atomic, old snapshots stay readable and jobs delete only files they created."""

import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, sale, create_store, tuples
from tillwright import Store, VerificationFailed
from tillwright.errors import verify_equal
from tillwright.plans.access.copying import write_tables
from tillwright.schema import CITY, SALE
from tillwright.sources.folders import Folder
from tillwright.sources.outputs import publish
from tillwright.sources.store import FileRewrite
from tillwright.workspace import materialize, scratch


def cities(spark, *names, province="Valle"):
    return create_df(spark, CITY.ddl, [(name, province) for name in names])


def test_missing_table_raises_and_new_table_is_empty(spark, tmp_path):
    with pytest.raises(KeyError, match="no table venta"):
        Store.open(spark, tmp_path / "store")["venta"]
    new_store = Store.create(spark, tmp_path / "store").reopen()
    assert (dict(new_store["venta"].dtypes), tuples(new_store["venta"])) == (
        SALE.types,
        [],
    )


def test_snapshot_stays_readable_after_later_commits(spark, tmp_path):
    first = create_store(spark, tmp_path, ciudad=[("Cali", "Valle")])
    second = first.commit(append={"ciudad": cities(spark, "Buga")})
    second.commit(replace={"ciudad": cities(spark, "Tuluá")})
    assert_rows_equal(
        second.marking_added(first, "ciudad"),
        [("Cali", "Valle", False), ("Buga", "Valle", True)],
    )
    assert tuples(first.reopen()["ciudad"]) == [("Tuluá", "Valle")]


def test_failed_write_or_verification_commits_nothing(spark, tmp_path):
    store = Store.create(spark, tmp_path)
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("string").alias("note")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(append={"ciudad": cities(spark, "Cali"), "notes": failing_df})
    with pytest.raises(VerificationFailed):
        store.commit(
            append={"ciudad": cities(spark, "Cali")},
            verify=lambda staged: verify_equal("cities", 2, staged["ciudad"].count()),
        )
    assert tuples(
        store.reopen().commit(append={"ciudad": cities(spark, "Buga")})["ciudad"]
    ) == [("Buga", "Valle")]


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    store = Store.create(spark, tmp_path)
    store.commit(append={"ciudad": cities(spark, "Cali")})
    with pytest.raises(FileExistsError):
        store.commit(append={"ciudad": cities(spark, "Buga")})
    assert tuples(store.reopen()["ciudad"]) == [("Cali", "Valle")]


def test_commit_to_copy_does_not_modify_source(spark, tmp_path):
    initial_store = create_store(spark, tmp_path / "source", ciudad=[("Cali", "Valle")])
    source = initial_store.commit(append={"ciudad": cities(spark, "Buga")})
    source_files = set((tmp_path / "source").rglob("*"))
    source.copy_to(tmp_path / "copy").commit(append={"ciudad": cities(spark, "Tuluá")})
    assert source.copy_to(tmp_path / "copy")["ciudad"].count() == 3
    assert set((tmp_path / "source").rglob("*")) == source_files


def test_store_is_relocatable(spark, tmp_path):
    Store.create(spark, tmp_path / "old").commit(
        append={"ciudad": cities(spark, "Cali")}
    )
    shutil.copytree(tmp_path / "old", tmp_path / "new place")
    relocated_df = Store.open(spark, tmp_path / "new place")["ciudad"]
    assert tuples(relocated_df) == [("Cali", "Valle")]
    assert not any("/old/" in file for file in relocated_df.inputFiles())


def test_rewrite_replaces_only_affected_files_in_source_and_copy(spark, tmp_path):
    def delete_city(store, city):
        affected = store.files_of(
            "ciudad", store.with_files("ciudad").filter(F.col("nombre") == city)
        )
        assert len(affected.files) == 1
        return store.commit(
            rewrite={
                "ciudad": FileRewrite(
                    affected.files, affected.rows.filter(F.col("nombre") != city)
                )
            }
        )

    folder = tmp_path / "año 100%"
    cities(spark, *"abcd").coalesce(1).write.option("maxRecordsPerFile", 2).parquet(
        f"{folder}/ciudad.parquet"
    )
    store = Store.open(spark, folder).commit(append={"ciudad": cities(spark, *"ef")})
    store_copy = delete_city(
        delete_city(delete_city(store, "a").copy_to(tmp_path / "copy"), "e"), "c"
    )
    assert_rows_equal(store.reopen()["ciudad"].select("nombre"), zip("bcdef"))
    assert_rows_equal(store_copy.reopen()["ciudad"].select("nombre"), zip("bdf"))

    with pytest.raises(ValueError, match="not part of the table"):
        store_copy.commit(
            rewrite={"ciudad": store.files_of("ciudad", store.with_files("ciudad"))}
        )

    compacted_df = store_copy.compact()["ciudad"]
    assert_rows_equal(compacted_df.select("nombre"), zip("bdf"))
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1


def test_parquet_readers_see_consistent_version_after_rerun_or_failed_publish(
    spark, tmp_path, monkeypatch
):
    def build_outputs(*names):
        return {"first": cities(spark, *names), "second": cities(spark, *names)}

    def fail_on_second_output(folder, source, target):
        if source.startswith("_staging") and target == "second":
            raise OSError("lost the connection")
        original_move(folder, source, target)

    publish(spark, build_outputs("Cali", "Buga"), tmp_path)
    publish(spark, build_outputs("Tuluá"), tmp_path)
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("string").alias("note")
    )
    with pytest.raises(PySparkException, match="disk full"):
        publish(spark, {**build_outputs("Pasto"), "second": failing_df}, tmp_path)
    original_move = Folder._move
    monkeypatch.setattr(Folder, "_move", fail_on_second_output)
    with pytest.raises(OSError, match="connection"):
        publish(spark, build_outputs("Pasto"), tmp_path)
    assert [
        tuples(spark.read.parquet(f"{tmp_path}/{name}")) for name in build_outputs()
    ] == [[("Tuluá", "Valle")]] * 2


def test_write_tables_is_idempotent(spark, small_store, tmp_path):
    for _ in range(2):
        write_tables(small_store, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/venta").drop("month"),
        tuples(small_store["venta"]),
    )
    assert_rows_equal(
        Store.open(spark, tmp_path)["venta"], tuples(small_store["venta"])
    )
    with pytest.raises(ValueError, match="live store"):
        write_tables(small_store, small_store.folder)


def test_adjacent_periods_have_no_overlap_or_gap(spark, tmp_path):
    boundary = datetime(2024, 2, 1)
    timestamps = [
        None,
        datetime(2024, 1, 31, 23, 59, 59, 999999),
        boundary,
        datetime(2024, 3, 10, 2, 30),
    ]
    sales_df = create_df(
        spark,
        SALE.ddl,
        [sale(sale_id, fecha=ts) for sale_id, ts in enumerate(timestamps)],
    )
    store = Store.open(spark, tmp_path).commit(replace={"venta": sales_df})
    assert_rows_equal(store["venta"], tuples(sales_df))
    assert_rows_equal(store.period("venta", None, boundary).select("id_venta"), [(1,)])
    assert_rows_equal(
        store.period("venta", boundary, None).select("id_venta"), [(2,), (3,)]
    )

    january = store.files_of("venta", store.with_files("venta").filter("id_venta = 1"))
    updated_store = store.commit(
        rewrite={
            "venta": FileRewrite(
                january.files, create_df(spark, SALE.ddl, [sale(1, fecha=boundary)])
            )
        }
    )
    assert_rows_equal(updated_store.period("venta", None, boundary), [])
    assert updated_store.period("venta", boundary, None).count() == 3


def test_materialize_writes_to_checkpoint_dir_and_scratch_deletes_only_its_own_files(
    spark,
):
    def get_first_input_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_input_path(materialize(spark.range(3)))
    with scratch(spark):
        scratch_file = get_first_input_path(materialize(spark.range(3)))
        assert scratch_file.exists()
    assert retained_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (retained_file.exists(), scratch_file.exists()) == (True, False)


def test_existing_folder_cannot_be_used_as_temporary_folder(spark, tmp_path):
    with pytest.raises(FileExistsError), Folder(spark, tmp_path).temporarily():
        pass
    assert tmp_path.exists()
