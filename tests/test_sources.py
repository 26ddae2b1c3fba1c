"""Tests for CSV files, the table store, scratch space and the database reader."""

import gzip
import random
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tests.rows import at, complaints, table, values
from wardlens.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from wardlens.sources.store import TableStore

KEYED_SCHEMA = "id long, text string"


def test_changes_are_visible_only_after_publish_and_readers_keep_snapshot(
    spark, tmp_path
):
    writer = TableStore(spark, str(tmp_path))
    writer.append("notes", table(spark, KEYED_SCHEMA, [(1, "a")]))
    assert "notes" not in TableStore(spark, str(tmp_path))
    writer.publish()

    reader = TableStore(spark, str(tmp_path))
    writer.replace("notes", table(spark, KEYED_SCHEMA, [(2, "b")]))
    writer.publish()
    assert values(reader.read("notes"), "id") == [(1,)]
    assert values(TableStore(spark, str(tmp_path)).read("notes"), "id") == [(2,)]
    with pytest.raises(FileExistsError):
        reader.publish()


def test_upsert_rewrites_only_folders_with_matching_keys(spark, tmp_path):
    external_dir = str(tmp_path / "old data 100%")
    table(spark, KEYED_SCHEMA, [(10, "old"), (11, "old")]).write.parquet(external_dir)
    store = TableStore(spark, str(tmp_path / "the store"))
    store.adopt("notes", external_dir, StructType.fromDDL(KEYED_SCHEMA))
    store.append(
        "notes",
        table(spark, KEYED_SCHEMA, [(n, "old") for n in range(4)]),
        col("id") % 2,
    )
    _, even_ids_folder, _ = store.folders("notes")

    store.upsert(
        "notes",
        table(spark, KEYED_SCHEMA, [(1, "new"), (10, "new"), (20, "new")]),
        "id",
    )

    assert store.folders("notes")[:-1] == [even_ids_folder]
    expected = [
        (n, "new" if n in (1, 10, 20) else "old") for n in (0, 1, 2, 3, 10, 11, 20)
    ]
    assert values(store.read("notes"), "id", "text") == expected
    assert values(spark.read.parquet(external_dir), "text") == [("old",), ("old",)]


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def get_input_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_dir = get_input_dir(materialize(spark.range(3), "outer"))
    with scratch_scope():
        inner_dir = get_input_dir(materialize(spark.range(3), "inner"))
        assert inner_dir.parent == Path(get_checkpoint_dir(spark).removeprefix("file:"))
    assert outer_dir.exists() and not inner_dir.exists()
