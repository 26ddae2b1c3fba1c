"""Parquet tables with atomic multi-table commits.

Writers only ever add directories. A small versioned manifest lists each table's directories, and
a change is committed by creating the next manifest. If a job fails before committing, readers
still see the previous snapshot. Only one writer at a time is supported.
"""

import json
import uuid
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

from wardlens import schemas
from wardlens.sources import filesystem
from wardlens.sources.parquet import empty_table, write_parquet

# Use far more shuffle partitions than output partitions, so two large ones rarely share a task.
_REBALANCE_SLOTS = 512


class TableStore:
    """The latest committed snapshot under ``root``, plus this instance's uncommitted changes.

    ``marks`` holds small progress markers, which are committed along with the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        names = filesystem.list_names(spark, f"{self.root}/_versions")
        self.version = max((int(name) for name in names if name.isdigit()), default=0)
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest_path(self.version))
            )
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return a table's Parquet directories, for use by external readers."""
        return list(self._tables[name]["folders"]) if name in self else []

    def read(self, name: str) -> DataFrame:
        """Read a table. A table with a declared schema is empty until it is first written."""
        if name in self:
            return self._scan(name, self.folders(name))
        if name in schemas.SCHEMAS_BY_TABLE_NAME:
            return empty_table(self.spark, schemas.SCHEMAS_BY_TABLE_NAME[name])
        raise KeyError(f"{self.root} holds no table {name}")

    def get(self, name: str) -> DataFrame | None:
        """Return the table, or None if it has never been written."""
        return self.read(name) if name in self else None

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table. The data is never copied or modified."""
        self._describe(name, schema, [filesystem.qualify_path(self.spark, path)])

    def append(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> int:
        """Append ``df`` and return its row count. Each ``partition_by`` value gets a directory."""
        return self._write(name, df, self.folders(name), partition_by)

    def replace(
        self, name: str, df: DataFrame, partition_by: Column | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return its row count."""
        return self._write(name, df, [], partition_by)

    def upsert(
        self, name: str, df: DataFrame, key: str, partition_by: Column | None = None
    ) -> None:
        """Upsert ``df`` by ``key``, rewriting only the affected directories."""
        keys = df.select(key)
        affected_dirs = self._folders_holding(name, keys)
        if affected_dirs:
            df = (
                self._scan(name, affected_dirs)
                .join(keys, key, "left_anti")
                .unionByName(df)
            )
        retained_dirs = [
            directory
            for directory in self.folders(name)
            if directory not in affected_dirs
        ]
        self._write(name, df, retained_dirs, partition_by)

    def merge(self, name: str, dirs: list[str], key: str) -> None:
        """Compact ``dirs`` into one directory whose files hold disjoint ranges of ``key``."""
        retained_dirs = [
            directory for directory in self.folders(name) if directory not in dirs
        ]
        self._write(name, self._scan(name, dirs).orderBy(key), retained_dirs, None)

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed in the meantime."""
        manifest = json.dumps({"tables": self._tables, "marks": self.marks})
        filesystem.create_text_file(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.version += 1

    def _write(
        self,
        name: str,
        df: DataFrame,
        retained_dirs: list[str],
        partition_by: Column | None,
    ) -> int:
        output_dir = f"{self.root}/{name}/{self.version + 1}-{uuid.uuid4().hex}"
        if partition_by is None:
            row_count = write_parquet(df, output_dir).count()
            new_dirs = [output_dir] if row_count else []
        else:
            # Rebalancing evens out file sizes: it splits large partitions and coalesces small ones.
            rebalanced = df.withColumn("part", partition_by).hint(
                "rebalance", _REBALANCE_SLOTS, "part"
            )
            row_count = write_parquet(
                rebalanced, output_dir, partition_by="part"
            ).count()
            entries = filesystem.list_names(self.spark, output_dir)
            new_dirs = [
                f"{output_dir}/{entry}"
                for entry in entries
                if entry.startswith("part=")
            ]
        self._describe(name, df.schema, retained_dirs + new_dirs)
        return row_count

    def _describe(self, name: str, schema: StructType, dirs: list[str]) -> None:
        self._tables[name] = {"schema": schema.jsonValue(), "folders": dirs}

    def _scan(self, name: str, dirs: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        if not dirs:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*dirs)

    def _folders_holding(self, name: str, keys: DataFrame) -> list[str]:
        dirs = self.folders(name)
        if len(dirs) < 2:
            return dirs
        dir_column = regexp_replace("_metadata.file_path", "/part-[^/]*$", "").alias(
            "_folder"
        )
        matches = (
            self.read(name)
            .select(*keys.columns, dir_column)
            .join(keys, keys.columns, "semi")
        )
        matched_paths = set()
        for (uri,) in matches.select("_folder").distinct().collect():
            path = PurePosixPath(filesystem.qualify_path(self.spark, unquote(uri)))
            matched_paths.update([path, *path.parents])
        return [
            directory for directory in dirs if PurePosixPath(directory) in matched_paths
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_versions/{version:010d}"
