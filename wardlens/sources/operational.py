"""The five operational tables: complaints and their reference tables."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession

from wardlens import schemas
from wardlens.functions.times import utc_month
from wardlens.sources import filesystem
from wardlens.sources.parquet import read_table, table_path
from wardlens.sources.store import TableStore


class Operational(NamedTuple):
    """A snapshot of the operational tables."""

    complaints: DataFrame
    locations: DataFrame
    wards: DataFrame
    categories: DataFrame
    departments: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(*[read_table(spark, data_dir, name) for name in cls._fields])

    @classmethod
    def from_store(cls, store: TableStore) -> Self:
        return cls(*map(store.read, cls._fields))


def adopt_operational(spark: SparkSession, data_dir: str, store_dir: str) -> None:
    """Initialize an operational store from the tables in ``data_dir``, without copying them."""
    store = TableStore(spark, store_dir)
    for name in Operational._fields:
        path = table_path(data_dir, name)
        if name not in store and filesystem.exists(spark, path):
            store.adopt(name, path, schemas.SCHEMAS_BY_TABLE_NAME[name])
    store.publish()


def creation_month() -> Column:
    """Return the partition key of complaints and facts, chosen so updates rewrite few partitions."""
    return utc_month("created_at")
