"""Readers and writers for plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE_NAME[name]).parquet(
        table_path(data_dir, name)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Counting the result reads only the file footers."""
    df.write.parquet(path, "overwrite" if overwrite else "errorifexists", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
