"""Size estimation and sampling helpers that operators use to plan partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, min_by, rand

from wardlens.session import get_shuffle_partitions

LEAST_ROWS_TO_DIVIDE = 10_000

_SLOTS_PER_TASK = 16
_LEAST_SLOTS = 256
_MOST_SLOTS = 65_536
# Samples are embedded in query plans. This many are cheap to plan; only large inputs justify more.
_CHEAP_SLOTS = 4_096
_ROWS_PER_FURTHER_SLOT = 10_000
# Compressed input size that justifies a separate task when every row has to be parsed.
_BYTES_PER_PARSING_TASK = 256 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but high after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_needed(table: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a Parquet table if its scan would leave most cores idle.

    A scan cannot split a row group, so a small table may be read by a single task.
    """
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(table)
    num_tasks = min(size_bytes // _BYTES_PER_PARSING_TASK, num_cores)
    if num_tasks <= 2 or size_bytes > num_cores * spark._jconf.filesMaxPartitionBytes():
        return table
    num_splits = len(table.inputFiles())
    if size_bytes > spark._jconf.filesOpenCostInBytes():
        num_splits = (
            table.select("_metadata.file_path", "_metadata.file_block_start")
            .distinct()
            .count()
        )
    return (
        table.repartition(num_tasks, unique_column)
        if num_tasks > 2 * num_splits
        else table
    )


def planning_sample(rows: DataFrame) -> list[tuple]:
    """Collect a uniform sample of a few rows per shuffle partition, capped at 65,536 rows.

    Rows are randomly assigned to a fixed number of slots and each slot keeps one row, so sampling
    takes one pass and no separate count. The sample affects only partitioning, never results.
    It is empty if the input is too small to benefit from splitting, and stays small for moderate
    inputs regardless of the number of shuffle partitions.
    """
    target_slots = _SLOTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    num_slots = min(max(target_slots, _LEAST_SLOTS), _MOST_SLOTS)
    randomized = rows.withColumn("_draw", rand(0))
    sampled = randomized.groupBy(floor(col("_draw") * num_slots).alias("_slot")).agg(
        count("*"), *[min_by(name, "_draw") for name in rows.columns]
    )
    sample_rows = sampled.collect()
    row_count = sum(row[1] for row in sample_rows)
    if row_count < LEAST_ROWS_TO_DIVIDE:
        return []
    slot_limit = max(row_count // _ROWS_PER_FURTHER_SLOT, _CHEAP_SLOTS)
    return [tuple(values) for slot, _, *values in sample_rows if slot < slot_limit]
