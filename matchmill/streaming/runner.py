"""Read newly landed files and process each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader

from matchmill.functions.clock import epoch_hours
from matchmill.session import BATCH_BYTES, new_scratch_path, get_setting
from matchmill.sources.folders import HadoopFileSystem
from matchmill.sources.layout import Table
from matchmill.sources.warehouse import Transaction, Warehouse


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for files of any age. By default, Spark skips files a week older than the newest it has seen."""
    return spark.readStream.option("maxFileAge", "36500d")


def _create_recursive_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    return (
        create_file_stream_reader(spark)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, oldest files first."""
    return (
        _create_recursive_reader(spark, schema)
        .option("maxBytesPerTrigger", get_setting(spark, BATCH_BYTES))
        .parquet(landing_dir)
    )


def read_table_stream(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream a table's committed rows. Uncommitted writes from running or interrupted jobs are never visible.

    Rows rewritten by a later job, such as compaction, are emitted again.
    """
    table_dir = f"{warehouse.root}/{table.folder}/"
    committed_paths = [
        path.removeprefix(table_dir) for path in warehouse.current().paths(table)
    ]
    return read_parquet_stream(
        warehouse.spark,
        f"{table_dir}{{{','.join(committed_paths) or 'nothing'}}}",
        table.schema,
    )


def process_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Process all data that has landed since ``job_name`` last ran, then stop.

    Each batch's writes are committed atomically with its batch ID. If Spark retries a batch after
    a restart, either none of it was committed or it is recognised as a duplicate and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        target = Warehouse(batch_df.sparkSession, warehouse.root)
        if batch_id > target.current().last_batch(job_name):
            with target.draft() as txn:
                process_batch(txn, batch_df)
                txn.finish_batch(job_name, batch_id)

    checkpoint = f"{warehouse.root}/_streams/{job_name}"
    if warehouse.current().last_batch(job_name) >= 0 and not HadoopFileSystem(
        warehouse.spark
    ).children(checkpoint):
        raise FileNotFoundError(
            f"Without its checkpoint, {checkpoint}, the stream cannot tell which files are new."
        )
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer.foreachBatch(process_batch_once).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Replay stored rows as a stream, for example to backfill a streaming job's tables.

    The rows are staged unchanged in ``num_batches`` batches of roughly equal size, ordered by
    ``arrival_column``. The stream is yielded once per batch, so the job resumes from its checkpoint.
    The staging directory is deleted after the last batch.
    """
    spark = df.sparkSession
    hour = epoch_hours(arrival_column)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    (cutoff_hours,) = (
        df.groupBy(hour.alias("hour"))
        .count()
        .agg(percentile("hour", quantiles, col("count")))
        .first()
    )
    batch_index = sum(
        ((hour > cutoff).cast("int") for cutoff in cutoff_hours or []), lit(0)
    )
    staging_dir = new_scratch_path(spark, "inbox")
    try:
        df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
            staging_dir
        )
        for num_available in range(1, num_batches + 1):
            # Files within a partition are unordered, so each partition must be read as a single micro-batch.
            partition_values = ",".join(map(str, range(num_available)))
            yield _create_recursive_reader(spark, df.schema).parquet(
                f"{staging_dir}/delivery={{{partition_values}}}"
            )
    finally:
        HadoopFileSystem(spark).delete(staging_dir)
