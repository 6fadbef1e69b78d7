"""Input tables as streams of Parquet files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.sources import filesystem
from tablewright.sources.inputs import SCHEMAS, input_path, read_input
from tablewright.sources.scratch import scratch_path


def read_input_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the files arriving in an input table's subfolder, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_path(folder, name))


class Replay(NamedTuple):
    """A ``stream`` that is empty until ``run_replays`` moves staged batches into its source folder."""

    stream: DataFrame
    batches: dict[int, tuple[str, str]]


def replay(
    spark: SparkSession, folder: str, name: str, arrival: str, months: int = 1
) -> Replay:
    """Split an input table into batches by its ``arrival`` timestamp to backfill a streaming job.

    Each batch spans ``months`` calendar months, counted from 1970; null timestamps go to batch 0.
    A row's batch depends only on its timestamp, not on other rows, file layout or the cluster.
    """
    input_df = read_input(spark, folder, name)
    epoch_month = F.zeroifnull(12 * (F.year(arrival) - 1970) + F.month(arrival) - 1)
    staging_dir = scratch_path(spark, "waiting")
    landing_dir = scratch_path(spark, "arrived")
    input_df.withColumn("batch", F.floor(epoch_month / months)).write.partitionBy(
        "batch"
    ).parquet(staging_dir)
    batch_ids = [
        int(subdir.removeprefix("batch="))
        for subdir in filesystem.list_subfolders(spark, staging_dir)
    ]
    if not batch_ids:
        input_df.limit(0).write.parquet(f"{staging_dir}/batch=0")
    filesystem.make_folder(spark, landing_dir)
    return Replay(
        spark.readStream.schema(SCHEMAS[name]).parquet(f"{landing_dir}/*"),
        {
            batch_id: (f"{staging_dir}/batch={batch_id}", f"{landing_dir}/{batch_id}")
            for batch_id in batch_ids or [0]
        },
    )


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a job on replayed streams, delivering each batch once the previous one is committed."""
    spark = replays[0].stream.sparkSession
    query = writer.start()
    try:
        for batch_id in sorted(
            {batch_id for feed in replays for batch_id in feed.batches}
        ):
            for source, target in filter(
                None, (feed.batches.get(batch_id) for feed in replays)
            ):
                filesystem.move(spark, source, target)
            query.processAllAvailable()
    finally:
        query.stop()
