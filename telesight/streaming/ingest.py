"""Continuous ingest of delivered CSV files into a typed landing table.

Each delivered file arrives as one Parquet file of its lines (the
``csv_drops`` layout) in a watched folder. The file source picks new files
up in arrival order, so a late file is processed when it arrives whatever
its business date, and a redelivered file is ingested again under its own
``drop_id``. Lines are parsed exactly as in the batch parser. The Parquet
file sink commits each micro-batch once through its metadata log, and the
checkpoint records which files were read, so a stopped and restarted stream
resumes where it left off and lands every line once.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telesight.sources.delivered_lines import parse_delivered
from telesight.sources.tables import CSV_DROPS_SCHEMA

#: By default Spark skips files whose modification time is a week older than the newest one's. A copy may keep
#: an old time, and it must still be read.
ANY_AGE = "36500d"


def delivered_drops_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The lines of delivered files as they arrive in ``folder``, oldest first."""
    reader = spark.readStream.schema(CSV_DROPS_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_delivered_ingest(
    spark: SparkSession,
    drops_folder: str,
    landing: str,
    checkpoint: str,
    dataset: str = "telesales",
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start parsing ``dataset`` lines from ``drops_folder`` into the ``landing`` table.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on a ``processing_time`` trigger.
    """
    parsed = parse_delivered(delivered_drops_stream(spark, drops_folder, files_per_batch), dataset)
    writer = (
        parsed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(landing)


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    """The committed rows of a landing table written by ``start_delivered_ingest``."""
    return spark.read.parquet(landing)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the ingest from the command line, for example with ``spark-submit``.

    Without ``--continuous`` it ingests what has arrived and exits; with it,
    it keeps watching the folder on the given trigger interval.
    """
    parser = argparse.ArgumentParser(description="Ingest delivered CSV files into a typed landing table.")
    parser.add_argument("--drops", required=True, help="folder where delivered files arrive")
    parser.add_argument("--landing", required=True, help="landing table folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of the stream")
    parser.add_argument("--dataset", default="telesales", choices=["staff_calls", "staff_profile", "telesales"])
    parser.add_argument("--files-per-batch", type=int, help="default: all waiting files")
    parser.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    parser.add_argument("--trigger-interval", default="1 minute")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("telesight-ingest").getOrCreate()
    query = start_delivered_ingest(
        spark,
        args.drops,
        args.landing,
        args.checkpoint,
        dataset=args.dataset,
        files_per_batch=args.files_per_batch,
        available_now=not args.continuous,
        processing_time=args.trigger_interval,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
