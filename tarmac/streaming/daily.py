"""Running daily flight counts and mean arrival delay per origin, from a record stream.

Records are deduplicated by RecordId in streaming state (late records of
any date still count, repeats count once), then counted per
(flight_date, Origin) in update mode.  Each micro-batch writes the changed
cells once; the current table is the latest version of every cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.calendar import flight_date
from tarmac.schemas import LABEL, RECORD_SCHEMA
from tarmac.streaming.state import read_epochs, use_disk_backed_state, write_epoch_once

CELL_SCHEMA = ("flight_date date, Origin string, flights bigint, completed bigint, "
               "delay_sum double, delay_n bigint, epoch bigint")


def record_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def daily_cells(records: DataFrame) -> DataFrame:
    """Per (flight_date, Origin): distinct records, completed ones, delay sum and count."""
    done = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
    scored = done & F.col(LABEL).isNotNull()
    unique = records.dropDuplicates(["RecordId"])
    return (unique.withColumn("flight_date", flight_date())
            .groupBy("flight_date", "Origin")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count(F.when(done, 1)).alias("completed"),
                 F.sum(F.when(scored, F.col(LABEL))).alias("delay_sum"),
                 F.count(F.when(scored, 1)).alias("delay_n")))


def start_daily_origin_delays(spark: SparkSession, source: str, out: str,
                              files_per_batch: int = 1, available_now: bool = True):
    use_disk_backed_state(spark)
    cells = daily_cells(record_stream(spark, source, files_per_batch))

    def publish(batch: DataFrame, epoch: int) -> None:
        write_epoch_once(batch.withColumn("epoch", F.lit(epoch).cast("bigint")),
                         f"{out}/updates", epoch)

    writer = (cells.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_daily_origin_delays(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every (flight_date, Origin) cell."""
    updates = read_epochs(spark, f"{out}/updates", CELL_SCHEMA)
    latest = updates.groupBy("flight_date", "Origin").agg(
        F.max_by(F.struct("flights", "completed", "delay_sum", "delay_n"), "epoch").alias("c"))
    return latest.select(
        "flight_date", "Origin", F.col("c.flights").alias("flights"),
        F.col("c.completed").alias("completed"),
        F.when(F.col("c.delay_n") > 0, F.col("c.delay_sum") / F.col("c.delay_n"))
        .alias("mean_delay"))


def run_daily_origin_delays(spark: SparkSession, source: str, out: str,
                            files_per_batch: int = 1) -> DataFrame:
    start_daily_origin_delays(spark, source, out, files_per_batch).awaitTermination()
    return current_daily_origin_delays(spark, out)
