"""Continuous ingestion of landed files with Structured Streaming.

Landed lines arrive as Parquet drops (``file_path, line_no, landed_at, line``) in a landing
folder; every landed file arrives whole within one drop.  Three continuous jobs read the
drops:

* ``start_bronze_stream`` appends bronze rows through Spark's file sink, whose commit log
  makes each drop land exactly once across stops and restarts;
* ``start_hourly_admissions`` keeps distinct admission keys in streaming state and maintains
  admissions per tenant and admit hour, updating hours already emitted when late files land;
* ``start_file_alerts`` scores each arriving file on its own and records an alert when its
  share of rule-failing records is high.

Progress and state live in the checkpoint folder given to each job.  Outputs written from
``foreachBatch`` go to one folder per micro-batch id, replaced when a batch is replayed after
a failure, so a replay never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardline import session
from wardline.operators import bronze as bronze_ops
from wardline.operators import conform, quality
from wardline.schema import LANDED_LINES
from wardline.sources import landing

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_drops(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from the Parquet drops arriving in ``landing_dir``."""
    reader = spark.readStream.schema(LANDED_LINES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def stream_bronze_rows(lines: DataFrame, tenant_config: DataFrame) -> DataFrame:
    """Bronze rows of arriving lines; ``ingest_ts`` is the time of the batch that took them."""
    feeds = landing.require_feeds(landing.active_feeds(tenant_config))
    records = bronze_ops.feed_records(lines, feeds)
    return bronze_ops.stamp_lineage(records, F.current_timestamp())


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    tenant_config: DataFrame,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append bronze rows of every arriving drop to ``bronze_path``, exactly once."""
    session.prepare(spark)
    rows = stream_bronze_rows(landed_drops(spark, landing_dir, max_files_per_trigger), tenant_config)
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("tenant_id")
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(bronze_path)


def read_stream_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze rows the stream has committed (uncommitted files are ignored)."""
    from wardline.schema import BRONZE_COLUMNS

    return spark.read.parquet(bronze_path).select(*BRONZE_COLUMNS)


def admission_keys(lines: DataFrame, tenant_config: DataFrame, as_of) -> DataFrame:
    """Cleansed admission keys eligible for counting: MRN and admit time present, not future."""
    rows = stream_bronze_rows(lines, tenant_config)
    cleansed = conform.cleanse(rows)
    return cleansed.where(
        F.col("mrn").isNotNull()
        & (F.col("mrn") != "")
        & F.col("admit_datetime").isNotNull()
        & (F.col("admit_datetime") <= F.lit(as_of).cast("timestamp"))
    ).select("tenant_id", "mrn", "admit_datetime")


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_{batch_id:012d}"


def start_hourly_admissions(
    spark: SparkSession,
    landing_dir: str,
    tenant_config: DataFrame,
    output: str,
    checkpoint: str,
    as_of=quality.DEFAULT_AS_OF,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain distinct admissions per tenant and admit hour from arriving drops.

    Keys are de-duplicated in streaming state without a watermark (a late file must still
    count), held in the RocksDB state store so state can exceed memory.  Each micro-batch
    emits the hours it changed with their new totals.

    Every batch opens and saves all parts of the state, which takes its time also for small ones.
    So there are only ``state_partitions`` of them, by default two for each task that can run at
    once.  A checkpoint keeps the number it was begun with.
    """
    session.prepare(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    keys = admission_keys(landed_drops(spark, landing_dir, max_files_per_trigger), tenant_config, as_of)
    hourly = (
        keys.dropDuplicates(["tenant_id", "mrn", "admit_datetime"])
        .groupBy("tenant_id", F.date_trunc("hour", F.col("admit_datetime")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("admissions"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .parquet(_batch_folder(output, batch_id))
        )

    writer = (
        hourly.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions or 2 * spark.sparkContext.defaultParallelism)
    try:  # a query keeps the settings that it was started with
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)


def read_hourly_admissions(spark: SparkSession, output: str) -> DataFrame:
    """Current admissions per tenant and hour: the latest total emitted for each hour."""
    updates = spark.read.parquet(f"{output.rstrip('/')}/batch_*")
    return updates.groupBy("tenant_id", "hour").agg(
        F.max_by("admissions", "batch_id").cast("bigint").alias("admissions")
    )


def file_scores(lines: DataFrame, tenant_config: DataFrame, as_of) -> DataFrame:
    """Per arriving file: records and records failing at least one rule (no de-duplication)."""
    feeds = landing.once_per_folder(landing.require_feeds(landing.active_feeds(tenant_config)))
    records = bronze_ops.feed_records(lines, feeds)
    stamped = bronze_ops.stamp_lineage(records, F.current_timestamp(), extra=("landed_at",))
    cleansed = conform.cleanse(stamped, extra=("landed_at",))
    error = quality.validation_error(quality.as_of_literal(as_of))
    checked = cleansed.select("tenant_id", "source_path", "landed_at", (error != "").alias("_invalid"))
    return checked.groupBy("tenant_id", "source_path", "landed_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_invalid")).alias("invalid_records"),
    )


def start_file_alerts(
    spark: SparkSession,
    landing_dir: str,
    tenant_config: DataFrame,
    output: str,
    checkpoint: str,
    threshold: float = 0.05,
    as_of=quality.DEFAULT_AS_OF,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Record an alert for every arriving file whose invalid share reaches ``threshold``."""
    session.prepare(spark)
    lines = landed_drops(spark, landing_dir, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scores = file_scores(batch, tenant_config, as_of)
        alerts = scores.select(
            "tenant_id",
            "source_path",
            "landed_at",
            "records",
            "invalid_records",
            (F.col("invalid_records") / F.col("records")).cast("double").alias("invalid_share"),
        ).where(F.col("invalid_share") >= F.lit(threshold))
        alerts.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now).start()


def read_file_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output.rstrip('/')}/batch_*")
