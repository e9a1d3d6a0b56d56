"""Quarantined admissions as the lines their tenants uploaded, to be corrected and sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators import bronze, conform, quality
from wardline.operators.dedup import dedup_latest
from wardline.sources.landing import feed_lines
from wardline.sources.records import parse_records

NO_TENANT = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a missing value


def correction_requests(lines: DataFrame, feeds: DataFrame, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """One row per quarantined admission: its file, line number, unchanged line and all reasons.

    Of several lines with the same values the first one is asked for.  Rules look at one row only, so
    they are applied before de-duplication; the text of lines that pass them is not shuffled.
    """
    source = ["file_path", "line_no", "line"]
    records = parse_records(feed_lines(lines, feeds, source), ["tenant_id", "tenant_name", *source])
    stamped = bronze.stamp_lineage(records, bronze.DEFAULT_RUN_TS, extra=("line_no", "line"))
    rows = conform.cleanse(stamped, extra=("line_no", "line"))
    judged = rows.withColumn("validation_error", quality.validation_error(quality.as_of_literal(as_of)))
    failing = F.col("validation_error") != ""
    winners = dedup_latest(judged.withColumn("line", F.when(failing, F.col("line"))))
    return winners.where(failing).select("tenant_id", "source_path", "line_no", "line", "validation_error")


def write_correction_files(requests: DataFrame, folder: str) -> None:
    """One text file per tenant below ``folder``, in ``tenant_id=<tenant>``: its lines by file and number.

    A tenant's lines are sorted with spilling and streamed to its file, so their number is not bounded
    by memory.
    """
    # A column that is never null keeps its order: the writer sorts nullable text columns anew.
    tenant = F.coalesce("tenant_id", F.lit(NO_TENANT))
    named = requests.withColumn("tenant_id", tenant).repartition("tenant_id")
    ordered = named.sortWithinPartitions("tenant_id", "source_path", "line_no")
    ordered.select("tenant_id", F.col("line").alias("value")).write.partitionBy("tenant_id").text(folder)
