"""Bronze: landed feed files as raw string rows with tenant and file lineage.

Every active feed's files become rows of the 15 raw fields, as strings, stamped with the
feed's tenant id and display name, the file path and one load time per run.  Repeated lines
give repeated rows; blank lines give none.  The scan is a broadcast join of the lines with
the feed folders followed by a projection: no shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.schema import BRONZE_COLUMNS, RAW_FIELDS
from wardline.sources.landing import feed_folders, feed_lines, folder_of
from wardline.sources.records import EXPECTED_FIELDS, parse_records

DEFAULT_RUN_TS = datetime(2026, 1, 1, tzinfo=timezone.utc)


def feed_records(lines: DataFrame, feeds: DataFrame, with_field_count: bool = False) -> DataFrame:
    """Parsed records of the files each feed reads, with tenant, file and landing time."""
    tagged = feed_lines(lines, feeds, ["file_path", "landed_at", "line"])
    return parse_records(
        tagged,
        ["tenant_id", "tenant_name", "feed_folder", "file_path", "landed_at"],
        with_field_count=with_field_count,
    )


def stamp_lineage(records: DataFrame, run_ts, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze layout: tenant, name, the 15 raw fields, source path and load time.

    ``extra`` record columns (such as ``landed_at``) are carried after the bronze columns.
    """
    return records.select(
        "tenant_id",
        "tenant_name",
        *RAW_FIELDS,
        F.col("file_path").alias("source_path"),
        F.lit(run_ts).cast("timestamp").alias("ingest_ts"),
        *extra,
    )


def bronze_rows(lines: DataFrame, feeds: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """The bronze table's rows for one run."""
    return stamp_lineage(feed_records(lines, feeds), run_ts).select(*BRONZE_COLUMNS)


def feeds_without_full_record(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Feeds none of whose records has exactly 15 fields (bronze must not be replaced)."""
    records = feed_records(lines, feeds, with_field_count=True)
    return narrow_feeds(records.withColumnRenamed("file_path", "source_path"), feeds)


def narrow_feeds(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Feeds without a full record, by the ``field_count`` of their rows."""
    full = (
        rows.where(F.col("field_count") == EXPECTED_FIELDS)
        .select("tenant_id", "tenant_name", folder_of(F.col("source_path")).alias("feed_folder"))
        .distinct()
    )
    return feed_folders(feeds).join(full, ["tenant_id", "tenant_name", "feed_folder"], "left_anti")
