"""How many distinct values each raw field brings over time, from small summaries of the files.

Each file leaves one sketch per field (HyperLogLog, about 0.8 % standard error, at most 16 kB).
Sketches of any files merge into that of their union, so questions about any set of files, and about
all files so far, need no old file again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import session
from wardline.operators import bronze as bronze_ops
from wardline.schema import RAW_FIELDS
from wardline.sources import landing

LOG_REGISTERS = 14


def file_sketches(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """One sketch per tenant, file and raw field: all fields in one pass, combined before the shuffle."""
    records = bronze_ops.feed_records(lines, feeds)
    files = records.groupBy("tenant_id", "file_path", "landed_at").agg(
        *[F.hll_sketch_agg(c, LOG_REGISTERS).alias(c) for c in RAW_FIELDS]
    )
    return files.unpivot(["tenant_id", "file_path", "landed_at"], RAW_FIELDS, "column_name", "sketch")


@dataclass
class ValueHistory:
    """The stored sketches below ``root``, to which newly landed files are added."""

    spark: SparkSession
    root: str

    def sketches(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/sketches")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def extend(self, lines: DataFrame, tenant_config: DataFrame) -> None:
        """Add the files that are not summarised yet; a run that stopped left nothing behind."""
        session.prepare(self.spark)
        held = self.sketches()
        if held is not None:
            lines = lines.join(held.select("file_path").distinct(), "file_path", "left_anti")
        feeds = landing.require_feeds(landing.active_feeds(tenant_config))
        file_sketches(lines, feeds).write.mode("append").parquet(f"{self.root}/sketches")

    def distinct_values(self, files: DataFrame | None = None) -> DataFrame:
        """Estimated distinct values per tenant and field over the given ``file_path`` s (default: all)."""
        held = self.sketches()
        if files is not None:
            held = held.join(files.select("file_path").distinct(), "file_path", "left_semi")
        values = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
        return held.groupBy("tenant_id", "column_name").agg(values.alias("distinct_values"))

    def by_month(self) -> DataFrame:
        """Estimated distinct values of the files landed in each month, and of all until then."""
        month = F.trunc(F.to_date("landed_at"), "month")
        monthly = self.sketches().groupBy("tenant_id", month.alias("month"), "column_name").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
        # A field has one row per month here, so a window is short whatever the number of files.
        so_far = Window.partitionBy("tenant_id", "column_name").orderBy("month")
        return monthly.withColumn("all", F.hll_union_agg("sketch").over(so_far)).select(
            "tenant_id",
            "month",
            "column_name",
            F.hll_sketch_estimate("sketch").cast("double").alias("values_in_month"),
            F.hll_sketch_estimate("all").cast("double").alias("values_to_date"),
        )
