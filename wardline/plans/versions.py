"""Every published version of each admission, with the period in which it held.

Files arrive in the order of ``landed_at``.  After each arrival an admission shows the values of
its newest row, or nothing if that row fails a rule.  A version is an unbroken period in which it
shows the same values.

Stored are ``closed``, to which each run adds one folder and whose files never change, and
``open``, the versions that still hold.  ``open`` also says up to which arrival the files were
taken in.  It is replaced last, so a run that was interrupted before that can be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline import session
from wardline.functions.keys import admission_id
from wardline.functions.rules import validation_error
from wardline.operators import bronze as bronze_ops
from wardline.operators import conform, quality
from wardline.plans.incremental import keep_newest
from wardline.schema import ADMISSION_KEY, GOLD_COLUMNS
from wardline.sources import landing

VALUES = [c for c in GOLD_COLUMNS if c not in ("admission_id", *ADMISSION_KEY)]
VERSION_COLUMNS = [*GOLD_COLUMNS, "valid_from", "valid_to"]


def arrivals(lines: DataFrame, tenant_config: DataFrame, as_of=quality.DEFAULT_AS_OF) -> DataFrame:
    """What each admission shows after each arrival that names it: key, ``landed_at``, ``shown``.

    ``shown`` is NULL where the newest row fails a rule.  Rows without MRN or admit time are never
    published and are left out.
    """
    feeds = landing.require_feeds(landing.active_feeds(tenant_config))
    records = bronze_ops.feed_records(lines, feeds)
    stamped = bronze_ops.stamp_lineage(records, bronze_ops.DEFAULT_RUN_TS, extra=("landed_at",))
    rows = conform.cleanse(stamped, extra=("landed_at",)).dropna(subset=ADMISSION_KEY)
    newest = keep_newest(rows, [*ADMISSION_KEY, "landed_at"])
    passes = validation_error(quality.as_of_literal(as_of)) == F.lit("")
    return newest.select(*ADMISSION_KEY, "landed_at", F.when(passes, F.struct(*VALUES)).alias("shown"))


def versions_of(shown: DataFrame) -> DataFrame:
    """Join equal neighbours in time into versions; the last one of an admission stays open."""
    in_time = Window.partitionBy(*ADMISSION_KEY).orderBy("landed_at")
    changes = shown.withColumn("_before", F.lag("shown").over(in_time)).where(
        ~F.col("shown").eqNullSafe(F.col("_before"))
    )
    key = admission_id(*[F.col(c) for c in ADMISSION_KEY])
    return (
        changes.withColumn("valid_to", F.lead("landed_at").over(in_time))
        .where(F.col("shown").isNotNull())
        .select(key.alias("admission_id"), *ADMISSION_KEY, "shown.*", F.col("landed_at").alias("valid_from"), "valid_to")
        .select(*VERSION_COLUMNS)
    )


@dataclass
class AdmissionVersions:
    """The stored versions below ``root``, extended by newly landed files."""

    spark: SparkSession
    root: str
    tenant_config: DataFrame
    as_of: object = quality.DEFAULT_AS_OF

    def _open(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/open")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def extend(self, lines: DataFrame) -> None:
        """Take in the files that landed after those taken in before; older ones are passed over."""
        session.prepare(self.spark)
        session.checkpoint_root(self.spark)
        held = self._open()
        seen = -1 if held is None else held.agg(F.max("seen_until")).first()[0]
        if held is not None:
            lines = lines.where(F.col("landed_at") > F.timestamp_micros(F.lit(seen)))
        until = lines.agg(F.unix_micros(F.max("landed_at"))).first()[0]
        if until is None:
            return
        shown = arrivals(lines, self.tenant_config, self.as_of)
        if held is not None:
            current = held.where(F.col("admission_id").isNotNull())
            shown = shown.unionByName(
                current.select(*ADMISSION_KEY, F.col("valid_from").alias("landed_at"), F.struct(*VALUES).alias("shown"))
            )
        versions = versions_of(shown).checkpoint()
        ended = versions.where(F.col("valid_to").isNotNull())
        ended.write.mode("overwrite").parquet(f"{self.root}/closed/after={seen}")
        # One row without an admission carries the mark also when no version is open.
        mark = self.spark.range(1).select(F.lit(until).cast("bigint").alias("seen_until"))
        still_open = versions.where(F.col("valid_to").isNull())
        still_open.unionByName(mark, allowMissingColumns=True).write.mode("overwrite").parquet(f"{self.root}/open")

    def read(self) -> DataFrame:
        """All versions; folders of a run that did not finish are left out."""
        held = self._open()
        seen = held.agg(F.max("seen_until")).first()[0]
        closed = self.spark.read.parquet(f"{self.root}/closed").where(F.col("after").cast("bigint") < seen)
        current = held.where(F.col("admission_id").isNotNull())
        return closed.select(*VERSION_COLUMNS).unionByName(current.select(*VERSION_COLUMNS))
