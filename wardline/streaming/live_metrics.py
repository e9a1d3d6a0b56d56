"""Gold metrics that follow text files as they arrive, without waiting for a full refresh.

The current admissions are kept as :mod:`wardline.plans.incremental` describes.  Beside them lie
counts, sums and extremes of stays for every tenant, month and group.  An arriving file renews
these for the months it touches, from all their current admissions, so a corrected or withdrawn
value leaves no trace.  Reports combine the stored months, which are far fewer than admissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline import session
from wardline.operators import publish, quality
from wardline.plans.incremental import IncrementalAdmissions
from wardline.sources import landing


class LiveMetrics(IncrementalAdmissions):
    """Merges arriving files into current admissions and renews the sums of the months they touch."""

    def _publish_gold(self, valid: DataFrame, touched: list[tuple]) -> None:
        self._renew_sums(valid, touched)

    def gold(self) -> DataFrame:
        """The current valid admissions with their keys."""
        return publish.gold_admissions(self.silver_valid())


def start_live_metrics(
    spark: SparkSession,
    landing_root: str,
    tenant_config: DataFrame,
    state_root: str,
    checkpoint: str,
    as_of=quality.DEFAULT_AS_OF,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
    max_file_age: str = "3650d",
) -> tuple[StreamingQuery, LiveMetrics]:
    """Follow the text files of the active feeds below ``landing_root``.

    Returns the running query and the object whose ``metrics()`` are current after every batch.
    Only folders of active feeds are listed.  A file must appear whole, for instance by being renamed
    into its folder; its modification time is its landing time.  Files older than the newest one by
    more than ``max_file_age`` are not read.  A batch repeated after a stop changes nothing.
    """
    session.prepare(spark)
    merger = LiveMetrics(spark, state_root, tenant_config, as_of)
    feeds = landing.require_feeds(landing.active_feeds(tenant_config))
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merger.merge(batch)

    writer = landing.feed_file_lines(reader, landing_root, feeds).writeStream
    writer = writer.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), merger
