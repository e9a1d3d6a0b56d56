"""The admission feed as one declarative specification.

``AdmissionFeed`` derives every layer lazily from the landed lines and the tenant
configuration: bronze rows, cleansed rows, the de-duplicated winners, validated rows, the
valid and quarantine sets, gold rows and metrics.  Each property is a Spark plan; nothing is
computed until a report or a job asks for it, and Catalyst prunes each plan to the columns
the report needs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardline import session
from wardline.operators import bronze as bronze_ops
from wardline.operators import conform, dedup, publish, quality
from wardline.sources import landing


@dataclass
class AdmissionFeed:
    """Lazily derived layers of the admission feed for one run."""

    spark: SparkSession
    lines: DataFrame
    tenant_config: DataFrame
    as_of: object = quality.DEFAULT_AS_OF
    run_ts: object = bronze_ops.DEFAULT_RUN_TS

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **params) -> "AdmissionFeed":
        """The feed over ``<folder>/landed_lines.parquet`` and ``tenant_config.parquet``."""
        session.prepare(spark)
        return cls(
            spark,
            landing.read_table(spark, folder, "landed_lines"),
            landing.read_table(spark, folder, "tenant_config"),
            **params,
        )

    @cached_property
    def feeds(self) -> DataFrame:
        """Active csv_admission feeds; raises when there is none."""
        return landing.require_feeds(landing.active_feeds(self.tenant_config))

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_ops.bronze_rows(self.lines, self.feeds, self.run_ts)

    @cached_property
    def cleansed(self) -> DataFrame:
        return conform.cleanse(self.bronze)

    @cached_property
    def deduped(self) -> DataFrame:
        return dedup.dedup_latest(self.cleansed)

    @cached_property
    def validated(self) -> DataFrame:
        return quality.validate(self.deduped, self.as_of)

    @cached_property
    def valid(self) -> DataFrame:
        return quality.valid_rows(self.validated)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quality.quarantine_rows(self.validated)

    @cached_property
    def gold(self) -> DataFrame:
        return publish.gold_admissions(self.valid)

    @cached_property
    def metrics(self) -> DataFrame:
        return publish.gold_metrics(self.valid)
