"""Masks that outlast the session: functions and views in the catalog, over the published tables.

``governance.sees_phi`` looks up who may see identifying values, ``governance.mask_string`` and
``governance.mask_date`` are the masks, and ``masked.<layer>_<table>`` shows each stored table to
whoever queries it.  The list of members is read by its path at every query, so a changed list counts
at once in all sessions.  The views name the published tables, so a new refresh needs no new views; a
session that read a table before it was published anew sees the new rows after ``REFRESH TABLE``.
Readers must have access to the views only: the stored files stay in clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.governance import AUTHORIZED_GROUP, MASKED_TEXT, PHI_COLUMNS, authorized_readers, bound_masks
from wardline.plans.tables import TABLE_COLUMNS, TableStore
from wardline.schema import TABLE_NAMES

FUNCTIONS_SQL = [
    f"""CREATE OR REPLACE FUNCTION governance.sees_phi(reader STRING) RETURNS BOOLEAN
        RETURN EXISTS (SELECT 1 FROM parquet.`{{members}}`
                       WHERE user_name = reader AND group_name = '{AUTHORIZED_GROUP}')""",
    f"""CREATE OR REPLACE FUNCTION governance.mask_string(value STRING, visible BOOLEAN) RETURNS STRING
        RETURN CASE WHEN visible THEN value ELSE '{MASKED_TEXT}' END""",
    """CREATE OR REPLACE FUNCTION governance.mask_date(value DATE, visible BOOLEAN) RETURNS DATE
       RETURN CASE WHEN visible THEN value END""",
]
MASKS = {"mask_string": "string", "mask_date": "date"}


def members_path(store: TableStore) -> str:
    return f"{store.root.rstrip('/')}/governance/phi_members"


def set_members(store: TableStore, members: DataFrame) -> None:
    """Replace the list of readers and their groups; the next read of any masked view follows it."""
    members.select("user_name", "group_name").write.mode("overwrite").parquet(members_path(store))


def _masked(column: str, kind: str, mask: str | None) -> str:
    if mask is None:
        return column
    visible = "governance.sees_phi(current_user())"
    if mask not in MASKS:
        raise ValueError(f"column {column} is bound to the unknown mask {mask}")
    if MASKS[mask] == kind:
        return f"governance.{mask}({column}, {visible}) AS {column}"
    # A mask of another type than its column hides the value altogether.
    return f"CASE WHEN {visible} THEN {column} END AS {column}"


def publish_masked_views(store: TableStore, members: DataFrame, policies: DataFrame) -> list[str]:
    """Publish the store's tables and a masked view of each; returns the names of the views."""
    spark, root = store.spark, store.root.rstrip("/")
    store.publish()
    for database in ("governance", "masked"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/{database}'")
    set_members(store, members)
    for statement in FUNCTIONS_SQL:
        spark.sql(statement.replace("{members}", members_path(store)))
    views = []
    for name in TABLE_COLUMNS:
        layer, table = TABLE_NAMES[name]
        masks = bound_masks(policies, layer, table)
        kinds = dict(spark.table(f"{layer}.{table}").dtypes)
        columns = ", ".join(_masked(c, kinds[c], masks.get(c)) for c in TABLE_COLUMNS[name])
        spark.sql(f"CREATE OR REPLACE VIEW masked.{layer}_{table} AS SELECT {columns} FROM {layer}.{table}")
        views.append(f"masked.{layer}_{table}")
    return views


def phi_exposure(store: TableStore, policies: DataFrame) -> DataFrame:
    """Per reader, published table and identifying column: how many values the reader sees in clear."""
    spark = store.spark
    members = spark.read.parquet(members_path(store))
    columns = []
    for (layer, table), names in PHI_COLUMNS.items():
        masks = bound_masks(policies, layer, table)
        filled = spark.table(f"{layer}.{table}").agg(*[F.count(c).alias(c) for c in names]).first()
        for name in names:
            values = F.when(F.lit(not masks.get(name)) | F.col("member"), filled[name]).otherwise(0).cast("bigint")
            parts = {"table_schema": F.lit(layer), "table_name": F.lit(table), "column_name": F.lit(name), "clear_values": values}
            columns.append(F.struct(*[part.alias(key) for key, part in parts.items()]))
    allowed = authorized_readers(members).withColumn("member", F.lit(True))
    readers = members.select("user_name").distinct().join(allowed, "user_name", "left")
    known = readers.withColumn("member", F.coalesce("member", F.lit(False)))
    return known.select("user_name", F.inline(F.array(*columns)))
