"""Landing-area inputs: tenant feed configuration and landed file lines.

Files land as lines in one shared landing area.  A tenant feed (a row of the tenant
configuration) owns the feed files lying directly in its folder; everything else is ignored
and reported.  The configuration is small and fixed in size, so it is broadcast to the scan
of the lines after its size has been checked; the lines are never shuffled to find their feed.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardline.schema import LANDED_LINES
from wardline.sources.small import broadcast_if_small

FEED_TYPE = "csv_admission"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _file_lines(reader: DataFrameReader | DataStreamReader, root: str, paths: str) -> DataFrame:
    """Lines of the text files under ``paths`` with file paths relative to ``root``."""
    store = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    base = re.sub(store, "", root).rstrip("/") + "/"
    # The path comes as a URI: its escapes are undone, while a plus sign stands for itself.
    full = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", store, ""), F.lit("+"), F.lit("%2B")))
    return reader.option("pathGlobFilter", "*.txt").text(paths).select(
        F.substring(full, len(base) + 1, 2**31 - 1).alias("file_path"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded ``*.txt`` files at any depth below ``root`` as landed lines.

    ``root`` is an absolute path or URI in any store that Spark reads.  ``file_path`` is relative
    to it, as feed folders in the tenant configuration are; ``landed_at`` is the file's
    modification time.  Spark splits large files among tasks, so ``line_no`` is not known (NULL).
    """
    return _file_lines(spark.read.option("recursiveFileLookup", "true"), root, root)


def feed_paths(root: str, feeds: DataFrame) -> str:
    """One path pattern below ``root`` that names the folders of the given feeds and nothing else."""
    folders = sorted({r[0] for r in feeds.select(normalized_folder(F.col("source_path"))).distinct().collect()})
    # Signs with a meaning in patterns stand for any sign: lines are matched to feeds by exact path later.
    plain = [re.sub(r"[\\{}\[\],*?]", "?", folder) for folder in folders]
    return f"{root.rstrip('/')}/{{{','.join(plain)}}}"


def feed_file_lines(reader: DataFrameReader | DataStreamReader, root: str, feeds: DataFrame) -> DataFrame:
    """Landed lines of the files in the folders of ``feeds``, read at once or as a stream."""
    return _file_lines(reader, root, feed_paths(root, feeds))


def read_feed_files(spark: SparkSession, root: str, feeds: DataFrame) -> DataFrame:
    """Landed lines as :func:`read_files` gives them, but only files of ``feeds`` are listed and opened.

    Folders that do not exist hold no files.
    """
    try:
        return feed_file_lines(spark.read, root, feeds)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_LINES)


def folder_of(path: Column) -> Column:
    """Folder part of a slash-separated path ('' for a bare file name)."""
    return F.left(path, F.length(path) - F.length(name_of(path)) - 1)


def name_of(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def normalized_folder(source_path: Column) -> Column:
    """A configured feed folder without its trailing '/'."""
    return F.regexp_replace(source_path, r"/$", "")


def is_feed_file_name(name: Column) -> Column:
    """A feed file is a ``*.txt`` file whose name does not start with '_' or '.'."""
    return name.endswith(".txt") & ~name.startswith("_") & ~name.startswith(".")


def active_feeds(tenant_config: DataFrame, feed_type: str = FEED_TYPE) -> DataFrame:
    """Feeds the bronze job reads: active (NULL is not active) and of the exact feed type."""
    return tenant_config.where(
        (F.col("active_flag") == F.lit(True)) & (F.col("source_type") == F.lit(feed_type))
    ).select("tenant_id", "display_name", "source_path")


def require_feeds(feeds: DataFrame) -> DataFrame:
    """Stop the run when no feed qualifies."""
    if feeds.isEmpty():
        raise ValueError("no active csv_admission feed is configured")
    return feeds


def feed_folders(feeds: DataFrame) -> DataFrame:
    """Feeds keyed by their normalized folder, ready to be matched to landed files."""
    return feeds.select(
        "tenant_id",
        F.col("display_name").alias("tenant_name"),
        normalized_folder(F.col("source_path")).alias("feed_folder"),
    )


def once_per_folder(feeds: DataFrame) -> DataFrame:
    """Feeds without repeated (tenant, folder) pairs, for reports that count a file once."""
    folder = normalized_folder(F.col("source_path"))
    return feeds.withColumn("source_path", folder).dropDuplicates(["tenant_id", "source_path"])


def feed_lines(lines: DataFrame, feeds: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Landed lines of the files each feed reads, tagged with the feed's tenant and folder.

    A file belongs to every feed whose folder directly contains it, so a folder named by two
    feeds is read twice.  The feed table is broadcast when its row count is within bounds;
    otherwise Spark plans a shuffle join on the folder.
    """
    keep = columns or ["file_path", "line_no", "landed_at", "line"]
    located = lines.select(
        *keep,
        folder_of(F.col("file_path")).alias("file_folder"),
        name_of(F.col("file_path")).alias("file_name"),
    ).where(is_feed_file_name(F.col("file_name")))
    folders = broadcast_if_small(feed_folders(feeds))
    joined = located.join(folders, located["file_folder"] == folders["feed_folder"], "inner")
    return joined.select("tenant_id", "tenant_name", "feed_folder", *keep)


def classify_files(lines: DataFrame, tenant_config: DataFrame) -> DataFrame:
    """Every landed file that no feed reads, with the first reason that applies.

    Reasons: ``subfolder``, ``hidden`` or ``not_txt`` for files under the folder of an
    active feed; ``feed_not_read`` for files under the folder of another configured feed;
    ``no_feed`` otherwise.  Folders match by whole path segments, case-sensitively.
    """
    files = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("line_count"))
    files = files.select(
        "file_path",
        "line_count",
        folder_of(F.col("file_path")).alias("file_folder"),
        name_of(F.col("file_path")).alias("file_name"),
    )
    # Every ancestor folder of a file, so containment becomes an equi-join.
    segments = F.split(F.col("file_folder"), "/")
    ancestors = files.select(
        "file_path",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(segments)),
                lambda n: F.array_join(F.slice(segments, 1, n), "/"),
            )
        ).alias("ancestor"),
    )
    config = broadcast_if_small(
        tenant_config.select(
            normalized_folder(F.col("source_path")).alias("ancestor"),
            ((F.col("active_flag") == F.lit(True)) & (F.col("source_type") == F.lit(FEED_TYPE)))
            .alias("is_active_feed"),
        )
        .groupBy("ancestor")
        .agg(F.max("is_active_feed").alias("is_active_feed"))
    )
    owners = (
        ancestors.join(config, "ancestor")
        .groupBy("file_path")
        .agg(
            F.max(F.when(F.col("is_active_feed"), F.lit(True))).alias("under_active"),
            F.max(
                F.when(F.col("is_active_feed"), F.size(F.split(F.col("ancestor"), "/")))
            ).alias("active_depth"),
        )
    )
    classified = files.join(owners, "file_path", "left")
    depth = F.size(F.split(F.col("file_folder"), "/"))
    direct = F.col("file_folder").isNotNull() & (depth == F.col("active_depth"))
    hidden = F.col("file_name").startswith("_") | F.col("file_name").startswith(".")
    reason = (
        F.when(F.col("under_active") & ~direct, F.lit("subfolder"))
        .when(F.col("under_active") & hidden, F.lit("hidden"))
        .when(F.col("under_active") & ~F.col("file_name").endswith(".txt"), F.lit("not_txt"))
        .when(F.col("under_active"), F.lit(None))
        .when(F.col("owned_by_other"), F.lit("feed_not_read"))
        .otherwise(F.lit("no_feed"))
    )
    other_owner = ancestors.join(config.select("ancestor"), "ancestor").select("file_path").distinct()
    other_owner = other_owner.withColumn("owned_by_other", F.lit(True))
    result = (
        classified.join(other_owner, "file_path", "left")
        .withColumn("owned_by_other", F.coalesce(F.col("owned_by_other"), F.lit(False)))
        .withColumn("under_active", F.coalesce(F.col("under_active"), F.lit(False)))
        .select("file_path", reason.alias("reason"), "line_count")
        .where(F.col("reason").isNotNull())
    )
    return result
