"""A uniform shuffle of rows into shards of exact size.

How many rows each input partition sends to each shard is drawn first, from the multivariate
hypergeometric law that a uniform shuffle implies.  Then every partition permutes its rows and
deals them out by those counts, the rows are exchanged, and every shard permutes what it got.

No task or driver holds the whole matrix of counts: the draw splits the range of partitions in
half again and again, with a generator seeded by the range, and each partition follows only its
own branch.  Shards are dealt in blocks of bounded size, so no task holds a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BITS = 33  # monotonically_increasing_id: partition number above, row number below
NUMPY_LIMIT = 10**9


def draw(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` rows, drawn without replacement, are good; exact at any size."""
    if good + bad < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, taken)) if taken else 0
    low, high = max(0, taken - bad), min(good, taken)
    total = good + bad
    mean = taken * good / total
    spread = 40 * (taken * (good / total) * (bad / total)) ** 0.5 + 40
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (taken - k[:-1])) - np.log((k[:-1] + 1) * (bad - taken + k[:-1] + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(weight, rng.random() * weight[-1])])


def split_counts(rng: np.random.Generator, room: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` uniformly placed rows fall into each target with ``room`` places."""
    out = np.zeros_like(room)
    if len(room) == 1:
        out[0] = taken
    elif taken:
        half = len(room) // 2
        left = draw(rng, int(room[:half].sum()), int(room[half:].sum()), taken)
        out[:half] = split_counts(rng, room[:half], left)
        out[half:] = split_counts(rng, room[half:], taken - left)
    return out


def partition_counts(partition: int, before: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """One row of the communication matrix: what ``partition`` sends to each target.

    ``before`` holds the number of rows ahead of each partition, and at its end the total.
    """
    low, high = 0, len(before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = split_counts(rng, room, int(before[middle] - before[low]))
        if partition < middle:
            high, room = middle, left
        else:
            low, room = middle, room - left
    return room


def shard_rows(
    df: DataFrame, key_col: str, shards: int, seed: int = 0, block_rows: int = 50_000
) -> DataFrame:
    """Deal all rows uniformly at random into ``shards`` shards whose sizes differ by one at most.

    Adds ``shard`` (0 up) and ``slot`` (the row's place in its shard, from 0 without gaps),
    replacing columns of those names.  The same table, key, seed and file layout give the same
    result.  ``df`` must read stored files, so that a repeated task sees the same rows; rows are
    permuted by a hash of ``key_col`` and all other columns, so equal keys, null keys and
    repeated rows are allowed.  An empty table stays empty.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot", "_row", "_block")
    # One count for each input partition: the only data that reaches the driver.
    counts = df.groupBy(F.spark_partition_id().alias("p")).count().toPandas()
    sizes = np.zeros(int(counts["p"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    sizes[counts["p"]] = counts["count"]
    before = np.concatenate([[0], np.cumsum(sizes)])
    total = int(before[-1])
    shard_size = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    blocks = np.maximum(1, -(-shard_size // block_rows))
    owner = np.repeat(np.arange(shards), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    room = shard_size[owner] // blocks[owner] + (place < shard_size[owner] % blocks[owner])
    first_slot = np.cumsum(room) - room - np.repeat(np.cumsum(shard_size) - shard_size, blocks)
    plan = spark.sparkContext.broadcast((before, room, owner, first_slot))

    @F.pandas_udf("long")
    def block_of(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ahead, places, _, _ = plan.value
        own, upto = None, None
        for row in rows:
            number = row.to_numpy() >> ROW_BITS
            if len(number) and own != number[0]:
                own = number[0]
                upto = np.cumsum(partition_counts(int(own), ahead, places, seed))
            at = row.to_numpy() & ((1 << ROW_BITS) - 1)
            yield pd.Series(np.searchsorted(upto, at, side="right") if len(row) else at)

    @F.pandas_udf("struct<shard:int,slot:long>")
    def target(block: pd.Series, row: pd.Series) -> pd.DataFrame:
        _, _, shard, first = plan.value
        return pd.DataFrame({"shard": shard[block].astype("int32"), "slot": first[block] + row - 1})

    order = [F.xxhash64(F.lit(seed), F.col(key_col)), F.xxhash64(*df.columns)]
    dealt = (
        df.sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_block", block_of("_row"))
    )
    again = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 1), F.col(key_col)), "_row")
    return (
        dealt.withColumn("_row", F.row_number().over(again))
        .withColumn("_target", target("_block", "_row"))
        .select(*df.columns, "_target.shard", "_target.slot")
    )
