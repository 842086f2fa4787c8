"""Put documents into shards of near-equal bytes, equal texts together.

Best fit, largest first: each group of equal texts enters the shard with the
least room that still holds it, found in a balanced search tree of remaining
capacities.  Only groups over a thousandth of a shard are placed one by one, and
at most that many per shard exist; smaller ones travel in bundles of a fixed
number.  What the placing step sees is therefore bounded, whatever the input.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_and_text, stored

SHARDS = 24
PARTS_OF_SHARD = 1000
BYTES_OF_ROW = 8


class RoomTree:
    """A treap of (room, shard), for the tightest shard that fits."""

    def __init__(self):
        self.root = None
        self.chance = random.Random(0).random

    def add(self, room: int, shard: int) -> None:
        key = (room, shard)
        low, high = self._split(self.root, key)
        self.root = self._join(self._join(low, [self.chance(), key, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        above, at = None, high
        while at[2] is not None:
            above, at = at, at[2]
        if above is None:
            high = at[3]
        else:
            above[2] = at[3]
        self.root = self._join(low, high)
        return at[1]

    def take_widest(self) -> tuple[int, int]:
        above, at = None, self.root
        while at[3] is not None:
            above, at = at, at[3]
        if above is None:
            self.root = at[2]
        else:
            above[3] = at[2]
        return at[1]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[1] < key:
            node[3], high = self._split(node[3], key)
            return node, high
        low, node[2] = self._split(node[2], key)
        return low, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[0] > high[0]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high


def best_fit_decreasing(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """The shard of each item.

    Without ``shards``, a new shard opens when none has room.  With it, their
    number is fixed: an item that fits nowhere enters the emptiest one.
    """
    tree, placed = RoomTree(), [0] * len(sizes)
    opened = shards or 0
    for shard in range(opened):
        tree.add(capacity, shard)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take_tightest(sizes[i])
        if found is None:
            if shards is None:
                found, opened = (capacity, opened), opened + 1
            else:
                found = tree.take_widest()
        room, placed[i] = found
        tree.add(room - sizes[i], placed[i])
    return placed


def even_shards(sizes: list[int], shards: int) -> list[int]:
    """Best-fit placing with the capacity that makes shards even; an item over
    the even share of what is left gets a shard to itself."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    rest, alone = sum(sizes), 0
    while alone < min(shards - 1, len(order)) and sizes[order[alone]] * (shards - alone) > rest:
        rest -= sizes[order[alone]]
        alone += 1
    placed = [0] * len(sizes)
    for shard, i in enumerate(order[:alone]):
        placed[i] = shard
    others = order[alone:]
    capacity = -(-rest // (shards - alone))
    for i, shard in zip(others, best_fit_decreasing([sizes[i] for i in others], capacity, shards - alone), strict=True):
        placed[i] = alone + shard
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and eight), ``text_crc32``,
    ``shard``, and ``slot``, which numbers the rows of a shard without gaps.

    A null text has no bytes and stands with empty ones.  Repeated rows stay
    together as equal texts.
    """
    texts = id_and_text(docs)
    rows = texts.select(
        "doc_id",
        (F.octet_length("text") + BYTES_OF_ROW).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(F.sha2("text", 256)).alias("group"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "shard_rows")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard_groups")
    total = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    is_large = F.col("size") * (shards * PARTS_OF_SHARD) > total
    bundles = shards * PARTS_OF_SHARD // 2
    # Large groups keep their own name, at most shards * PARTS_OF_SHARD of them.
    item = F.when(is_large, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(bundles)).cast("string").cast("binary"))
    groups = groups.withColumn("item", item)
    items = groups.groupBy("item").agg(F.sum("size").alias("size")).orderBy("item").collect()
    placed = even_shards([r["size"] for r in items], shards)
    chosen = docs.sparkSession.createDataFrame(
        [(bytes(r["item"]), s) for r, s in zip(items, placed, strict=True)], "item binary, shard int"
    )
    groups = stored(groups.join(F.broadcast(chosen), "item").select("group", "shard"), "group_shards")
    rows = stored(rows.join(groups, "group").drop("group"), "sharded_rows")
    # Rows are numbered within the part they were read from, after those of earlier parts.
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    numbered = rows.withColumn("within", within).join(starts, ["shard", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
