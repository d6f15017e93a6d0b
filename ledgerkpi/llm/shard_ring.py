"""Dealing documents to shards on a consistent-hash ring with bounded loads.

The ring has CELLS cells. Every shard owns the cells before its virtual nodes, every document lies in
the cell that a hash of its id names. No shard takes more than its fair share of rows: once it is
full, the documents that follow on the ring go on clockwise to the next virtual node whose shard has
room. Row counts then differ by one at most, and most documents stay where they are when a shard
is added or taken away.

Only the number of rows by cell (at most CELLS of them) reaches the driver, which walks the ring once.
Rows find their places by their rank within their cell.

Odd input: null texts have size 1 and rows with null or repeated ids are dealt like others. An empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkpi.llm.tables import free_name, read

CELLS = 1 << 16
NODES = 256  # virtual nodes of each shard


def ring(shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """The virtual nodes of all shards as (cell, shard), clockwise."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()) % CELLS

    return sorted((cell(s, n), s) for s in range(shards) for n in range(nodes))


def place(counts: dict[int, int], shards: int, nodes: int = NODES) -> list[tuple[int, int, int, int, int]]:
    """Walk the ring with bounded loads.

    ``counts`` has the number of rows in each cell. Returns pieces (cell, first rank, end rank, shard,
    slot of the first row): the rows of a cell with these ranks go to this shard, slot after slot.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    points = ring(shards, nodes)
    pieces = []
    for cell, rows in sorted(counts.items()):
        at, rank = bisect_left(points, (cell, -1)), 0
        while rank < rows:
            shard = points[at % len(points)][1]
            taken = min(rows - rank, room[shard] - used[shard])
            if taken:
                pieces.append((cell, rank, rank + taken, shard, used[shard]))
                used[shard] += taken
                rank += taken
            else:
                at += 1
                if at >= len(points):  # once round: full shards need no further visit
                    points = [p for p in points if used[p[1]] < room[p[1]]]
                    at = 0
    return pieces


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Columns of these names give way to the new ones.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    spot, cell, rank = (free_name(docs, n) for n in ("ring_spot", "ring_cell", "ring_rank"))
    place_of: Column = F.shiftrightunsigned(F.xxhash64(key), 48)
    counts = {r[0]: r[1] for r in docs.select(place_of.alias("cell")).groupBy("cell").count().collect()}
    layout = "cell long, first long, end long, shard int, start long"
    pieces = spark.createDataFrame(place(counts, shards), layout)

    ties = [F.col(c) for c in (key, *(c for c in docs.columns if c == "text_crc32"))]
    in_cell = Window.partitionBy(cell).orderBy(spot, *ties)
    ranked = (docs.withColumns({spot: F.xxhash64(key), cell: place_of})
              .withColumn(rank, F.row_number().over(in_cell) - 1))
    here = ((ranked[cell] == pieces["cell"]) & (ranked[rank] >= pieces["first"]) & (ranked[rank] < pieces["end"]))
    return ranked.join(pieces, here).select(
        *docs.columns, "shard", (F.col("start") + F.col(rank) - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
