"""Deal documents to shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring.  A document belongs to
the first point clockwise from the hash of its id.  Each shard has room for its
fair share of rows and no more; documents that find their shard full go on
clockwise to the next shard with room.  Shards thus differ by one row at most,
and most documents stay where they are when a shard is added.

The ring is cut into cells, at least four for each point.  Only the row count of each cell
reaches the driver, which works out how many rows of a cell go to which shard;
the rows themselves are numbered within their cells in parallel.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import read_table

LEAST_CELLS = 1 << 14
VIRTUAL_NODES = 64
#: Equal rows are written out again in runs of at most so many.
RUN_ROWS = 10_000


def ring_cells(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> int:
    """Number of cells; the same for all usual numbers of shards, so that rows keep their cells."""
    return max(LEAST_CELLS, 1 << (4 * shards * virtual_nodes - 1).bit_length())


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> dict[int, int]:
    """Cell of each virtual node, with its shard; a taken cell sends it one further."""
    owner: dict[int, int] = {}
    cells = ring_cells(shards, virtual_nodes)
    for node in range(virtual_nodes):
        for shard in range(shards):
            digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
            cell = int.from_bytes(digest[:8], "big") % cells
            while cell in owner:
                cell = (cell + 1) % cells
            owner[cell] = shard
    return owner


def place_cells(counts: dict[int, int], shards: int,
                virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot): where the rows of each cell go."""
    owner = ring(shards, virtual_nodes)
    nodes = sorted(owner)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, done, placed = [0] * shards, dict.fromkeys(counts, 0), []
    onward = [*range(1, len(nodes)), 0]  # from a node of a full shard, where to look next

    def place(cell: int, shard: int) -> None:
        taken = min(counts[cell] - done[cell], room[shard] - used[shard])
        if taken:
            placed.append((cell, done[cell], done[cell] + taken, shard, used[shard]))
            used[shard] += taken
            done[cell] += taken

    first = {cell: bisect_left(nodes, cell) % len(nodes) for cell in sorted(counts)}
    for cell, node in first.items():  # everyone's own shard first, then what overflows
        place(cell, owner[nodes[node]])
    for cell, node in first.items():
        while done[cell] < counts[cell]:
            passed = []
            while used[owner[nodes[node]]] == room[owner[nodes[node]]]:
                passed.append(node)
                node = onward[node]
            for full in passed:
                onward[full] = node
            place(cell, owner[nodes[node]])
    return placed


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Null keys share one place on the ring.  Equal rows are counted before they are
    moved, so that one row repeated very often does not fill a single task; each
    copy still gets its own slot.  An empty table stays empty.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    place = F.xxhash64(F.col(key))
    cell = F.pmod(place, F.lit(ring_cells(shards, virtual_nodes))).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    plan = rows.sparkSession.createDataFrame(
        place_cells(counts, shards, virtual_nodes),
        "cell int, low long, high long, shard int, first_slot long")
    copies = (rows.select(place.alias("place"), cell.alias("cell"), F.struct(*columns).alias("row"))
              .groupBy("cell", "place", "row").agg(F.count(F.lit(1)).alias("copies")))
    order = (Window.partitionBy("cell").orderBy("place", "row")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (copies.withColumn("end", F.sum("copies").over(order))
              .withColumn("run", F.explode(F.expr(
                  f"sequence(end - copies, end - 1, {RUN_ROWS}L)")))
              .withColumn("rank", F.explode(F.expr(
                  f"sequence(run, least(run + {RUN_ROWS}, end) - 1)"))))
    return (ranked.join(F.broadcast(plan), "cell")  # at most one row for each cell and each shard
            .where("rank >= low and rank < high")
            .select(*[F.col("row")[name].alias(name) for name in columns], "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document; row counts of shards differ by one at most."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
