"""Shards of nearly equal size by a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring (its virtual nodes). The ring is
cut into cells; a row's key decides its cell, and a cell belongs to the first
shard clockwise that still has room for it. Since no shard takes more than its
share plus a small slack, balance is guaranteed, and a new shard moves few
rows. The cells are a table of fixed length, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RING = 1 << 32


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _clockwise(cell: Column, cells: int, shards: int, virtual_nodes: int) -> Column:
    """All shards in the order in which the ring meets them after a cell."""
    start = cell.cast("bigint") * (RING // cells)
    nodes = [F.array(*[F.pmod(F.xxhash64(F.lit(s), F.lit(v)), F.lit(RING))
                       for v in range(virtual_nodes)]) for s in range(shards)]
    far = [F.array_min(F.transform(n, lambda p: F.pmod(p - start, F.lit(RING)))) for n in nodes]
    met = F.sort_array(F.array(*[F.struct(d.alias("far"), F.lit(s).alias("shard"))
                                 for s, d in enumerate(far)]))
    return F.transform(met, lambda m: m["shard"])


def _place(cells: Column, room: Column, shards: int) -> Column:
    """The shard of each cell, in the order of the array ``cells``. A cell that
    fits nowhere goes to the emptiest shard."""
    def step(state: Column, cell: Column) -> Column:
        loads = state["loads"]
        fits = F.filter(cell["order"], lambda s: F.get(loads, s) + cell["size"] <= room)
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")
        return _let(F.coalesce(F.get(fits, F.lit(0)), emptiest), lambda shard: F.struct(
            F.transform(loads, lambda x, i: x + F.when(i == shard, cell["size"]).otherwise(0))
            .alias("loads"),
            F.concat(state["placed"], F.array(shard)).alias("placed")))
    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("placed"))
    return F.aggregate(cells, start, step, lambda state: state["placed"])


def ring_cells(rows: DataFrame, shards: int, cells: int, virtual_nodes: int = 64,
               slack: float = 0.001) -> DataFrame:
    """Shard of every used cell and its first slot there, from rows with
    columns ``cell`` and ``size``: (cell, shard, first_slot). Large cells are
    placed first, so that small ones even out what is left."""
    sums = rows.groupBy("cell").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    each = sums.select(F.struct(
        (-F.col("size")).alias("first"), "cell", "size", "n",
        _clockwise(F.col("cell"), cells, shards, virtual_nodes).alias("order")).alias("c"))
    table = each.agg(F.sort_array(F.collect_list("c")).alias("cells"),
                     F.sum("c.size").alias("total"))
    room = F.ceil(F.col("total") / shards * (1 + slack))
    placed = table.withColumn("shards", _place(F.col("cells"), room, shards))
    flat = placed.select(F.explode(F.arrays_zip("cells", "shards")).alias("p")).select(
        "p.cells.cell", "p.cells.n", F.col("p.shards").alias("shard"))
    before = Window.partitionBy("shard").orderBy("cell")
    return flat.select("cell", "shard", (F.sum("n").over(before) - F.col("n")).alias("first_slot"))


def assign_shards(df: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text",
                  cells: int = 8192) -> DataFrame:
    """Shard and slot of every row: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus 1 and the shards' sizes are nearly
    equal. Slots count from 0 without gaps in every shard. Only the id decides
    a row's cell, or the text where the id is null; null texts are empty. All
    rows are kept, repeats included. The ring has ``cells`` cells. Most rows
    stay where they are when a shard is added, if that number stays the same.
    More cells make the sizes of very many shards more even.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.col(doc_id).alias("doc_id"),
                     (F.octet_length(body) + 1).cast("bigint").alias("size"),
                     F.crc32(body).alias("text_crc32"))
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("text_crc32"))
    rows = rows.withColumn("cell", F.pmod(key, F.lit(cells)).cast("int"))
    # One row a cell, however many rows there are.
    placed = F.broadcast(ring_cells(rows, shards, cells))
    within = Window.partitionBy("cell").orderBy("doc_id", "text_crc32", "size")
    slots = rows.withColumn("at", F.row_number().over(within) - 1)
    return slots.join(placed, "cell").select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("first_slot") + F.col("at")).cast("bigint").alias("slot"))


def document_shards(documents: DataFrame) -> DataFrame:
    """Eight shards of the documents, balanced by bytes."""
    return assign_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
