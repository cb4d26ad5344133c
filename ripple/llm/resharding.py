"""Resharding with the fewest bytes moved, as a minimum-cost flow of blocks of documents."""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.session import scratch_path, stored
from ripple.sources.tables import load

#: Bytes that a document takes besides its text.
OVERHEAD = 16


def min_cost_flow(arcs: list[tuple[object, object, int, float]], source: object, sink: object) -> list[int]:
    """Flow on each arc ``(from, to, capacity, cost per unit)`` of a largest flow of least cost.

    Augments along the cheapest path that is left until there is none.  Costs are not negative.
    """
    ends, room, price = [], [], []
    leaving = defaultdict(list)
    for start, end, capacity, cost in arcs:
        leaving[start].append(len(ends))
        leaving[end].append(len(ends) + 1)
        ends += [end, start]
        room += [capacity, 0]
        price += [cost, -cost]
    while True:
        cheapest, by = {source: 0.0}, {}
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for arc in leaving[node]:
                cost = cheapest[node] + price[arc]
                if room[arc] and cost < cheapest.get(ends[arc], float("inf")) - 1e-9:
                    cheapest[ends[arc]], by[ends[arc]] = cost, arc
                    waiting.append(ends[arc])
        if sink not in by:
            return room[1::2]
        path, node = [], sink
        while node != source:
            path.append(by[node])
            node = ends[by[node] ^ 1]
        amount = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= amount
            room[arc ^ 1] += amount


def transfers(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Blocks to keep or move so that all ``shards`` hold as many documents, give or take one.

    ``classes`` has the number and bytes of documents of each old shard in classes of rising size: ``(shard, documents,
    bytes)``.  Returns ``(old, first, end, new, slot)``: of the old shard's documents, smallest first, those from
    ``first`` up to ``end`` go to places from ``slot`` on of shard ``new``.
    """
    old: dict[int, int] = defaultdict(int)
    for shard, documents, _ in classes:
        old[shard] += documents
    each, more = divmod(sum(old.values()), shards)
    arcs = [("source", ("old", i), n, 0.0) for i, n in old.items()]
    stay = {i: len(arcs) + k for k, i in enumerate(i for i in old if 0 <= i < shards)}
    arcs += [(("old", i), ("new", i), old[i], 0.0) for i in stay]
    arcs += [(("old", i), "moved", n, size / n) for i, n, size in classes]
    inward = len(arcs)
    arcs += [("moved", ("new", j), each + 1, 0.0) for j in range(shards)]
    arcs += [(("new", j), "sink", each, 0.0) for j in range(shards)]
    arcs += [(("new", j), "odd", 1, 0.0) for j in range(shards)] + [("odd", "sink", more, 0.0)]
    flow = min_cost_flow(arcs, "source", "sink")
    kept = {i: flow[arc] for i, arc in stay.items()}
    blocks = [(i, old[i] - n, old[i], i, 0) for i, n in kept.items() if n]
    open_places = deque((j, kept.get(j, 0), flow[inward + j]) for j in range(shards) if flow[inward + j])
    for i, n in sorted(old.items()):
        first, end = 0, n - kept.get(i, 0)
        while first < end:
            j, slot, free = open_places.popleft()
            taken = min(free, end - first)
            blocks.append((i, first, first + taken, j, slot))
            first += taken
            if free > taken:
                open_places.appendleft((j, slot + taken, free - taken))
    return blocks


def _measured(documents: DataFrame, *more: str) -> DataFrame:
    """Id, size, checksum and old shard of ``documents``, and the columns ``more``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32"),
                            F.coalesce(F.col("old_shard").cast("int"), F.lit(-1)).alias("old_shard"), *more)


def reshard(documents: DataFrame, shards: int) -> DataFrame:
    """Spread ``documents`` (``doc_id, text, old_shard``) over ``shards`` shards of as many rows, give or take one.

    Each old shard keeps what fits and gives up its smallest documents.  Returns ``doc_id, size, text_crc32, law,
    shard, slot, grown_shard, old_shard``; slots of a shard run from 0 without gaps.  A NULL text counts as empty, a
    NULL old shard as -1.  The driver reads one row per partition and shard and one per shard and size class.
    """
    rows = _measured(documents)
    order = ["old_shard", "size", "doc_id"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()),
                  "rows-by-size")
    pieces = rows.groupBy("old_shard", "part").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    before = Window.partitionBy("old_shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("old_shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("begin")).alias("shift"))
    classes = (rows.groupBy("old_shard", F.floor(4 * F.log2("size")).alias("class"))
               .agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).orderBy("old_shard", "class").collect())
    blocks = transfers([(x.old_shard, x.n, x.bytes) for x in classes], shards)
    blocks = documents.sparkSession.createDataFrame(
        blocks, "old_shard int, first long, end long, shard int, first_slot long")
    place = F.col("at") + F.col("shift")
    return (rows.join(F.broadcast(pieces), ["old_shard", "part"]).withColumn("place", place)
            .join(F.broadcast(blocks), "old_shard").filter("place >= first and place < end")
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    (F.col("first_slot") + F.col("place") - F.col("first")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "old_shard"))


def rewrite_shards(documents: DataFrame, placed: DataFrame, folder: str) -> list[int]:
    """Write the shards whose rows change to ``folder`` as ``shard=<n>`` and return their numbers.

    ``placed`` is what :func:`reshard` returned for ``documents``.  Shards that are not in the result keep their files.
    """
    moved = placed.filter("shard != old_shard")
    affected = sorted(x[0] for x in moved.select("shard").union(moved.select("old_shard")).distinct().collect())
    (documents.drop("old_shard", "shard", "slot")
     .join(placed.filter(F.col("shard").isin(affected)).select("doc_id", "shard", "slot"), "doc_id")
     .repartition("shard", F.floor(F.col("slot") / 100_000)).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder, compression="zstd"))
    return affected


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Move ``documents`` from shards that each hold whole sources to 40 shards of equal row counts.

    Shards whose rows change are written to a new folder ``shards-*`` under the shared checkpoint folder, and their rows
    in the result are read from there.
    """
    source = (F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % 40).cast("int")
    documents = load(spark, folder, "documents").withColumn("old_shard", source)
    placed = reshard(documents, 40)
    path = scratch_path(spark, "shards")
    affected = rewrite_shards(documents, placed, path)
    columns = documents.drop("old_shard", "shard", "slot").schema.add("slot", "long").add("shard", "integer")
    written = _measured(spark.read.schema(columns).parquet(path).withColumn("old_shard", source), "shard", "slot")
    return placed.filter(~F.col("shard").isin(affected)).unionByName(
        written.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})).select(placed.columns)
