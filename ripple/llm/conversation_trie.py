"""The trie of all conversations' shared beginnings.

Each distinct sequence of first turns is a node.  Equal conversations are first collapsed into one weighted sequence with
a list of those that end there; only distinct sequences are then spread over their beginnings.

Sequences are compared by 128 bits of hash, added up turn by turn.  Running sums over a conversation keep nothing of it in
memory, and texts are not shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ripple.session import stored
from ripple.sources.tables import load

#: A node: its number of turns and the hash of their sequence.
NODE = ["depth", "high", "low"]
WORD = r"[^\x20\x09-\x0D]+"
#: Ids of conversations within such a range are listed together.
RANGE = 65_536


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, turn_hash, words``: the turns of each conversation from 1 on, and a place 0 without words.

    Turns are ordered by ``turn``, NULL first; equal ones by role, the text's first 32 characters and the text's hash.  A
    NULL role or text is empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("_turn"), role.alias("_role"),
        F.substring(text, 1, 32).alias("_start"),
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("turn_hash"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("_turn").asc_nulls_first(), "_role", "_start", "turn_hash")
    turns = turns.select("conv_id", F.row_number().over(order).alias("place"), "turn_hash", "words")
    starts = turns.filter("place = 1").select("conv_id", F.lit(0).alias("place"), F.lit(b"").alias("turn_hash"),
                                              F.lit(0).cast("long").alias("words"))
    return turns.unionByName(starts)


def with_shared_openings(turns: DataFrame, block: int = 20, longest: int = 3) -> DataFrame:
    """Let conversations begin like the first one of their block of ids.

    The first h turns of each, h being the CRC-32 of its id modulo ``longest + 1``, are replaced by those of the
    conversation with the largest id divisible by ``block`` up to its own; where that has fewer turns, or does not exist,
    fewer take their place.
    """
    opening = F.pmod(F.crc32(F.col("conv_id").cast("string")), F.lit(longest + 1))
    first = F.col("conv_id") - F.col("conv_id") % block
    own = turns.filter((F.col("place") == 0) | (F.col("place") > opening))
    heads = turns.filter((F.col("conv_id") % block == 0) & F.col("place").between(1, longest)).withColumnRenamed(
        "conv_id", "first")
    wanted = turns.filter("place = 0").select("conv_id", first.alias("first"), opening.alias("opening"))
    lent = wanted.join(heads, "first").filter("place <= opening").select(*turns.columns)
    return own.unionByName(lent)


def _paths(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``conv_id``, its node, the node before it, the last turn's words, ``whole``."""
    along = Window.partitionBy("conv_id").orderBy("place")
    turns = turns.withColumn("depth", F.row_number().over(along) - 1)
    until = along.rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("depth") == 0
    for name, seed in (("high", 1), ("low", 2)):
        one = F.when(start, F.lit(0)).otherwise(F.xxhash64(F.lit(seed), "depth", "turn_hash"))
        turns = turns.withColumn(name, F.bit_xor(one).over(until))
    return turns.select("conv_id", *NODE, F.lag("high").over(along).alias("high_before"),
                        F.lag("low").over(along).alias("low_before"), "words",
                        F.lead("depth").over(along).isNull().alias("whole"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Ids are first joined in ranges, and a node's ranges are hashed one after the other: no list is held whole.
    """
    part = F.floor(F.col("conv_id") / RANGE).alias("part")
    parts = ends.groupBy(*NODE, part).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch.column(x).to_pylist() for x in (*NODE, "ids"))):
                if here == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = here, hashlib.sha256()
                state.update(ids.encode())
            yield table(done)
        if node is not None:
            yield table([(*node, state.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        depth, high, low, digests = zip(*rows) if rows else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int32()), pa.array(high, pa.int64()),
                                           pa.array(low, pa.int64()), pa.array(digests, pa.string())],
                                          names=[*NODE, "ends_sha256"])

    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids").mapInArrow(
        digest, "depth int, high long, low long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Nodes of the trie of conversations given by ``numbered_turns``.

    Returns for each node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, NULL for the root;
    ``n_convs``, its members; ``n_children``; ``n_leaves``, nodes without children at or below it; ``saved_tokens``, the
    words that need not be repeated if the members of each node at or below it share their beginning; ``ends_sha256``, of
    the members that end there.  Without conversations there is no node.
    """
    paths = stored(_paths(turns), "conversation-beginnings")
    ends = paths.filter("whole").select("conv_id", *NODE)
    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    distinct = stored(paths.drop("whole").join(sequences.select("conv_id", "n_convs", F.col("depth").alias("length")),
                                               "conv_id"), "distinct-beginnings")
    sequences = distinct.filter("depth = length")
    inner = distinct.filter("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = distinct.join(leaves, "conv_id", "left")
    before = ["high_before", "low_before"]
    nodes = stored(weighted.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        *(F.first(c).alias(c) for c in (*before, "words"))), "conversation-nodes")

    # A node belongs to the sequence of its smallest member, which so holds one unbroken run of nodes down to its end.
    # What they save counts for all nodes above, each time once.
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = nodes.withColumn("own_saved", F.sum((F.col("n_convs") - 1) * F.col("words")).over(below))
    runs = own.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("own_saved").alias("run_saved"))
    above = distinct.join(runs, "conv_id").filter("depth < top").groupBy(*NODE).agg(
        F.sum("run_saved").alias("other_saved"))

    up = [(F.col("depth") - 1).alias("depth"), F.col("high_before").alias("high"), F.col("low_before").alias("low")]
    children = nodes.filter("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("high_before"),
                           F.col("low").alias("low_before"), F.col("conv_id").alias("parent_conv_id"))
    whole = own.join(above, NODE, "left").join(children, NODE, "left").join(_end_digests(ends), NODE, "left")
    whole = whole.join(parents, ["depth", *before], "left")
    zero = F.lit(0).cast("long")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
        (F.col("own_saved") + F.coalesce("other_saved", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the table ``conversations`` with openings shared by blocks of 20 ids."""
    return prefix_trie(with_shared_openings(numbered_turns(load(spark, folder, "conversations"))))
