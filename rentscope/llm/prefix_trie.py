"""A trie of conversations that share their first turns, and what sharing saves.

A z-fast trie holds only the nodes where conversations part or end. Each is found under
a handle: the hash of its prefix whose length, among the lengths on the edge above the
node, divides by the largest power of two. A fat binary search over these lengths leads
a conversation to the edge where it leaves the trie, in a few lookups however long it is.
Conversations are inserted in batches: only edges on which new ones leave, and turns that
the trie lacks, are worked on. At the end every edge is expanded to one row for each turn.

The trie and the hashes of all prefixes are Spark tables. A conversation of any length is
worked on in blocks of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.sources.tables import materialize

#: Turns of a conversation that are worked on together.
BLOCK = 1024
#: The first batch has one conversation in so many; the second has the others, most of which find their first turns in the trie.
FIRST_BATCH = 8
#: Ids joined in one piece before they are digested.
_PIECE_IDS = 10_000

#: Hash of no turns, as SQL.
_ROOT = "named_struct('hi', 0L, 'lo', 0L)"
_SUM = (F.sum, lambda a, b: a + b)
_XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))
_MAX = (F.max, F.greatest)
_MIN = (F.min, F.least)


def before(rows: DataFrame, order: list, totals: dict[str, tuple]) -> DataFrame:
    """Adds what the aggregates of ``totals`` are over all earlier rows of the conversation; null before the first.

    ``totals`` maps a name to (kind, column). ``rows`` needs a column ``block`` that rises with the order.
    """
    inside = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*[kind[0](column).alias(f"_{name}") for name, (kind, column) in totals.items()])
    blocks = blocks.select("conv", "block", *[kind[0](f"_{name}").over(earlier).alias(f"_{name}") for name, (kind, _) in totals.items()])
    rows = rows.withColumns({name: kind[0](column).over(inside) for name, (kind, column) in totals.items()}).join(blocks, ["conv", "block"])
    both = {name: F.coalesce(kind[1](F.col(name), F.col(f"_{name}")), name, f"_{name}") for name, (kind, _) in totals.items()}
    return rows.withColumns(both).drop(*[f"_{name}" for name in totals])


def read_turns(conversations: DataFrame) -> DataFrame:
    """Turns without their texts: ``conv``, ``number`` (from 1), two hashes ``a`` and ``b``, and ``chars``.

    Turns with the same number stand in the order of role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select(
        F.col("conv_id").alias("conv"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), F.length(text).cast("long").alias("chars")
    )
    rows = materialize(rows.withColumn("block", F.coalesce(F.expr(f"turn div {BLOCK}"), F.lit(-(1 << 63)))))
    rows = before(rows, [F.asc_nulls_first("turn"), "role", "start", "a"], {"number": (_SUM, F.lit(1))})
    return rows.select("conv", (F.coalesce("number", F.lit(0)) + 1).alias("number"), "a", "b", "chars")


def share_openings(turns: DataFrame, group: int = 100, longest: int = 6) -> tuple[DataFrame, DataFrame]:
    """Gives conversations the first turns of the one that opens their group of ``group`` ids.

    How many turns are taken over depends on the id; a conversation loses as many of its own.
    Returns the new turns (``conv``, ``depth``, ``a``, ``b``, ``chars``, ``length``) and all conversations (``conv``, ``length``).
    """
    convs = materialize(turns.groupBy("conv").agg(F.max("number").alias("turns")))
    taken = F.crc32(F.col("conv").cast("string").cast("binary")) % longest
    convs = convs.select("conv", "turns", taken.alias("taken"), (F.col("conv") - F.col("conv") % group).alias("opener"))
    convs = convs.join(convs.select(F.col("conv").alias("opener"), F.col("turns").alias("there")), "opener", "left")
    convs = convs.withColumn("shared", F.least("taken", F.coalesce("there", F.lit(0))))
    convs = materialize(convs.withColumn("length", F.col("shared") + F.greatest(F.col("turns") - F.col("taken"), F.lit(0))))
    own = turns.join(convs, "conv").where("number > taken").withColumn("depth", F.col("shared") + F.col("number") - F.col("taken"))
    opening = turns.where(F.col("number") < longest).withColumnRenamed("conv", "opener").join(convs, "opener").where("number <= shared").withColumn("depth", F.col("number"))
    columns = ["conv", "depth", "a", "b", "chars", "length"]
    return own.select(columns).union(opening.select(columns)), convs.select("conv", "length")


def hash_prefixes(turns: DataFrame) -> DataFrame:
    """Adds ``key``, a hash of all turns up to this one, ``above``, that of the turns before it, and ``passed``, their characters."""
    rows = turns.select("conv", "depth", "length", "chars", F.xxhash64("a", "depth").alias("hi"), F.xxhash64("b", "depth").alias("lo"), F.expr(f"depth div {BLOCK}").alias("block"))
    rows = before(materialize(rows), ["depth"], {"hi_above": (_XOR, F.col("hi")), "lo_above": (_XOR, F.col("lo")), "passed": (_SUM, F.col("chars"))})
    above = [F.coalesce(name, F.lit(0)) for name in ("hi_above", "lo_above")]
    key = F.struct(above[0].bitwiseXOR(F.col("hi")).alias("hi"), above[1].bitwiseXOR(F.col("lo")).alias("lo"))
    return rows.select("conv", "depth", "length", "block", key.alias("key"), F.struct(above[0].alias("hi"), above[1].alias("lo")).alias("above"), F.coalesce("passed", F.lit(0)).alias("passed"), "chars")


def _fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that divides by the largest power of two."""
    return F.expr(f"{high} & shiftleft(-1L, length(bin({low} ^ {high})) - 1)")


def find_exits(convs: DataFrame, prefixes: DataFrame, trie: DataFrame) -> DataFrame:
    """Where each conversation leaves the trie: ``conv``, ``depth`` from which on it is new, and ``node``, the edge it leaves on (null if none)."""
    by_handle = trie.select(F.col("handle").alias("key"), F.struct("node", "top", "bottom").alias("hit"))
    at = lambda depth: prefixes.select("conv", F.col("depth").alias(depth), "key")
    open_ = convs.select("conv", "length", F.lit(0).cast("long").alias("low"), F.col("length").alias("high"), F.lit(None).cast(dict(by_handle.dtypes)["hit"]).alias("found"))
    ended = open_.where("length = 0")
    open_ = open_.where("length > 0")
    while not open_.isEmpty():
        step = open_.withColumn("probe", _fattest("low", "high")).join(at("probe"), ["conv", "probe"]).join(by_handle, "key", "left")
        step = materialize(step.select("conv", "length", F.coalesce("hit.bottom", "low").alias("low"), F.when(F.col("hit").isNull(), F.col("probe") - 1).otherwise(F.col("high")).alias("high"), F.coalesce("hit", "found").alias("found")))
        ended, open_ = ended.union(step.where("low >= high")), step.where("low < high")
    # The handle of the last node was met; now see whether all turns down to it are the same.
    ended = materialize(ended.withColumn("bottom", F.coalesce("found.bottom", F.lit(0))))
    same = ended.join(at("bottom"), ["conv", "bottom"], "left").withColumn("passed", F.coalesce(F.col("key") == F.col("found.node"), F.col("found").isNull())).drop("key")
    same = materialize(same.withColumn("next", F.col("bottom") + 1))
    left = same.where("not passed").select("conv", F.col("found.top").alias("depth"), F.col("found.node").alias("node"))
    # Those that passed a node may leave on an edge below it, before its handle.
    below = same.where("passed and length > bottom").join(at("next"), ["conv", "next"]).join(trie.select(F.col("entry").alias("key"), "node"), "key", "left")
    return materialize(left.union(below.select("conv", F.col("bottom").alias("depth"), "node")))


def insert(convs: DataFrame, prefixes: DataFrame, trie: DataFrame | None) -> DataFrame:
    """The trie with a batch of different conversations (``conv``, ``length``) in it.

    One row for each node but the root: ``node`` and ``up`` (keys of the node and of the one
    above), ``top`` and ``bottom`` (their depths), ``conv`` (one that passes), ``entry`` and
    ``handle`` (keys on the edge between them), ``passed`` and ``reached`` (characters down to both).
    """
    columns = ["conv", "depth", "key", "above", "passed", "chars"]
    if trie is None:
        opened = prefixes.join(convs.select("conv"), "conv").select(*columns, (F.col("depth") == F.col("length")).alias("kept"), F.lit(0).alias("top"), F.lit(1).alias("age"))
    else:
        exits = find_exits(convs, prefixes, trie)
        touched = materialize(trie.join(exits.select("node").distinct(), "node", "left_semi"))
        new = prefixes.join(exits.select("conv", F.col("depth").alias("top")), "conv").where("depth > top")
        old = _expand(touched.select("conv", "top", "bottom")).join(prefixes, ["conv", "depth"])
        opened = new.select(*columns, (F.col("depth") == F.col("length")).alias("kept"), "top", F.lit(1).alias("age")).union(old.select(*columns, (F.col("depth") == F.col("bottom")).alias("kept"), "top", F.lit(0).alias("age")))
    # Each prefix once, under the conversation that came first.
    groups = materialize(opened.groupBy("key").agg(F.min(F.struct("age", "conv", "depth", "above", "passed", "chars", "top")).alias("row"), F.max("kept").alias("kept")).select("key", "kept", "row.*"))
    parts = groups.groupBy(F.col("above").alias("key")).agg(F.count("*").alias("ways")).where("ways > 1")
    groups = groups.join(parts, "key", "left").withColumn("node_at", F.when(F.col("kept") | F.col("ways").isNotNull(), F.col("depth")))
    groups = materialize(groups.withColumn("block", F.expr(f"depth div {BLOCK}")))
    # The node above is the last one under the same conversation, or where that one came in.
    rows = before(groups, ["depth"], {"last": (_MAX, F.col("node_at")), "first": (_MIN, F.col("depth"))})
    rows = rows.withColumn("top", F.greatest("last", F.least("first", "depth") - 1, "top").cast("long"))
    edges = rows.groupBy("conv", "top").agg(
        F.max_by("key", "depth").alias("node"), F.min_by("above", "depth").alias("up"), F.max("depth").alias("bottom"),
        F.min_by("key", "depth").alias("entry"), F.max_by("key", F.expr("depth & -depth")).alias("handle"),
        F.min("passed").alias("passed"), F.max(F.col("passed") + F.col("chars")).alias("reached"),
    )
    return materialize(edges if trie is None else edges.unionByName(trie.join(touched.select("node"), "node", "left_anti")))


def _expand(edges: DataFrame) -> DataFrame:
    """One row for each ``depth`` below ``top`` down to ``bottom``."""
    blocks = edges.withColumn("block", F.explode(F.expr(f"sequence((top + 1) div {BLOCK}, bottom div {BLOCK})")))
    return blocks.withColumn("depth", F.explode(F.expr(f"sequence(greatest(top + 1, block * {BLOCK}), least(bottom, block * {BLOCK} + {BLOCK - 1}))"))).drop("block")


def sum_subtrees(nodes: DataFrame, values: dict[str, tuple]) -> DataFrame:
    """Replaces each value by its aggregate over all nodes below and the node itself. Reaches twice as far down each time."""
    totals = materialize(nodes.select("node", *values))
    jumps = materialize(nodes.where("up is not null").select("node", "up"))
    while not jumps.isEmpty():
        below = jumps.join(totals, "node").groupBy(F.col("up").alias("node")).agg(*[kind[0](name).alias(f"_{name}") for name, kind in values.items()])
        totals = materialize(totals.join(below, "node", "left").select("node", *[F.coalesce(kind[1](F.col(name), F.col(f"_{name}")), name, f"_{name}").alias(name) for name, kind in values.items()]))
        jumps = materialize(jumps.join(jumps.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", F.col("next").alias("up")))
    return totals


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv`` of each ``node``; tasks read the ids in bounded pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        done: list[tuple[dict, str]] = []
        for batch in batches:
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests(done)
            done = []
        if node is not None:
            yield _digests([(node, state.hexdigest())])

    pieces = ends.groupBy("node", F.expr(f"conv div {_PIECE_IDS}").alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(run, "node struct<hi:long,lo:long>, digest string")


def _digests(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    kind = pa.struct([("hi", pa.int64()), ("lo", pa.int64())])
    return pa.RecordBatch.from_arrays([pa.array([x for x, _ in rows], kind), pa.array([x for _, x in rows], pa.string())], ["node", "digest"])


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns, with the conversations that start with it.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty, null
    turns come first, and turns with the same number stand in the order of role and text.
    Conversations first take over the opening of their group (:func:`share_openings`).

    Returns for each node ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that need
    not be processed again in the subtree) and ``ends_sha256`` (of the ids that end there).
    A conversation without turns ends at the root. No conversations give no rows.
    """
    turns, convs = share_openings(materialize(read_turns(conversations)))
    prefixes = materialize(hash_prefixes(turns))
    ends = prefixes.where("depth = length").select("conv", "length", F.col("key").alias("node"))
    ends = materialize(ends.union(convs.where("length = 0").select("conv", "length", F.expr(_ROOT))))
    distinct = materialize(ends.groupBy("node").agg(F.min("conv").alias("first"), F.count("*").alias("copies"), F.first("length").alias("length")))

    trie, first = None, F.pmod(F.xxhash64("conv"), F.lit(FIRST_BATCH)) == 0
    different = distinct.where("length > 0").select(F.col("first").alias("conv"), "length")
    for batch in (different.where(first), different.where(~first)):
        trie = insert(batch, prefixes, trie)

    root = convs.limit(1).select(F.expr(_ROOT).alias("node"), F.lit(None).cast("struct<hi:long,lo:long>").alias("up"), *[F.lit(0).cast("long").alias(c) for c in ("conv", "top", "bottom", "passed", "reached")])
    nodes = trie.select(root.columns).union(root)
    children = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("children"))
    nodes = materialize(nodes.join(distinct.select("node", "first", "copies"), "node", "left").join(children, "node", "left").join(digest_ids(ends), "node", "left"))
    local = nodes.select(
        "node", "up", F.coalesce("copies", F.lit(0)).alias("members"), "first", F.when(F.col("children").isNull(), 1).otherwise(0).alias("leaves"),
        (F.coalesce("copies", F.lit(0)) * F.col("reached")).alias("read"), (F.col("reached") - F.col("passed")).alias("stored"),
    )
    totals = sum_subtrees(local, {"members": _SUM, "first": _MIN, "leaves": _SUM, "read": _SUM, "stored": _SUM})

    edges = nodes.drop("first", "copies").join(totals, "node")
    edges = materialize(edges.join(totals.select(F.col("node").alias("up"), F.col("first").alias("parent")), "up", "left"))
    inner = _expand(edges.where("up is not null")).join(prefixes.select("conv", "depth", F.col("passed").alias("above")), ["conv", "depth"])
    rows = inner.unionByName(edges.where("up is null").withColumns({"depth": F.lit(0).cast("long"), "above": F.lit(0).cast("long")}))
    last = F.col("depth") == F.col("bottom")
    return rows.select(
        F.col("first").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > F.col("top") + 1, F.col("first")).otherwise(F.col("parent")).alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.when(last, F.coalesce("children", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").cast("long").alias("n_leaves"),
        # All texts from here on, less each of them once.
        (F.col("read") - F.col("members") * F.col("above") - F.col("stored") + F.col("above") - F.col("passed")).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("digest")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
