"""A trie of conversation prefixes: which beginnings conversations share, and what sharing saves.

Every distinct beginning is a node, named by a checksum of its turns, so that conversations meet at their common nodes
by one grouping. A node belongs to the smallest of its conversations. The nodes of one conversation then follow
each other down to its end and form a branch, which hangs on a node of another one. Sums over subtrees are taken over the
tree of branches first, which is far smaller and lower than the trie, and then along each branch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiclass.session import checkpointed, job_dir

#: Ids joined into one piece of text before a node's ids are hashed in order.
PIECE_IDS = 1_000

_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)
_NOBODY = hashlib.sha256(b"").hexdigest()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: a conversation's turns in order, as checksums and lengths in code points.

    ``turns`` has ``conv_id, turn, role, text``; further columns are ignored. A null role or text
    counts as empty. Null turns come first, ties go by role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))

    def shortened(turn: Column) -> Column:
        digest = F.md5(F.concat(F.md5(turn["role"].cast("binary")), turn["text"]).cast("binary"))
        return F.struct(F.unhex(digest).alias("digest"), F.length(turn["text"]).cast("long").alias("chars"))

    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select("conv_id", F.transform("turns", shortened).alias("turns"))


def _with_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, name, path, chars``: the name of each prefix, from the empty one on, and the code points of its last turn."""

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for digests in batch["digests"]:
                path = [b""]
                for digest in digests:
                    path.append(hashlib.md5(path[-1] + digest).digest())
                paths.append(path)
            chars = [[0, *c] for c in batch["chars"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "name": [path[-1] for path in paths], "path": paths, "chars": chars})

    flat = conversations.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.chars").alias("chars"))
    return flat.mapInPandas(follow, "conv_id long, name binary, path array<binary>, chars array<long>")


def _nodes(members: DataFrame) -> DataFrame:
    """``name, parent, depth, owner, n, leaf, saved``: each distinct prefix, with its smallest conversation as ``owner``."""
    parents = F.concat(F.array(F.lit(None).cast("binary")), F.slice("path", 1, F.size("path") - 1))
    steps = F.arrays_zip(F.col("path").alias("name"), parents.alias("parent"), F.col("chars").alias("chars"))
    turns = members.select("conv_id", (F.size("path") - 1).alias("last"), F.posexplode(steps).alias("depth", "step"))
    turns = turns.select("conv_id", "last", "depth", "step.*")
    # All of a prefix follows from its name; as keys, its columns need no sorting.
    found = turns.groupBy("name", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n"), F.max("last").alias("last")
    )
    leaf, saved = (F.col("last") == F.col("depth")).cast("long"), (F.col("n") - 1) * F.col("chars")
    return found.select("name", "parent", "depth", "owner", "n", leaf.alias("leaf"), saved.alias("saved"))


def _branches(nodes: DataFrame) -> DataFrame:
    """``owner, top, upper, leaves, saved``: where each branch begins, and the owner of the node on which it hangs."""
    own = nodes.groupBy("owner").agg(
        F.min(F.struct("depth", "parent")).alias("first"), F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")
    )
    own = own.select("owner", F.col("first.depth").alias("top"), F.col("first.parent").alias("parent"), "leaves", "saved")
    above = nodes.select(F.col("name").alias("parent"), F.col("owner").alias("upper"))
    return own.join(above, "parent", "left").drop("parent")


def _rolled_up(branches: DataFrame) -> DataFrame:
    """``branches`` with ``leaves`` and ``saved`` taken over all that hangs on them, directly or not.

    Every round adds what stands twice as far below, so as many rounds are needed as the height of the tree has bits.
    """
    up = branches.withColumn("next", F.col("upper"))
    while True:
        hanging = up.where(F.col("next").isNotNull())
        if hanging.isEmpty():
            return up.drop("next")
        below = hanging.groupBy(F.col("next").alias("owner")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        above = hanging.select(F.col("owner").alias("next"), F.col("next").alias("after"))
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")]
        joined = up.join(below, "owner", "left").join(above, "next", "left")
        up = checkpointed(joined.select("owner", "top", "upper", *sums, F.col("after").alias("next")))


def _id_digests(members: DataFrame) -> DataFrame:
    """``name, ends_sha256``: checksum of the ascending, comma-joined ids of each node's own conversations.

    Ids are sorted and joined in pieces by many tasks; only the pieces of one node meet in one task, which
    reads them as a stream.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, ids = batch["name"].tolist(), batch["conv_id"].tolist()
            starts = [i for i, name in enumerate(names) if not i or name != names[i - 1]]
            ends = [*starts[1:], len(names)]
            cuts = [(i, min(i + PIECE_IDS, end)) for start, end in zip(starts, ends, strict=True) for i in range(start, end, PIECE_IDS)]
            out = [(names[i], ids[i], ",".join(map(str, ids[i:end]))) for i, end in cuts]
            yield pd.DataFrame(out, columns=["name", "least", "ids"])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch["name"], batch["ids"], strict=True):
                if name == now:
                    state.update(b",")
                else:
                    done += [(now, state.hexdigest())] if now is not None else []
                    now, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if now is not None:
            yield pd.DataFrame({"name": [now], "ends_sha256": [state.hexdigest()]})

    ordered = members.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    pieces = ordered.mapInPandas(join, "name binary, least long, ids string")
    return pieces.repartition("name").sortWithinPartitions("name", "least").mapInPandas(digest, "name binary, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations`` (``conv_id, turns`` as :func:`ordered_turns` returns them).

    A node of depth ``d`` is a sequence of ``d`` turns; its members are the conversations that begin with it.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``, null for the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens`` (code points
    that need no second pass: each node's last text for all members but one, over the subtree) and ``ends_sha256``
    (checksum of the ids of conversations that end there). A conversation without turns ends at the root. An empty
    table gives no rows; a conversation is one row, so its turns must fit a task, but not their texts.
    """
    spark = conversations.sparkSession
    at = job_dir(spark, "conversation_paths", unique=True)
    _with_paths(conversations).write.parquet(at)
    members = spark.read.parquet(at)
    if members.isEmpty():
        return spark.createDataFrame([], _SCHEMA)
    nodes = checkpointed(_nodes(members))
    branches = _rolled_up(checkpointed(_branches(nodes)))
    hanging = branches.where(F.col("upper").isNotNull()).groupBy(F.col("upper").alias("owner"), (F.col("top") - 1).alias("depth"))
    hanging = hanging.agg(F.count("*").alias("branches"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    known = nodes.join(_id_digests(members), "name", "left").join(hanging, ["owner", "depth"], "left")
    known = known.join(branches.select("owner", "top", "upper"), "owner")

    upwards = Window.partitionBy("owner").orderBy(F.desc("depth"))
    below = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    goes_on = F.lag("depth").over(upwards).isNotNull().cast("long")
    return known.select(
        F.col("owner").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == F.col("top"), F.col("upper")).otherwise(F.col("owner")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        (goes_on + F.coalesce("branches", F.lit(0))).alias("n_children"),
        F.sum(F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).over(below).alias("n_leaves"),
        F.sum(F.col("saved") + F.coalesce("more_saved", F.lit(0))).over(below).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"),
    )
