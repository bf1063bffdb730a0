"""A trie of conversation beginnings, to see which prompts are shared and what caching them would save.

Conversations are dealt to shards by ranges of ids. In a shard, an index lists
for each position and turn the conversations that have this turn there, as a
bitset. Going down from the root, a node's conversations and the lists of the
next position give its children by intersection. Equal nodes of several shards
are then put together; only digests of the turns leave the rows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import settle

# Ids per shard, and so the length of its bitsets.
SHARD_IDS = 512
NODES = ("shard long, node binary, parent binary, depth long, conv_id long, n_convs long, bytes long, ends string")
ROOT = bytes(16)


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(turns: pa.Table) -> pa.Table:
    """The trie of one shard; turns have a ``shard``, ``conv_id``, ``turn``, ``digest`` and ``bytes``."""
    order = [("conv_id", "ascending"), ("turn", "ascending"), ("digest", "ascending")]
    turns = turns.take(pc.sort_indices(turns, order, null_placement="at_start"))
    ids, first, sizes = np.unique(turns["conv_id"].to_numpy(), return_index=True, return_counts=True)
    digests, lengths = turns["digest"].to_pylist(), turns["bytes"].to_pylist()
    postings: list[dict[bytes, int]] = []
    stops: dict[int, int] = defaultdict(int)
    sequences = []
    for i, (at, size) in enumerate(zip(first.tolist(), sizes.tolist())):
        own = [k for k in range(at, at + size) if digests[k] is not None]
        sequences.append(own)
        stops[len(own)] |= 1 << i
        for depth, k in enumerate(own):
            if depth == len(postings):
                postings.append(defaultdict(int))
            postings[depth][digests[k]] |= 1 << i
    out = []
    open_nodes = [((1 << len(ids)) - 1, ROOT, None, 0, 0)]
    while open_nodes:
        members, node, parent, depth, length = open_nodes.pop()
        ended = members & stops[depth]
        ends = ",".join(str(ids[i]) for i in _members(ended)) if ended else None
        out.append((node, parent, depth, int(ids[(members & -members).bit_length() - 1]), members.bit_count(), length, ends))
        left = members ^ ended
        while left:
            turn = sequences[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth][digests[turn]]
            left ^= child
            key = hashlib.blake2b(node + digests[turn], digest_size=16).digest()
            open_nodes.append((child, key, node, depth + 1, lengths[turn]))
    columns = [list(column) for column in zip(*out)]
    return pa.table([pa.array([turns["shard"][0].as_py()] * len(out), pa.int64()), pa.array(columns[0], pa.binary()),
                     pa.array(columns[1], pa.binary()), *[pa.array(c, pa.int64()) for c in columns[2:6]],
                     pa.array(columns[6], pa.string())],
                    ["shard", "node", "parent", "depth", "conv_id", "n_convs", "bytes", "ends"])


def shard_totals(nodes: pa.Table) -> pa.Table:
    """What a shard adds to the totals of its nodes' subtrees.

    A node counts in the shard of its smallest conversation only, and that
    shard knows all nodes above it.
    """
    nodes = nodes.sort_by("depth")
    keys, parents = nodes["node"].to_pylist(), nodes["parent"].to_pylist()
    place = {key: i for i, key in enumerate(keys)}
    convs, own = nodes["conv_id"].to_pylist(), nodes["own"].to_numpy()
    leaves = (own & (nodes["n_children"].to_numpy() == 0)).astype(np.int64).tolist()
    saved = (own * (nodes["n_convs"].to_numpy() - 1) * nodes["bytes"].to_numpy()).tolist()
    above = [None] * len(keys)
    for i in range(len(keys) - 1, 0, -1):
        up = place[parents[i]]
        leaves[up] += leaves[i]
        saved[up] += saved[i]
        above[i] = convs[up]
    return pa.table([pa.array(keys, pa.binary()), pa.array(above, pa.int64()), pa.array(leaves, pa.int64()),
                     pa.array(saved, pa.int64())], ["node", "parent_conv_id", "n_leaves", "saved_tokens"])


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lists in the order of shards; a long list is never held as a whole."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ends.encode())
        yield _digests(done)
    if current is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      ["node", "ends_sha256"])


def prefix_nodes(turns: DataFrame, silent: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations: the first ``depth`` turns, each a role and a text.

    ``conv_id`` is the smallest conversation that starts so, and with ``depth``
    names the node; ``parent_conv_id`` is that of the node above, null for the
    root. ``n_leaves`` and ``saved_tokens`` are totals of the subtree: its
    childless nodes, and the UTF-8 bytes of turns that need not be read again
    when each beginning is kept. ``ends_sha256`` digests the ids of the
    conversations that end at the node, in numeric order.

    Turns are ordered by number, null first, and equal numbers by content;
    repeated rows are repeated turns. Null roles and texts are empty. Rows
    without a conversation id are left out. ``silent`` may list conversations
    without any turn, which belong to the root only. Without conversations
    there is no node. A shard holds a few numbers per turn of at most
    ``SHARD_IDS`` conversations.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    conv = F.col(conv_col).cast("long")
    rows = turns.select(conv.alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), digest.alias("digest"),
                        F.octet_length(text).cast("long").alias("bytes"))
    if silent is not None:
        rows = rows.unionByName(silent.select(conv.alias("conv_id")), allowMissingColumns=True)
    shard = F.floor(F.col("conv_id") / F.lit(SHARD_IDS)).cast("long")
    parts = settle(rows.filter("conv_id is not null").withColumn("shard", shard).groupBy("shard")
                   .applyInArrow(shard_nodes, NODES), "shard_nodes")
    whole = parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                                      F.first("parent").alias("parent"), F.first("depth").alias("depth"),
                                      F.first("bytes").alias("bytes"))
    whole = settle(whole, "nodes")
    children = whole.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    whole = settle(whole.join(children, "node", "left").fillna(0, "n_children"), "nodes")
    known = parts.select("shard", "node").join(whole, "node").withColumn("own", F.col("shard") == shard)
    totals = (known.groupBy("shard").applyInArrow(shard_totals, "node binary, parent_conv_id long, n_leaves long, saved_tokens long")
              .groupBy("node").agg(F.min("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"),
                                   F.sum("saved_tokens").alias("saved_tokens")))
    ends = (parts.filter("ends is not null").select("node", "shard", "ends").repartition("node")
            .sortWithinPartitions("node", "shard").mapInArrow(_digest_lists, "node binary, ends_sha256 string"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return whole.join(totals, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
