"""The prefix trie of conversations: which openings they share, from vertical bitmaps intersected depth first.

Conversations are dealt, in order of their ids, to shards of a bounded number of turns. A shard indexes each
(position, turn) with the bitset of its conversations. From the root on, the conversations of a node are intersected
with those bitsets, which gives its children, their sizes and the conversations that end there. The nodes of all
shards are then added up by the hash of their path, so an opening that very many conversations share costs one row
for each shard. Very long conversations are cut into segments, which go through the same steps.

Two turns are equal if role and text are; paths are known by 128-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.llm.sharding import numbered
from switchboard.operators.storage import stored

SHARD = 1 << 13  # turns
_COLUMNS = ["shard", "segment", "conv_id", "depth", "a", "b", "bytes", "goes_on"]


def _wrapped(total: str) -> Column:
    """An exact sum of 64-bit values as a 64-bit value that has wrapped around."""
    rest = f"pmod({total}, {1 << 64})"
    return F.expr(f"CAST(IF({rest} >= {1 << 63}, {rest} - {1 << 64}, {rest}) AS long)").alias(total)


def shards(turns: DataFrame, conversations: DataFrame | None, size: int) -> tuple[DataFrame, DataFrame]:
    """Rows that the shards index, and a row for each conversation (conv_id, shard, turns, bytes).

    For each segment of a conversation there is a first row with the hash and bytes of all that precedes it.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    own = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("is_turn"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))
    ids = own.select("conv_id") if conversations is None else own.select("conv_id").union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast(own.schema["turn"].dataType).alias("turn"),
                                   none.alias("a"), none.alias("b"), none.alias("bytes"))
    rows = numbered(own.union(starts), ["conv_id", "is_turn", "turn", "a", "b"], "row")
    convs = stored(rows.groupBy("conv_id").agg(F.min("row").alias("first"), (F.count(F.lit(1)) - 1).alias("turns"), F.sum("bytes").alias("bytes"))
                   .withColumn("shard", F.expr(f"first div {size}")), "trie-conversations")
    depth = F.col("row") - F.col("first")
    placed = (rows.join(convs.select("conv_id", "first", "shard", "turns"), "conv_id").withColumn("depth", depth)
              .withColumn("segment", F.expr(f"greatest(depth - 1, 0) div {size}")).withColumn("goes_on", F.expr(f"turns > (segment + 1) * {size}")))
    # A turn's hash takes in its position; the sum of the hashes up to a turn then stands for the path there.
    here = F.col("is_turn") == 1
    placed = placed.select("shard", "segment", "conv_id", "depth", F.when(here, F.xxhash64("depth", "a", "b")).otherwise(none).alias("a"),
                           F.when(here, F.xxhash64("b", "a", "depth")).otherwise(none).alias("b"), "bytes", "goes_on")
    long = placed.join(convs.where(F.col("turns") > size).select("conv_id", "turns"), "conv_id")
    parts = long.groupBy("conv_id", "shard", "turns", "segment").agg(
        *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("a", "b", "bytes")])
    before = "SUM({0}) OVER (PARTITION BY conv_id ORDER BY segment)"
    entries = parts.select("shard", (F.col("segment") + 1).alias("segment"), "conv_id", "turns", *[F.expr(before.format(c)).alias(c) for c in ("a", "b", "bytes")])
    entries = entries.where(F.col("turns") > F.col("segment") * size).select(
        "shard", "segment", "conv_id", (F.col("segment") * size).alias("depth"), _wrapped("a"), _wrapped("b"),
        F.col("bytes").cast("long").alias("bytes"), (F.col("turns") > (F.col("segment") + 1) * size).alias("goes_on"))
    return stored(placed.select(*_COLUMNS).union(entries.select(*_COLUMNS)), "trie-rows"), convs


@dataclass
class Nodes:
    """Nodes of one shard. Each has a row of its first conversation, the number of its conversations, and those that end there."""

    row: np.ndarray
    count: np.ndarray
    ends: list[np.ndarray]
    members: list[np.ndarray]


def bits(members: int) -> np.ndarray:
    """The positions of the set bits, ascending."""
    raw = np.frombuffer(members.to_bytes((members.bit_length() + 7) // 8, "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def descend(keys: np.ndarray, begin: np.ndarray, goes_on: np.ndarray) -> Nodes:
    """All nodes of conversations i with the turns keys[begin[i]:begin[i + 1]], the first of which stands for the start.

    Equal keys are equal turns at equal positions. A node that one conversation has alone starts a chain of such nodes.
    """
    order = np.argsort(keys, kind="stable")
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    edges = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1], [True]]))
    posting = np.full(len(keys), -1)  # of each row, its turn's bitset, if more than one conversation has the turn
    index: list[int] = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if high - low > 1:
            flags = np.zeros(len(begin), dtype=np.uint8)
            flags[owner[order[low:high]]] = 1
            posting[order[low:high]] = len(index)
            index.append(int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little"))
    posting, starts = posting.tolist(), begin.tolist()
    over: dict[int, int] = {}  # by number of rows, the conversations with no more
    for i, size in enumerate(np.diff(begin).tolist()):
        over[size] = over.get(size, 0) | (1 << i)
    row, count, ends, members = [], [], [], []
    stack = [((1 << (len(begin) - 1)) - 1, -1)]
    while stack:
        own, depth = stack.pop()
        if depth >= 0:
            ended = own & over.get(depth + 1, 0)
            first = (own & -own).bit_length() - 1
            row.append(starts[first] + depth)
            count.append(own.bit_count())
            members.append(bits(own))
            done = bits(ended)
            ends.append(done[~goes_on[done]])
            own ^= ended
        rest = own
        while rest:
            i = (rest & -rest).bit_length() - 1
            at = starts[i] + depth + 1
            child = own & index[posting[at]] if posting[at] >= 0 else 1 << i
            rest &= ~child
            if child & (child - 1):
                stack.append((child, depth + 1))
                continue
            chain, alone = range(at, starts[i + 1]), np.array([i])
            row.extend(chain)
            count.extend([1] * len(chain))
            members.extend([alone] * len(chain))
            ends.extend([alone[:0]] * (len(chain) - 1) + [alone[:0] if goes_on[i] else alone])
    return Nodes(np.array(row, dtype=np.int64), np.array(count, dtype=np.int64), ends, members)


NODES = ("a long, b long, parent_a long, parent_b long, depth long, first long, count long, bytes_before long, shard long, ends array<long>, "
         "borrowed long, first_borrowed long, leaves long")


def shard_nodes(rows: pa.Table, facts: pa.Table | None = None) -> pa.Table:
    """The nodes of one segment of a shard; `facts` has what is known of its conversations (conv_id, borrowed, leaf)."""
    rows = rows.sort_by([("conv_id", "ascending"), ("depth", "ascending")])
    conv, depth, size = (rows.column(c).to_numpy() for c in ("conv_id", "depth", "bytes"))
    a, b = (rows.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
    begin = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1], [True]]))
    of = np.repeat(begin[:-1], np.diff(begin))
    goes_on = rows.column("goes_on").to_numpy(zero_copy_only=False)[begin[:-1]]
    found = descend(a ^ (b * np.uint64(0x9E3779B97F4A7C15)), begin, goes_on)

    def so_far(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
        return total[1:] - total[of]

    # The first row of a later segment stands for a node that the segment before has already.
    first_row = depth[found.row] == (depth[of[found.row]] if len(found.row) else 0)
    keep = np.flatnonzero(~first_row | (depth[found.row] == 0))
    at = found.row[keep]
    path_a, path_b, path_bytes = so_far(a), so_far(b), so_far(size)
    ends = [conv[begin[found.ends[i]]] for i in keep.tolist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ends])]).astype(np.int32)
    columns = [path_a[at].view(np.int64), path_b[at].view(np.int64), (path_a[at] - a[at]).view(np.int64), (path_b[at] - b[at]).view(np.int64), depth[at], conv[at],
               found.count[keep], path_bytes[at] - size[at], np.full(len(at), rows.column("shard")[0].as_py())]
    columns = [pa.array(x, pa.int64()) for x in columns]
    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *ends]), pa.int64())))
    if facts is None:
        columns += [pa.nulls(len(at), pa.int64())] * 3
    else:
        facts = facts.sort_by("conv_id")
        borrowed, leaf = facts.column("borrowed").to_numpy(), facts.column("leaf").to_numpy()
        members = [found.members[i] for i in keep.tolist()]
        columns += [pa.array([int(borrowed[m].sum()) for m in members], pa.int64()), pa.array([int(borrowed[m[0]]) for m in members], pa.int64()),
                    pa.array([int(leaf[m].sum()) for m in members], pa.int64())]
    return pa.Table.from_arrays(columns, names=[c.split()[0] for c in NODES.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the conversations that end at each.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conversations (conv_id), without turns.
    Turns are ordered by `turn`, null first, and equal ones by hashes of their content. A null role or text is empty;
    rows without conv_id are left out; repeated rows are turns of their own; other columns are ignored. Without
    conversations there is no node, not even the root.

    Nodes have the columns node_a and node_b (together the node's key), conv_id (the smallest conversation there),
    depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes below or here) and saved_tokens: the bytes of
    text, here and below, that would not be needed if each node were kept once. Ends have node_a, node_b, shard and
    conv_ids; a node's lists follow each other by shard.
    """
    rows, convs = shards(turns, conversations, shard)
    keys = ["shard", "segment"]
    found = stored(rows.groupBy(*keys).applyInArrow(lambda part: shard_nodes(part), NODES), "trie-parts")
    nodes = stored(found.groupBy("a", "b").agg(
        F.min("first").alias("conv_id"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"), F.first("depth").alias("depth"),
        F.first("bytes_before").alias("bytes_before"), (F.sum("count") == F.sum(F.size("ends"))).cast("long").alias("leaf")), "trie-nodes")
    # The smallest conversation of a node owns it. A conversation borrows what comes before the first node that it owns.
    owners = nodes.groupBy("conv_id").agg(F.min("bytes_before").alias("borrowed"), F.max("leaf").alias("leaf"))
    facts = (convs.join(owners, "conv_id", "left")
             .select("shard", F.explode(F.expr(f"sequence(0L, greatest(turns - 1, 0) div {shard})")).alias("segment"), "conv_id",
                     F.coalesce("borrowed", "bytes").alias("borrowed"), F.coalesce("leaf", F.lit(0)).alias("leaf")))
    sums = rows.groupBy(*keys).cogroup(facts.groupBy(*keys)).applyInArrow(lambda a, b: shard_nodes(a, b), NODES)
    zero = F.lit(0).cast("long")
    # What is the same in all shards travels as one value; children count where their parent lies.
    place = F.struct("depth", "bytes_before", "parent_a", "parent_b")
    parts = sums.select("a", "b", place.alias("place"), "count", "borrowed", "leaves", F.struct("first", "first_borrowed").alias("owner"), zero.alias("children")).union(
        nodes.where("depth > 0").select("parent_a", "parent_b", F.lit(None), zero, zero, zero, F.lit(None), F.lit(1).cast("long")))
    total = parts.groupBy("a", "b").agg(F.max("place").alias("place"), F.sum("count").alias("n_convs"), F.sum("borrowed").alias("borrowed"),
                                        F.sum("leaves").alias("n_leaves"), F.min("owner").alias("owner"), F.sum("children").alias("n_children"))
    total = total.select("*", "place.*", "owner.*")
    parents = nodes.select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    whole = total.join(parents, (F.col("depth") > 0) & (F.col("parent_a") == F.col("above_a")) & (F.col("parent_b") == F.col("above_b")), "left")
    saved = F.col("borrowed") - F.col("first_borrowed") - (F.col("n_convs") - 1) * F.col("bytes_before")
    return (whole.select(F.col("a").alias("node_a"), F.col("b").alias("node_b"), F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                         "n_children", "n_leaves", saved.alias("saved_tokens")),
            found.where(F.size("ends") > 0).select(F.col("a").alias("node_a"), F.col("b").alias("node_b"), "shard", F.col("ends").alias("conv_ids")))


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    A node's ids pass through a task list by list and are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("node_a", "node_b", "conv_ids"))):
                text = ",".join(map(str, ids)).encode()
                if (a, b) == node:
                    state.update(b"," + text)
                    continue
                if node:
                    out.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                             names=["node_a", "node_b", "ends_sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, state.hexdigest())], names=["node_a", "node_b", "ends_sha256"])

    return (ends.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "shard")
            .mapInArrow(run, "node_a long, node_b long, ends_sha256 string"))


def summarised_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """The nodes of the trie with a digest of the conversations that end at each, in place of their lists."""
    nodes, ends = prefix_trie(turns, conversations, shard)
    return nodes.join(end_digests(ends), ["node_a", "node_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
