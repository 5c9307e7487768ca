"""The prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Every distinct sequence of first turns is a node, from the root without turns down. Conversations are sorted by their turns
and dealt to shards by ranges of that order, each conversation whole. A shard packs its prefixes into a double-array
trie and counts from there. A range ends between two conversations, also between two equal ones, so no opening is too
popular for its shard.

Only the nodes along a shard's first and last conversation can lie in other shards too. They are merged over all shards:
members add up, and each such node's own share is added to its ancestors once, by the first shard that has it.

Conversations without turns are members of the root. Null roles and texts count as empty. Rows without
``conv_id`` are left out, and an empty table has no tree. A conversation is the unit of work, so its turns must fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentscope.llm.double_array import DoubleArray
from incidentscope.session import new_scratch_folder

NO_IDS = sha256().hexdigest()
IDS_IN_A_ROW = 1000

#: What a shard returns. Kinds: ``inner`` nodes are complete; ``outer`` ones only lack their parent's ``conv_id``; ``shared`` ones
#: may lie in other shards too; ``ends`` rows hold ids of conversations that end at a shared node.
_SHARD = pa.schema([
    ("kind", pa.string()), ("shard", pa.int32()), ("last", pa.bool_()), ("depth", pa.int64()), ("node", pa.binary()),
    ("parent", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("size", pa.int64()),
    ("ends_sha256", pa.string()), ("ids", pa.string())])
_SHARD_DDL = ("kind string, shard int, last boolean, depth long, node binary, parent binary, conv_id long, parent_conv_id long, "
              "n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends_sha256 string, ids string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def ordered_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, an array of ``role, text`` by ``turn``, null first; turns with equal numbers lie by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.expr("transform(turns, t -> struct(t.role as role, t.text as text))")))


def _shard_nodes(table: pa.Table, shard: int) -> Iterator[pa.RecordBatch]:
    """All rows of one shard, from its conversations ``conv_id, keys, sizes``, sorted by keys and id."""
    keys, sizes = table["keys"].combine_chunks(), table["sizes"].combine_chunks().flatten().to_numpy()
    conv = table["conv_id"].to_numpy()
    length = keys.value_lengths().to_numpy()
    first = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    flat = keys.flatten()
    depth_of = np.arange(len(flat)) - np.repeat(first[:-1], length)
    by_depth = np.argsort(depth_of, kind="stable")
    ids = np.empty(len(flat), dtype=np.int64)
    ids[by_depth] = flat.take(pa.array(by_depth)).dictionary_encode().indices.to_numpy()
    trie = DoubleArray(ids, first)

    slot, row = np.concatenate(trie.levels), np.concatenate(trie.rows)
    level = np.concatenate([[0], np.cumsum([len(x) for x in trie.levels])])
    depth = np.repeat(np.arange(len(trie.levels)), np.diff(level))
    index = np.zeros(len(trie.check), dtype=np.int64)
    index[slot] = np.arange(len(slot))
    parent = index[trie.check[slot]]
    members = np.bincount(index[trie.slots], minlength=len(slot))
    members[0] = len(conv)
    least = np.minimum.reduceat(np.append(conv, np.iinfo(np.int64).max), np.stack([row, row + members], axis=1).ravel())[::2]
    children = np.bincount(parent[1:], minlength=len(slot))
    size = np.zeros(len(slot), dtype=np.int64)
    size[1:] = sizes[first[row[1:]] + depth[1:] - 1]
    end = np.zeros(len(conv), dtype=np.int64)
    end[length > 0] = index[trie.slots[first[1:][length > 0] - 1]]
    ending = np.bincount(end, minlength=len(slot))

    edge, shared = [], {}
    for last, i in ((True, len(conv) - 1), (False, 0)):
        name = b""
        for d, x in enumerate(trie.walk(ids[first[i]:first[i + 1]])):
            above, name = name, md5(name + flat[first[i] + d - 1].as_py()).digest() if d else b"root"
            if index[x] not in shared:
                shared[int(index[x])] = (name, above if d else None)
                edge.append((int(index[x]), last))
    inside = np.ones(len(slot), dtype=bool)
    inside[list(shared)] = False
    leaves = (inside & (children == 0)).astype(np.int64)
    saved = np.where(inside, (members - 1) * size, 0)
    for d in range(len(trie.levels) - 1, 0, -1):
        part = slice(level[d], level[d + 1])
        np.add.at(leaves, parent[part], leaves[part])
        np.add.at(saved, parent[part], saved[part])

    def rows(at: np.ndarray, **columns: object) -> pa.RecordBatch:
        known = {"shard": np.full(len(at), shard), "depth": depth[at], "conv_id": least[at], "n_convs": members[at], "n_children": children[at],
                 "n_leaves": leaves[at], "saved_tokens": saved[at], "size": size[at]} | columns
        return pa.RecordBatch.from_arrays(
            [pa.array(known[x.name]).cast(x.type) if x.name in known else pa.nulls(len(at), x.type) for x in _SHARD], schema=_SHARD)

    def digest(at: np.ndarray) -> list[str]:
        return [sha256(",".join(map(str, conv[a:a + n].tolist())).encode()).hexdigest() if n else NO_IDS
                for a, n in zip(row[at].tolist(), ending[at].tolist(), strict=True)]

    inner = np.flatnonzero(inside & inside[parent])
    yield rows(inner, kind=["inner"] * len(inner), parent_conv_id=least[parent[inner]], ends_sha256=digest(inner))
    outer = np.flatnonzero(inside & ~inside[parent])
    yield rows(outer, kind=["outer"] * len(outer), parent=[shared[p][0] for p in parent[outer].tolist()], ends_sha256=digest(outer))
    at = np.array([x for x, _ in edge])
    own_children = np.bincount(parent[outer], minlength=len(slot))
    yield rows(at, kind=["shared"] * len(at), last=[last for _, last in edge], node=[shared[x][0] for x in at.tolist()],
               parent=pa.array([shared[x][1] for x in at.tolist()], pa.binary()), n_children=own_children[at])
    for x in at[ending[at] > 0].tolist():
        here = conv[row[x]:row[x] + ending[x]]
        parts = [here[a:a + IDS_IN_A_ROW] for a in range(0, len(here), IDS_IN_A_ROW)]
        yield rows(np.full(len(parts), x), kind=["ends"] * len(parts), node=[shared[x][0]] * len(parts),
                   conv_id=[p[0] for p in parts], ids=[",".join(map(str, p.tolist())) for p in parts])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = [b for b in batches if b.num_rows]
    if found:
        yield from _shard_nodes(pa.Table.from_batches(found), TaskContext.get().partitionId())


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ids, which come sorted by node and id; only one row of ids is held at a time."""
    node, running, done = None, None, []
    for batch in batches:
        for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if name != node:
                if running:
                    done.append((node, running.hexdigest()))
                node, running = name, sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
    if running:
        done.append((node, running.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done])],
                                         ["node", "ends_sha256"])


def _merge_shared(found: DataFrame) -> DataFrame:
    """One row per shared node, from the shards' ``shared`` and ``ends`` rows."""
    parts = found.where("kind = 'shared'")
    nodes = parts.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.min("shard").alias("owner"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("below"))
    nodes = (nodes.join(below, "node", "left").withColumn("n_children", F.expr("n_children + coalesce(below, 0)"))
             .drop("below"))

    own = nodes.select("node", "owner", F.expr("(n_convs - 1) * size").alias("saves"),
                       F.expr("if(n_children = 0, 1, 0)").alias("leaf"))
    paths = parts.select("node", "shard", "last", "depth").join(own, "node")
    shard = Window.partitionBy("shard")
    deeper = Window.partitionBy("shard", "last").orderBy(F.desc("depth"))
    fork = F.min(F.expr("if(last, null, depth)")).over(shard)

    def subtree(value: str) -> F.Column:
        """What the shard owns at or below a node: further along its path, and on the first path where that leaves the last one."""
        owned = F.expr(f"if(shard = owner, {value}, 0)")
        aside = F.sum(F.when(~F.col("last"), owned).otherwise(0)).over(shard)
        return F.sum(owned).over(deeper) + F.when(F.col("last") & (F.col("depth") < fork), aside).otherwise(0)

    added = (paths.select("node", subtree("saves").alias("saves"), subtree("leaf").alias("leaf"))
             .groupBy("node").agg(F.sum("saves").alias("saves"), F.sum("leaf").alias("leaf")))
    ends = (found.where("kind = 'ends'").select("node", "conv_id", "ids").repartition("node")
            .sortWithinPartitions("node", "conv_id").select("node", "ids")
            .mapInArrow(_digest_ends, "node binary, ends_sha256 string"))
    return nodes.join(added, "node").join(ends, "node", "left").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", F.expr("n_leaves + leaf").alias("n_leaves"),
        F.expr("saved_tokens + saves").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of ``conversations (conv_id, turns)``.

    ``conv_id`` is the smallest member and ``parent_conv_id`` the parent's (null at the root), ``n_convs`` counts members, ``n_children``
    children and ``n_leaves`` childless nodes of the subtree. ``saved_tokens`` sums over the subtree what members need not repeat: the bytes
    of a node's last text for each member but one. ``ends_sha256`` digests the ids of the conversations that end here.
    """
    spark = conversations.sparkSession
    folder = new_scratch_folder(spark, "prefix-tree")
    (conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.expr("""transform(coalesce(turns, array()), t -> unhex(md5(concat(
                  length(coalesce(t.role, '')), ':', coalesce(t.role, ''), coalesce(t.text, '')))))""").alias("keys"),
        F.expr("transform(coalesce(turns, array()), t -> cast(octet_length(coalesce(t.text, '')) as long))").alias("sizes"))
     .write.parquet(f"{folder}/paths"))
    paths = spark.read.parquet(f"{folder}/paths")
    (paths.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id").mapInArrow(_shard, _SHARD_DDL)
     .write.partitionBy("kind").parquet(f"{folder}/nodes"))
    found = spark.read.schema(_SHARD_DDL).parquet(f"{folder}/nodes")
    merged = _merge_shared(found)
    merged.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (found.where("kind = 'inner'").select(NODE)
            .unionByName(found.where("kind = 'outer'").drop("parent_conv_id").join(parents, "parent").select(NODE))
            .unionByName(shared.join(parents, "parent", "left").select(NODE)))
