"""Counts the openings that conversations share, as the nodes of a prefix tree.

A node is a distinct sequence of first turns. Conversations that begin alike
share nodes; what a cache of prompts could save is added up from the leaves to
the root.

Openings that very many conversations share form the crown of the tree; there
are at most `CROWN_NODES`. Below it hang bushes, each with few conversations, and
a bush is counted in one task. So neither a popular opening nor a conversation with very
many copies gathers in one place: only the sums of its bushes do.

A task gives each distinct prefix of its bushes a slot in flat arrays, by a minimal
perfect hash: no slot stays free and no two prefixes share one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.text import SpanHasher, mix
from marketlens.session import fresh_folder

#: Nodes of the crown are at most so many: each has more than one in so many of all turns.
CROWN_NODES = 1 << 18
#: A node with no more conversations than this is never in the crown.
SMALL_BUSH = 256
#: Turns of whole bushes that a task counts at once.
TURNS_AT_ONCE = 1 << 20

NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string")
_NO_ENDS = hashlib.sha256().hexdigest()


def assign_slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for each 128-bit digest, and the number of slots, which have no gaps.

    Equal digests get the same slot, different ones never do. All try for a place by
    hash; where only equal ones met, the place becomes a slot, and the others try
    again with another hash.
    """
    slots, made, attempt = np.zeros(len(high), np.int64), 0, 0
    left = np.arange(len(high))
    while len(left):
        attempt += 1
        h, l = high[left], low[left]
        size = 1 << (2 * len(left)).bit_length()
        salted = mix(l.view(np.uint64) + np.uint64(attempt)) + h.view(np.uint64)
        place = (mix(salted) & np.uint64(size - 1)).astype(np.int64)
        holder = np.full(size, -1)
        holder[place] = np.arange(len(left))
        own = holder[place]
        torn = np.zeros(size, bool)
        torn[place[(h[own] != h) | (l[own] != l)]] = True
        taken = (holder >= 0) & ~torn
        done = taken[place]
        slots[left[done]] = made + (np.cumsum(taken) - 1)[place[done]]
        made += int(taken.sum())
        left = left[~done]
    return slots, made


def add_up(parent: np.ndarray, depth: np.ndarray, *sums: np.ndarray) -> None:
    """Adds every node's sums to its parent's, deepest nodes first; -1 is no parent."""
    order = np.argsort(-depth, kind="stable")
    borders = np.append(np.flatnonzero(np.diff(depth[order], prepend=-1)), len(order))
    for low, high in zip(borders[:-1], borders[1:]):
        level = order[low:high]
        level = level[parent[level] >= 0]
        for values in sums:
            np.add.at(values, parent[level], values[level])


def digest_paths(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, high, low, sizes): digests of all prefixes, from the empty one on.

    `sizes` are the UTF-8 bytes of each prefix's last content.
    """
    def text(turn, field):
        return F.coalesce(turn[field].cast("string"), F.lit(""))

    def hashes(*salt):
        return F.transform(turns, lambda t: F.xxhash64(*salt, text(t, "role"), text(t, "content")))

    turns = F.coalesce("turns", F.expr("cast(array() as array<struct<role:string,content:string>>)"))
    hashed = conversations.select(
        F.col("conv_id").cast("long"), hashes().alias("high"), hashes(F.lit(1)).alias("low"),
        F.transform(turns, lambda t: F.octet_length(text(t, "content")).cast("long")).alias("sizes"))

    def chain(batches):
        for batch in batches:
            borders = batch.column("sizes").offsets.to_numpy().astype(np.int64)
            counts = np.diff(borders)
            turn = np.ones(counts.sum() + len(counts), bool)  # all but the empty prefix of each path
            turn[borders[:-1] - borders[0] + np.arange(len(counts))] = False
            offsets = pa.array(borders - borders[0] + np.arange(len(borders)), pa.int32())
            start = np.repeat(borders[:-1] - borders[0], counts)
            end = np.arange(len(start)) + 1
            columns = {}
            for name in ("high", "low", "sizes"):
                values = batch.column(name).flatten().to_numpy()
                path = np.zeros(len(turn), np.int64)
                path[turn] = values if name == "sizes" else SpanHasher(values.view(np.uint64))(start, end).view(np.int64)
                columns[name] = pa.ListArray.from_arrays(offsets, pa.array(path))
            yield pa.record_batch({"conv_id": batch.column("conv_id"), **columns})

    return hashed.mapInArrow(chain, "conv_id bigint, high array<bigint>, low array<bigint>, sizes array<bigint>")


class Paths:
    """Flat arrays of the prefixes on some conversations' paths, one after another."""

    def __init__(self, batch):
        lists = batch.column("sizes")
        self.counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        self.high, self.low, self.sizes = (batch.column(c).flatten().to_numpy() for c in ("high", "low", "sizes"))
        self.owner = np.repeat(np.arange(len(self.counts)), self.counts)
        self.ends = np.cumsum(self.counts)
        self.starts = self.ends - self.counts
        self.depth = np.arange(len(self.owner)) - self.starts[self.owner]
        self.conv = batch.column("conv_id").to_numpy()[self.owner]


def find_crown(paths: DataFrame, large: int):
    """Nodes of more than `large` conversations, and the root, in order of `high`, as a pandas table."""

    def count(batches):
        for batch in batches:
            p = Paths(batch)
            slots, n = assign_slots(p.high, p.low)
            one, conv = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
            one[slots] = np.arange(len(slots))
            np.minimum.at(conv, slots, p.conv)
            up = np.maximum(one - 1, 0)  # the root's is not used
            yield pa.record_batch({
                "high": p.high[one], "low": p.low[one], "up_high": p.high[up], "depth": p.depth[one],
                "size": p.sizes[one], "conv_id": conv, "n_convs": np.bincount(slots, minlength=n)})

    nodes = paths.mapInArrow(count, "high bigint, low bigint, up_high bigint, depth bigint, size bigint, "
                                    "conv_id bigint, n_convs bigint")
    alike = [F.first(c).alias(c) for c in ("up_high", "depth", "size")]
    crown = nodes.groupBy("high", "low").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), *alike)
    return crown.where((F.col("n_convs") > large) | (F.col("depth") == 0)).toPandas().sort_values(
        "high", ignore_index=True)


def split_off(paths: DataFrame, crown) -> DataFrame:
    """Each conversation's path below the crown, as rows (bush, up, above, conv_id, high, low, sizes).

    `up` is the crown's node it hangs from and `above` the depth of that; `bush` is null if nothing is left.
    """
    high, low = crown["high"].to_numpy(), crown["low"].to_numpy()

    def split(batches):
        for batch in batches:
            p = Paths(batch)
            at = np.minimum(np.searchsorted(high, p.high), len(high) - 1)
            inside = (high[at] == p.high) & (low[at] == p.low)
            within = np.bincount(p.owner[inside], minlength=len(p.counts))
            up = at[p.starts + within - 1]
            left = p.counts - within
            offsets = pa.array(np.append(0, np.cumsum(left)), pa.int32())
            bush = p.high[np.minimum(p.starts + within, len(p.high) - 1)]
            yield pa.record_batch({
                "bush": pa.array(bush, mask=left == 0), "up": up, "above": within - 1, "conv_id": batch.column("conv_id"),
                **{name: pa.ListArray.from_arrays(offsets, pa.array(values[~inside])) for name, values in
                   (("high", p.high), ("low", p.low), ("sizes", p.sizes))}})

    return paths.mapInArrow(split, "bush bigint, up bigint, above bigint, conv_id bigint, high array<bigint>, "
                                   "low array<bigint>, sizes array<bigint>")


def whole_bushes(batches) -> Iterator[pa.Table]:
    """Rows in order of bush, about TURNS_AT_ONCE turns at a time; no bush is parted."""
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch.column("high").flatten())
        if turns > TURNS_AT_ONCE:
            table = pa.Table.from_batches(held)
            bush = table["bush"].to_numpy()
            border = int(np.searchsorted(bush, bush[-1]))
            if border:
                yield table.slice(0, border)
                held = table.slice(border).to_batches()
                turns = sum(len(b.column("high").flatten()) for b in held)
    if turns:
        yield pa.Table.from_batches(held)


def digests_of_ends(slots: np.ndarray, convs: np.ndarray, n: int) -> np.ndarray:
    """For each of n slots, the digest of the conversations that end there."""
    found = np.full(n, _NO_ENDS, object)
    order = np.lexsort((convs, slots))
    slots, names = slots[order], list(map(str, convs[order].tolist()))
    borders = np.append(np.flatnonzero(np.diff(slots, prepend=-1)), len(slots)).tolist()
    for low, high in zip(borders[:-1], borders[1:]):
        found[slots[low]] = hashlib.sha256(",".join(names[low:high]).encode()).hexdigest()
    return found


def count_bushes(parts: DataFrame, crown) -> DataFrame:
    """Rows of NODES for all nodes below the crown; `up` is the crown's node above, if that is next."""
    crown_convs = crown["conv_id"].to_numpy()

    def count(batches):
        for table in whole_bushes(batches):
            part = table.combine_chunks().to_batches()[0]
            p = Paths(part)
            slots, n = assign_slots(p.high, p.low)
            depth, parent, size, up = (np.zeros(n, np.int64) for _ in range(4))
            depth[slots] = p.depth + part.column("above").to_numpy()[p.owner] + 1
            parent[slots] = np.where(p.depth > 0, np.append(-1, slots[:-1]), -1)
            size[slots], up[slots] = p.sizes, part.column("up").to_numpy()[p.owner]
            convs, top = np.bincount(slots, minlength=n), parent < 0
            conv = np.full(n, np.iinfo(np.int64).max)
            np.minimum.at(conv, slots, p.conv)
            children = np.bincount(parent[~top], minlength=n)
            leaves, saved = (children == 0).astype(np.int64), (convs - 1) * size
            add_up(parent, depth, leaves, saved)
            yield pa.record_batch({
                "conv_id": conv, "depth": depth, "parent_conv_id": np.where(top, crown_convs[up], conv[parent]),
                "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
                "ends_sha256": pa.array(digests_of_ends(slots[p.ends - 1], p.conv[p.ends - 1], n), pa.string()),
                "up": pa.array(up, mask=~top)})

    return (parts.where("bush is not null").repartition("bush").sortWithinPartitions("bush")
            .mapInArrow(count, NODES + ", up bigint"))


def ends_in_crown(parts: DataFrame) -> DataFrame:
    """Rows (up, ends_sha256) for nodes of the crown at which conversations end.

    A node may have very many: their ids are sorted and written by many tasks, and
    only finished stretches of text go to the one that digests them.
    """

    def write(batches):
        for batch in batches:
            up, convs = batch.column("up").to_numpy(), batch.column("conv_id").to_numpy()
            borders = np.append(np.flatnonzero(np.diff(up, prepend=-1)), len(up)).tolist()
            names = list(map(str, convs.tolist()))
            yield pa.record_batch({
                "up": up[borders[:-1]], "first": convs[borders[:-1]],
                "names": pa.array([",".join(names[a:b]) for a, b in zip(borders[:-1], borders[1:])], pa.string())})

    def digest(batches):
        node, state = None, None
        for batch in batches:
            for up, names in zip(batch.column("up").to_pylist(), batch.column("names").to_pylist()):
                if up == node:
                    state.update(b",")
                else:
                    if state is not None:
                        yield pa.record_batch({"up": [node], "ends_sha256": [state.hexdigest()]})
                    node, state = up, hashlib.sha256()
                state.update(names.encode())
        if state is not None:
            yield pa.record_batch({"up": [node], "ends_sha256": [state.hexdigest()]})

    return (parts.where("bush is null").select("up", "conv_id")
            .repartitionByRange("up", "conv_id").sortWithinPartitions("up", "conv_id")
            .mapInArrow(write, "up bigint, first bigint, names string")
            .repartition("up").sortWithinPartitions("up", "first")
            .mapInArrow(digest, "up bigint, ends_sha256 string"))


def count_prefixes(conversations: DataFrame, small_bush: int = SMALL_BUSH) -> DataFrame:
    """All distinct sequences of first turns, with how many conversations share them.

    Takes one row per conversation: conv_id and the array `turns` of (role, content);
    a null role or content is empty, and so is a null array; rows without a conv_id
    are left out. Every node is named by its smallest conv_id and its depth, from the
    root at depth 0, which every conversation begins with. Returns conv_id, depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes
    in its subtree, itself included), saved_tokens (bytes of its last content for each
    conversation but one, added up over the subtree) and ends_sha256, the digest of
    the ids, in order and joined by commas, of the conversations that end there.
    Prefixes are told apart by 128-bit digests. Without conversations there are no nodes.
    """
    spark = conversations.sparkSession
    folder = fresh_folder(spark, "prefixes")
    digest_paths(conversations.where("conv_id is not null")).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    turns = paths.agg(F.sum(F.size("high"))).first()[0]
    if not turns:
        return spark.createDataFrame([], NODES)
    crown = find_crown(paths, max(small_bush, turns // CROWN_NODES))
    parts = split_off(paths, crown)
    count_bushes(parts, crown).write.parquet(f"{folder}/nodes")
    bushes = spark.read.parquet(f"{folder}/nodes")

    # From here on there is one row for each node of the crown at most.
    below = bushes.where("up is not null").groupBy("up").agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"),
        F.sum("saved_tokens").alias("saved")).toPandas().astype("int64")
    ends = ends_in_crown(parts).toPandas()
    depth, convs = crown["depth"].to_numpy(), crown["n_convs"].to_numpy()
    parent = np.where(depth > 0, np.searchsorted(crown["high"], crown["up_high"]), -1)
    children = np.bincount(parent[parent >= 0], minlength=len(crown))
    children[below["up"]] += below["children"]
    leaves, saved = (children == 0).astype(np.int64), (convs - 1) * crown["size"].to_numpy()
    leaves[below["up"]] += below["leaves"]
    saved[below["up"]] += below["saved"]
    add_up(parent, depth, leaves, saved)
    digests = np.full(len(crown), _NO_ENDS, object)
    digests[ends["up"].to_numpy(np.int64)] = ends["ends_sha256"]
    names = crown["conv_id"].to_numpy()
    top = spark.createDataFrame(pa.table({
        "conv_id": names, "depth": depth, "parent_conv_id": pa.array(names[parent], mask=parent < 0),
        "n_convs": convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(digests, pa.string())}), NODES)
    return bushes.drop("up").unionByName(top)
