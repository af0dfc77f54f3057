"""The prefix trie of conversations: what they share when each distinct beginning is kept once.

Conversations are sorted by their turns over the cluster, so that every shard holds a stretch of the trie in preorder.  A
shard writes its trie as balanced parentheses, one pair a node.  `findclose` gives the end of a node's subtree, with the help
of each block's lowest excess; ranks of leaf pairs `()` count leaves, and cumulative arrays over the preorder give members
and token sums.  Only the first and the last path of a shard can go on in another one.  The rows of these shared spines are
merged afterwards, and what several shards counted of one node is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stored

BLOCK = 64
_NODES_SQL = (
    "shard int, key binary, parent_key binary, head boolean, tail boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, tokens long, read_tokens long, kept_tokens long, ends_sha256 string"
)
_NODES = pa.schema(
    [("shard", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("head", pa.bool_()), ("tail", pa.bool_())]
    + [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "tokens", "read_tokens", "kept_tokens")]
    + [("ends_sha256", pa.string())]
)
_NO_IDS = hashlib.sha256(b"").hexdigest()


class Parentheses:
    """A trie as +1 (open) and -1 (close), with the excess after each and the lowest excess of every block."""

    def __init__(self, signs: np.ndarray):
        self.signs = signs
        self.excess = np.cumsum(signs)
        padded = np.append(self.excess, np.full(-len(signs) % BLOCK, self.excess.max(initial=0)))
        # Level 0 has a minimum for each block, every further level one for two of the level below.
        self.lowest = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.lowest[-1]) > 1:
            level = self.lowest[-1]
            self.lowest.append(np.append(level, level[-1:])[: len(level) + len(level) % 2].reshape(-1, 2).min(axis=1))

    def findclose(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the first place after it whose excess is below its own."""
        goal, at = self.excess[opens] - 1, opens + 1
        self._scan(at, goal)
        far = np.flatnonzero(self.excess[at] != goal)
        block, want = at[far] // BLOCK + 1, goal[far]
        level = np.zeros(len(far), np.int64)
        # Up while no block below has the goal, then down to the first that has it.
        up = np.arange(len(far))
        while len(up):
            low = self._minimum(level[up], block[up])
            up = up[low > want[up]]
            odd = block[up] % 2 == 1
            block[up] = np.where(odd, (block[up] + 1) // 2, block[up] // 2)
            level[up] += 1
        while len(down := np.flatnonzero(level > 0)):
            level[down] -= 1
            block[down] *= 2
            block[down] += self._minimum(level[down], block[down]) > want[down]
        at[far] = block * BLOCK
        self._scan(at, goal)
        return at

    def _minimum(self, level: np.ndarray, block: np.ndarray) -> np.ndarray:
        found = np.empty(len(level), np.int64)
        for i in np.unique(level):
            here = level == i
            found[here] = self.lowest[i][block[here]]
        return found

    def _scan(self, at: np.ndarray, goal: np.ndarray) -> None:
        """Move each place on to its goal, or to the end of its block."""
        going = np.flatnonzero((self.excess[at] != goal) & (at % BLOCK < BLOCK - 1))
        while len(going):
            at[going] += 1
            here = at[going]
            going = going[(self.excess[here] != goal[going]) & (here % BLOCK < BLOCK - 1) & (here < len(self.signs) - 1)]


class _Shard:
    """The distinct conversations of a shard in order: new nodes of each, members, ids."""

    def __init__(self):
        self.last: tuple[bytes, ...] | None = None
        self.digest = None
        self.common, self.lengths, self.members, self.ids, self.ends = [], [], [], [], []
        self.turns: list[bytes] = []
        self.tokens: list[int] = []

    def add(self, conv_id: int, turns: list[bytes], tokens: list[int]) -> None:
        if turns != self.last:
            self.close()
            before = self.last or []
            same = next((i for i, (a, b) in enumerate(zip(before, turns, strict=False)) if a != b), min(len(before), len(turns)))
            self.common.append(same)
            self.lengths.append(len(turns))
            self.members.append(0)
            self.ids.append(conv_id)
            self.turns += turns[same:]
            self.tokens += tokens[same:]
            self.last, self.digest = turns, hashlib.sha256()
        self.digest.update(b",%d" % conv_id if self.members[-1] else b"%d" % conv_id)
        self.members[-1] += 1

    def close(self) -> None:
        if self.digest:
            self.ends.append(self.digest.hexdigest())

    def nodes(self, shard: int) -> pa.Table:
        """One row for each node; those on the first and the last path have keys, the rest is complete."""
        self.close()
        common, lengths = np.array(self.common), np.array(self.lengths)
        # Conversation j closes what it does not share with the one before and opens its own nodes; the root is around all.
        closes = np.append(0, lengths[:-1] - common[1:])
        counts = np.column_stack([closes, lengths - common]).ravel()
        signs = np.concatenate([[1], np.repeat(np.tile([-1, 1], len(lengths)), counts), np.full(lengths[-1] + 1, -1)]).astype(np.int8)
        trie = Parentheses(signs)
        opens = np.flatnonzero(signs == 1)
        close = trie.findclose(opens)
        depth = trie.excess[opens] - 1
        size = (close - opens + 1) // 2
        first, after = np.arange(len(opens)), np.arange(len(opens)) + size

        def below(values: np.ndarray) -> np.ndarray:
            """Sums over each node's subtree."""
            sums = np.append(0, np.cumsum(values))
            return sums[after] - sums[first]

        end = np.cumsum(lengths - common)  # the node at which each distinct conversation ends
        members = np.zeros(len(opens), np.int64)
        members[end] = self.members
        n_convs, leaf = below(members), signs[np.minimum(opens + 1, len(signs) - 1)] == -1
        tokens = np.append(0, np.array(self.tokens, np.int64))
        # The parent is the last node before that is one step higher.
        places = np.sort(depth * len(opens) + first)
        parent = places[np.maximum(np.searchsorted(places, (depth - 1) * len(opens) + first) - 1, 0)] % len(opens)
        parent[0] = 0
        smallest = self._smallest(end, first, after)
        ends = np.full(len(opens), None, object)
        ends[end] = self.ends
        head, tail = first <= lengths[0], close > opens[-1]
        spine = np.flatnonzero(head | tail)
        keys = np.full(len(opens), None, object)
        for i in spine:
            keys[i] = hashlib.blake2b((keys[parent[i]] + self.turns[i - 1]) if i else b"", digest_size=16).digest()
        parents, on_spine = keys[parent], np.array([k is not None for k in keys[parent]])
        parents[0] = None
        return pa.table(
            [
                np.full(len(opens), shard), pa.array(keys, pa.binary()), pa.array(parents, pa.binary()), head, tail, smallest, depth,
                pa.array(smallest[parent], mask=on_spine), n_convs, np.bincount(parent[1:], minlength=len(opens)), below(leaf), tokens,
                below(n_convs * tokens), below(tokens), pa.array(ends, pa.string()),
            ],
            names=_NODES.names,
        ).cast(_NODES)

    def _smallest(self, end: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The smallest id in each subtree."""
        ids = np.append(np.array(self.ids, np.int64), np.iinfo(np.int64).max)
        spans = np.column_stack([np.searchsorted(end, first), np.searchsorted(end, after)]).ravel()
        return np.minimum.reduceat(ids, spans)[::2]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, number = _Shard(), None
    for batch in batches:
        rows = batch.to_pydict()
        for number, conv_id, turns, tokens in zip(rows["shard"], rows["conv_id"], rows["turns"], rows["tokens"], strict=True):
            shard.add(conv_id, turns, tokens)
    if number is not None:
        yield from shard.nodes(number).to_batches(max_chunksize=1 << 16)


def _merged_spines(rows: DataFrame) -> DataFrame:
    """Each node on the shards' first and last paths once.

    A node that a shard shares with an earlier one lies on its first path, and so do the nodes above it.  Its tokens count
    once, and once as a child.  Where a shard ends with a leaf that later shards continue, that is no leaf.
    """
    node, shard = Window.partitionBy("key"), Window.partitionBy("shard")
    upward, next_deeper = shard.orderBy(F.desc("depth")), shard.orderBy("depth").rangeBetween(1, 1)
    seen = rows.withColumn("again", F.col("shard") > F.min("shard").over(node)).withColumn("goes_on", F.col("shard") < F.max("shard").over(node))

    def counted(amount: Column, window) -> Column:
        return F.coalesce(F.sum(F.when(F.col("head") & F.col("again"), amount)).over(window), F.lit(0))

    broken = F.max(F.col("tail") & (F.col("n_children") == 0) & F.col("goes_on")).over(shard)
    fixed = seen.select(
        "key", "parent_key", "conv_id", "depth", "n_convs", "read_tokens", "ends_sha256",
        (F.col("n_children") - F.when(F.col("head"), counted(F.lit(1), next_deeper)).otherwise(0)).alias("n_children"),
        (F.col("n_leaves") - (F.col("tail") & broken).cast("int")).alias("n_leaves"),
        (F.col("kept_tokens") - F.when(F.col("head"), counted(F.col("tokens"), upward)).otherwise(0)).alias("kept_tokens"),
    )
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "read_tokens", "kept_tokens")]
    return fixed.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *sums)


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """All nodes of the trie over `conversations`, which has `conv_id` and `turns`, an array of (role, text) in order.

    A node stands for a distinct beginning of one or more turns, the root for the empty one.  Per node: conv_id, its smallest
    member; depth; parent_conv_id, the same of its parent (root: null); n_convs, the conversations that begin so; n_children;
    n_leaves, the childless nodes from it on; saved_tokens, the code points that need no second reading from it on, if each
    beginning is read once; ends_sha256, a digest of the ids that end here, ascending, comma-joined.

    A null role or text counts as empty, null `turns` as none; rows without an id are left out.  Repeated rows count each.  No
    conversations have no nodes.  `shards` sets the number of stretches; else Spark does.  The turns of one conversation,
    as digests, must fit a task.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))).alias("turns"),
        F.transform(turns, lambda t: F.char_length(text(t))).alias("tokens"),
    )
    dealt = rows.repartitionByRange(shards, "turns") if shards else rows.repartitionByRange("turns")
    ordered = dealt.sortWithinPartitions("turns", "conv_id").withColumn("shard", F.spark_partition_id())
    nodes = stored(ordered.mapInArrow(_shard_nodes, _NODES_SQL))
    spines = _merged_spines(nodes.where("key is not null"))
    columns = ["parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "read_tokens", "kept_tokens", "ends_sha256"]
    whole = nodes.where("key is null").select(*columns, "parent_conv_id").unionByName(spines.select(*columns, F.lit(None).cast("long").alias("parent_conv_id")))
    above = spines.select(F.col("key").alias("above"), F.col("conv_id").alias("above_conv_id"))
    return whole.join(above, F.col("parent_key") == F.col("above"), "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        (F.col("read_tokens") - F.col("kept_tokens")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"),
    )
