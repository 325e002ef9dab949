"""Prefix trie of conversations: which openings they share, and what sharing would save.

Each conversation becomes a sequence of turn codes. Equal sequences are counted first.
The distinct ones are cut into ranges, and each range builds a ternary search tree over
the turns' numbers in its own dictionary, inserting medians first so that it is balanced.
An iterative walk sums members, leaves and savings. Only the openings at a range's two
edges can reach into other ranges: those nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlens.llm.shared import stage

#: Bytes of one turn's code: two 64-bit hashes of its role and text, and the text's size.
CODE = 24
#: Bytes of sequences in one range.
RANGE_BYTES = 1 << 23
NOBODY = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary"


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, sequence): each conversation's turn codes in order, as bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    codes = turns.where("conv_id is not null").select(
        "conv_id", F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("size")).alias("code"))
    if conversations is not None:
        codes = codes.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(codes.schema["code"].dataType).alias("code")))
    whole = codes.groupBy("conv_id").agg(F.sort_array(F.collect_list("code")).alias("codes"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            offsets = np.frombuffer(lists.buffers()[1], np.int32, len(lists) + 1, lists.offset * 4)
            fields = lists.values.flatten()[1:]
            values = np.stack([x.to_numpy(zero_copy_only=False) for x in fields], 1)[offsets[0]:offsets[-1]].astype(">i8")
            places = (offsets - offsets[0]).astype(np.int64) * CODE
            made = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(places), pa.py_buffer(values.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), made.cast(pa.binary())], ["conv_id", "sequence"])

    return whole.select(F.col("conv_id").cast("long"), "codes").mapInArrow(encode, "conv_id long, sequence binary")


def distinct_sequences(rows: DataFrame) -> DataFrame:
    """(sequence, conv_id, n, ends): each distinct sequence once, with its smallest conversation.

    ``ends`` is the SHA-256 of the conversations' ids, ascending and joined by commas. Ids
    stream past in order, so no group of equal conversations has to fit into memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, n, held = None, None, 0, hashlib.sha256()

        for batch in batches:
            keys, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)] if keys else []
            done: list[tuple[int, int, str]] = []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                if keys[low] != current:
                    if n:
                        done.append((first, n, held.hexdigest()))
                    current, first, n, held = keys[low], int(ids[low]), 0, hashlib.sha256()
                held.update((b"," if n else b"") + ",".join(map(str, ids[low:high].tolist())).encode())
                n += high - low
            yield rows_of(done)
        if n:
            yield rows_of([(first, n, held.hexdigest())])

    def rows_of(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "n", "ends"])

    keyed = rows.select(F.unhex(F.md5("sequence")).alias("key"), "conv_id")
    ends = keyed.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "conv_id long, n long, ends string")
    return rows.join(ends, "conv_id").select("sequence", "conv_id", "n", "ends")


class TurnTree:
    """Ternary search tree over the numbered turns of sorted, distinct sequences.

    Node 0 stands for the start of all. Each other one has a turn, the nodes of smaller
    and larger turns in its place, and the first node of the turn that follows.
    """

    def __init__(self, found: list[np.ndarray]) -> None:
        self.turn, self.low, self.high, self.next, self.end = [-1], [0], [0], [0], [-1]
        spans = [(0, len(found))]
        for low, high in spans:  # grows while it is read: medians of whole ranges come first
            if low < high:
                middle = (low + high) // 2
                self.insert(found[middle].tolist(), middle)
                spans += [(low, middle), (middle + 1, high)]

    def insert(self, turns: list[int], row: int) -> None:
        at = 0
        for turn in turns:
            links, owner, child = self.next, at, self.next[at]
            while child and turn != self.turn[child]:
                links, owner = (self.low if turn < self.turn[child] else self.high), child
                child = links[owner]
            if not child:
                child = links[owner] = len(self.turn)
                for values, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.next, 0), (self.end, -1)):
                    values.append(value)
            at = child
        self.end[at] = row

    def walk(self) -> Iterator[tuple[int, int]]:
        """(node, node of the turn before it), each after the one before it."""
        waiting = [(self.next[0], 0)]
        yield 0, -1
        while waiting:
            node, parent = waiting.pop()
            if node:
                yield node, parent
                waiting += [(self.low[node], parent), (self.high[node], parent), (self.next[node], node)]


def prefix_keys(sequence: bytes) -> list[bytes]:
    """A key for each opening of a sequence, from that without turns to the whole."""
    held, keys = hashlib.md5(), []
    for at in range(0, len(sequence) + 1, CODE):
        keys.append(held.copy().digest())
        held.update(sequence[at:at + CODE])
    return keys


def range_nodes(sequence: pa.Array, conv_id: np.ndarray, n: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """Nodes of one range of sorted sequences. Those that may reach into other ranges have a key ``node``."""
    raw = sequence.to_pylist()
    codes = np.frombuffer(b"".join(raw), np.dtype((np.void, CODE)))
    kinds, numbers = np.unique(codes, return_inverse=True)  # in the order of their bytes
    sizes = kinds.view(">i8").reshape(-1, 3)[:, 2].tolist()
    tree = TurnTree(np.split(numbers, np.cumsum([len(x) // CODE for x in raw])[:-1]))

    order = list(tree.walk())
    count, none = len(tree.turn), [0] * len(tree.turn)
    parent, depth, first = none.copy(), none.copy(), [np.iinfo(np.int64).max] * count
    members, children, leaves, saved = none.copy(), none.copy(), none.copy(), none.copy()
    for node, before in order:
        parent[node] = before
        depth[node] = depth[before] + 1 if node else 0
    for node, before in reversed(order):
        if (row := tree.end[node]) >= 0:
            members[node] += int(n[row])
            first[node] = min(first[node], int(conv_id[row]))
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * sizes[tree.turn[node]] if node else 0
        if node:
            members[before] += members[node]
            first[before] = min(first[before], first[node])
            children[before] += 1
            leaves[before] += leaves[node]
            saved[before] += saved[node]

    keys: list[bytes | None] = [None] * count
    for edge in (0, len(raw) - 1):
        at = tree.end.index(edge)
        for key in reversed(prefix_keys(raw[edge])):
            keys[at], at = key, parent[at]
    nodes = [node for node, _ in order]
    pick = lambda values, kind=pa.int64(): pa.array([values[x] for x in nodes], kind)
    above = [first[parent[x]] if x and keys[parent[x]] is None else None for x in range(count)]
    ended = [ends[row] if row >= 0 else None for row in tree.end]
    return pa.RecordBatch.from_arrays(
        [pick(first), pick(depth), pick(above), pick(members), pick(children), pick(leaves), pick(saved), pick(ended, pa.string()), pick(keys, pa.binary()), pick([keys[parent[x]] if x else None for x in range(count)], pa.binary())],
        [field.split()[0] for field in NODE.split(", ")])


def shared_openings(before: bytes, after: bytes) -> list[tuple]:
    """Corrections for nodes that two neighbouring ranges both counted.

    ``before`` is the last sequence of one range and ``after`` the first of the next. Their
    common opening was counted as a child twice, and its turns were kept once too often.
    """
    depth = 0
    while before[depth:depth + CODE] == after[depth:depth + CODE] != b"":
        depth += CODE
    keys, rows, saved = prefix_keys(after[:depth]), [], 0
    for at in range(depth // CODE, -1, -1):
        saved += int.from_bytes(after[at * CODE - 8:at * CODE], "big") if at else 0
        rows.append((at, -(at * CODE < depth), -(depth == len(before)), saved, keys[at], keys[at - 1] if at else None))
    return rows


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """A row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    The opening of ``depth`` turns is named by ``conv_id``, the smallest conversation that
    starts with it; ``parent_conv_id`` names the opening of one turn less. n_convs is how
    many start with it, n_children and n_leaves how many openings of one turn more and how
    many that nothing follows stem from it, itself included, and saved_tokens how many
    bytes of text would be saved below and at it if each opening were kept once.
    ends_sha256 is a digest of the conversations that end there.

    Turns are ordered by ``turn``, NULL first; equal ones by a hash of role and text. A
    NULL role or text is an empty one. Rows without conv_id are left out. ``conversations``
    names conversations that may have no turns: they end at depth 0. An empty table has
    no nodes. Other columns are ignored. A conversation's turns take 32 bytes each and
    must fit into one row.
    """
    rows = stage(sequences(turns, conversations), "turn-sequences")
    distinct = stage(distinct_sequences(rows), "distinct-sequences")
    size = distinct.agg(F.sum(F.length("sequence") + 64)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        sequence = table.column("sequence").combine_chunks()
        nodes = range_nodes(sequence, table.column("conv_id").to_numpy(), table.column("n").to_numpy(), table.column("ends").to_pylist())
        edge = [pa.array([x], kind) for x, kind in ((TaskContext.get().partitionId(), pa.int64()), (sequence[0].as_py(), pa.binary()), (sequence[-1].as_py(), pa.binary()))]
        names = ["range", "first", "last"]
        yield pa.RecordBatch.from_arrays([*nodes.columns, *(pa.nulls(len(nodes), x.type) for x in edge)], [*nodes.schema.names, *names])
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, x.type) for x in nodes.columns), *edge], [*nodes.schema.names, *names])

    ranged = distinct.repartitionByRange(size // range_bytes + 1, "sequence").sortWithinPartitions("sequence")
    found = stage(ranged.mapInArrow(build, NODE + ", range long, first binary, last binary"), "trie-nodes")

    # One row per range: its last sequence and the next range's first share what both counted.
    edges = found.where("range is not null").select(F.lag("last").over(W.orderBy("range")).alias("before"), F.col("first").alias("after")).where("before is not null")

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixes = [fix for before, after in zip(*(x.to_pylist() for x in batch.columns), strict=True) for fix in shared_openings(before, after)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in fixes], pa.int64() if k < 4 else pa.binary()) for k in range(6)], ["depth", "n_children", "n_leaves", "saved_tokens", "node", "parent"])

    fixes = edges.mapInArrow(correct, "depth long, n_children long, n_leaves long, saved_tokens long, node binary, parent binary")
    nodes = found.where("range is null").drop("range", "first", "last")
    shared = nodes.where("node is not null").unionByName(fixes, allowMissingColumns=True).groupBy("node").agg(
        *(F.min(x).alias(x) for x in ("conv_id", "depth", "parent_conv_id", "ends_sha256", "parent")), *(F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    shared = stage(shared, "shared-nodes")
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("named"))
    whole = nodes.where("node is null").unionByName(shared).join(names, "parent", "left")
    return whole.select("conv_id", "depth", F.coalesce("named", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))
