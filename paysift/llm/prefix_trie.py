"""The prefix trie of conversations: which openings they share, and what sharing saves.

Equal conversations are gathered first, so that each sequence of turns counts once however
many conversations repeat it. The sequences are sorted into range shards. A shard is a padded
matrix of turn ids whose rows are sorted with numpy; where a row departs from the one
above it, new nodes start. Nodes on a shard's first and last row can go on in the
neighbouring shards and are put together afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import stored

#: Bytes of turn ids in a shard.
SHARD_BYTES = 32 << 20
#: Turns in one padded matrix; longer conversations go on in the next one.
MATRIX_TURNS = 16
#: Ids written together for a sequence that many conversations share: those equal but for so many last bits.
IDS_BITS = 16

#: A turn in a sequence: 128 bits that identify it, then the bytes of its text.
TURN = np.dtype([("high", ">u8"), ("low", ">u8"), ("bytes", ">u4")])

SEQUENCES = "turns binary, n_convs bigint, conv_id bigint, ends_sha256 string"
NODES = ("depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_bytes bigint, "
         "ends_sha256 string, key binary, parent_key binary, parent_conv_id bigint, first binary, last binary")
_NODES = pa.schema([(name, pa.int64()) for name in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
                   + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
                      ("parent_conv_id", pa.int64()), ("first", pa.binary()), ("last", pa.binary())])


def _turn() -> Column:
    """A turn in hexadecimal digits, laid out as ``TURN``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def distinct_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every different sequence of turns, with the conversations that consist of it.

    ``n_convs`` is their number, ``conv_id`` the smallest, and ``ends_sha256`` a digest of all
    of them, written in order with commas between. See ``conversation_trie`` for the input.
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.struct(F.col("turn"), _turn().alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.filter("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["turn"].dataType)))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("turns"))
    parts = whole.groupBy("turns", F.shiftright("conv_id", IDS_BITS).alias("part")).agg(
        F.array_sort(F.collect_list("conv_id")).alias("ids")).select(
        "turns", "part", F.size("ids").cast("bigint").alias("n"), F.col("ids")[0].alias("least"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def gather(batches):
        sequence, found = None, None
        for batch in batches:
            done = []
            for turns, _, n, least, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if found and turns == sequence:
                    found[0] += n
                    found[2].update(b"," + ids.encode())
                else:
                    if found:
                        done.append((sequence, *found[:2], found[2].hexdigest()))
                    sequence, found = turns, [n, least, hashlib.sha256(ids.encode())]
            yield _sequences(done)
        if found:
            yield _sequences([(sequence, *found[:2], found[2].hexdigest())])

    return parts.repartition("turns").sortWithinPartitions("turns", "part").mapInArrow(gather, SEQUENCES)


def _sequences(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                      ["turns", "n_convs", "conv_id", "ends_sha256"])


def _turn_ids(turns: np.ndarray) -> np.ndarray:
    """Equal turns get equal numbers, from 1 on and in the order of their bytes."""
    high, low = turns["high"].astype(np.uint64), turns["low"].astype(np.uint64)
    order = np.lexsort((low, high))
    ids = np.empty(len(turns), np.int64)
    ids[order] = np.cumsum(np.concatenate([[True], (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)])[:len(turns)])
    return ids


def _matrix(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, begin: int) -> np.ndarray:
    """``MATRIX_TURNS`` columns of ``values`` from turn ``begin`` on, a row per sequence, padded with 0."""
    column = begin + np.arange(min(MATRIX_TURNS, int(lengths.max()) - begin))
    inside = column < lengths[:, None]
    return np.where(inside, values[np.where(inside, starts[:, None] + column, 0)], 0)


def _path_keys(turns: bytes) -> list[bytes]:
    """A digest of every opening of a sequence, from the empty one on."""
    running = hashlib.blake2b(digest_size=16)
    keys = [running.digest()]
    for at in range(0, len(turns), TURN.itemsize):
        running.update(turns[at:at + TURN.itemsize])
        keys.append(running.digest())
    return keys


def shard_nodes(sequences: list[bytes], n_convs: np.ndarray, conv_ids: np.ndarray, ends: list[str]) -> pa.Table:
    """All nodes of the trie of some different sequences, as if there were no others.

    Nodes that can go on in a neighbouring shard have a ``key``, their children a
    ``parent_key``. The root also holds the shard's first and last sequence.
    """
    turns = np.frombuffer(b"".join(sequences), TURN)
    lengths = np.array([len(s) // TURN.itemsize for s in sequences], np.int64)
    starts = np.cumsum(lengths) - lengths
    ids, sizes = _turn_ids(turns), turns["bytes"].astype(np.int64)
    order = np.arange(len(sequences))
    for begin in reversed(range(0, int(lengths.max()), MATRIX_TURNS)):  # the last turns first: each sort keeps the order before
        goes_on = lengths[order] > begin
        rows = order[goes_on]
        block = _matrix(ids, starts[rows], lengths[rows], begin)
        order = np.concatenate([order[~goes_on], rows[np.lexsort(block.T[::-1])]])
    starts, lengths, n_convs, conv_ids = starts[order], lengths[order], n_convs[order], conv_ids[order]

    # From the root down: where each node starts, and the number of the node above it.
    rows, node = np.arange(len(order)), np.zeros(len(order), np.int64)
    levels = [(rows, np.array([0]), np.array([-1]), np.array([0]))]
    for begin in range(0, int(lengths.max()), MATRIX_TURNS):
        goes_on = lengths[rows] > begin
        rows, node = rows[goes_on], node[goes_on]
        block, size = (_matrix(v, starts[rows], lengths[rows], begin) for v in (ids, sizes))
        changed = np.ones(block.shape, bool)
        changed[1:] = block[1:] != block[:-1]
        changed[1:, 0] |= node[1:] != node[:-1]
        changed = np.logical_or.accumulate(changed, axis=1)
        for column in range(block.shape[1]):
            inside = block[:, column] > 0
            first = np.flatnonzero(changed[inside, column])
            levels.append((rows[inside], first, node[inside][first], size[inside, column][first]))
            node[inside] = np.cumsum(changed[inside, column]) - 1
    last_level = int(lengths.max())

    # From the leaves up: sums over each node's own part and its children.
    first_keys, last_keys = _path_keys(sequences[order[0]]), _path_keys(sequences[order[-1]])
    tables, below = [], None
    for depth in range(last_level, -1, -1):
        rows, first, above, size = levels[depth]
        members = np.add.reduceat(n_convs[rows], first)
        smallest = np.minimum.reduceat(conv_ids[rows], first)
        children, leaves, saved = (np.zeros(len(first), np.int64) for _ in range(3))
        if below:
            parents, where = np.unique(below[0], return_index=True)
            children[parents] = np.diff(np.append(where, len(below[0])))
            leaves[parents], saved[parents] = (np.add.reduceat(b, where) for b in below[1:])
        leaves[children == 0] = 1
        saved += (members - 1) * size
        below = (above, leaves, saved)
        end = np.where(lengths[rows[first]] == depth, order[rows[first]], -1)
        keys = _edge_keys(len(first), depth, first_keys, last_keys)
        parent_keys = [None] * len(first)
        parent_ids = np.zeros(len(first), np.int64)
        if depth:
            rows_above, first_above = levels[depth - 1][:2]
            parent_ids = np.minimum.reduceat(conv_ids[rows_above], first_above)[above]
            edges = _edge_keys(len(first_above), depth - 1, first_keys, last_keys)
            if edges[0] is not None:
                for k in range(int(np.searchsorted(above, 1))):
                    parent_keys[k] = edges[0]
            if edges[-1] is not None:
                for k in range(int(np.searchsorted(above, len(first_above) - 1)), len(first)):
                    parent_keys[k] = edges[-1]
        empty = [None] * len(first)
        tables.append(pa.table([
            np.full(len(first), depth), smallest, members, children, leaves, saved,
            pa.array([ends[e] if e >= 0 else None for e in end.tolist()], pa.string()), pa.array(keys, pa.binary()),
            pa.array(parent_keys, pa.binary()),
            pa.array(parent_ids, mask=np.array([p is not None for p in parent_keys]) if depth else np.ones(1, bool)),
            pa.array(empty if depth else [sequences[order[0]]], pa.binary()),
            pa.array(empty if depth else [sequences[order[-1]]], pa.binary())], schema=_NODES))
    return pa.concat_tables(tables)


def _edge_keys(nodes: int, depth: int, first_keys: list[bytes], last_keys: list[bytes]) -> list[bytes | None]:
    """Keys of the nodes at ``depth`` that the first and the last sequence pass."""
    keys: list[bytes | None] = [None] * nodes
    if depth < len(first_keys):
        keys[0] = first_keys[depth]
    if depth < len(last_keys):
        keys[-1] = last_keys[depth]
    return keys


def border(last: bytes, first: bytes) -> pa.Table:
    """What two neighbouring shards counted twice on the openings that their facing sequences share."""
    a, b = np.frombuffer(last, TURN), np.frombuffer(first, TURN)
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    shared = int(differs[0]) if len(differs) else n
    sizes = a["bytes"][:shared].astype(np.int64)
    below = np.cumsum(sizes[::-1])[::-1]
    keys = _path_keys(last[:shared * TURN.itemsize])
    none = [None] * (shared + 1)
    return pa.table([
        np.arange(shared + 1), pa.array(none, pa.int64()), np.zeros(shared + 1, np.int64),
        np.where(np.arange(shared + 1) < shared, -1, 0), np.full(shared + 1, -1 if shared == len(a) else 0),
        np.concatenate([below[:1] if shared else [0], below]).astype(np.int64),
        pa.array(none, pa.string()), pa.array(keys, pa.binary()), pa.array([None, *keys[:-1]], pa.binary()),
        pa.array(none, pa.int64()), pa.array(none, pa.binary()), pa.array(none, pa.binary())], schema=_NODES)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per node of the trie: a distinct opening of one or more conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, null
    first, equal ones by a digest of role and text; null roles and texts are empty. Rows without ``conv_id``
    are left out, and repeated rows are turns of their own. ``conversations`` can add the
    ids (``conv_id``) of conversations without turns, which end at the root.

    Columns: ``conv_id`` (the smallest of the conversations with this opening), ``depth`` (turns in
    it), ``parent_conv_id`` (``conv_id`` of the node above; null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself included),
    ``saved_bytes`` (UTF-8 bytes of text that need not be processed again when every
    opening in the subtree is processed once) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, in order, with commas between). No conversations give no rows.

    A conversation's turn ids, 20 bytes each, are one row and must fit into memory; its texts need not.
    """
    sequences = stored(distinct_sequences(turns, conversations), "turn-sequences")
    size = sequences.agg(F.sum(F.octet_length("turns") + 100)).first()[0] or 0

    def run(batches):
        table = pa.Table.from_batches(batches, pa.schema([("turns", pa.binary()), ("n_convs", pa.int64()),
                                                          ("conv_id", pa.int64()), ("ends_sha256", pa.string())]))
        if len(table):
            nodes = shard_nodes(table["turns"].to_pylist(), *(table[c].to_numpy() for c in ("n_convs", "conv_id")),
                                table["ends_sha256"].to_pylist())
            yield from nodes.to_batches(max_chunksize=100_000)

    nodes = stored(sequences.repartitionByRange(1 + size // shard_bytes, "turns").mapInArrow(run, NODES), "trie-nodes")

    def correct(batches):
        for batch in batches:
            for last, first in zip(*(column.to_pylist() for column in batch.columns)):
                yield from border(last, first).to_batches()

    # One row per shard, as many as the tasks that the cluster keeps track of anyway.
    facing = nodes.filter("first IS NOT NULL").select(
        "last", F.lead("first").over(Window.orderBy("first")).alias("first")).filter("first IS NOT NULL")
    edges = stored(nodes.filter("key IS NOT NULL").union(facing.mapInArrow(correct, NODES)).groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        F.max("ends_sha256").alias("ends_sha256"), F.min("parent_key").alias("parent_key")), "trie-edges")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    inner = nodes.filter("key IS NULL")
    below_edges = inner.drop("parent_conv_id", "first", "last").unionByName(edges).filter("parent_key IS NOT NULL")
    parents = edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (below_edges.join(parents, "parent_key").select(columns)
            .union(inner.filter("parent_key IS NULL").select(columns))
            .union(edges.filter("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns)))
