"""Shared beginnings of conversations, as a trie: what a cache of prefixes would save.

Every sequence of first turns is a node.  Most conversations soon go their own way, and the long tails that
belong to one conversation alone need no grouping.  A count-min sketch of all prefixes finds them: it never
counts too low, so an estimate of one proves that no other conversation begins like this.  Such nodes are
given out where they stand, and only prefixes that may be shared are shuffled and grouped exactly.

The sketch is bounded.  In a corpus with more prefixes than it has room for, more of them pass for shared,
which costs time but changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import staged

ROWS = 3
#: Counters in one row of the sketch at most: 3 rows make 48 MB as bits.
MOST_WIDTH = 1 << 27
#: Counters of the sketch that are merged together.
BLOCK = 1 << 16
SALTS = 32
_ROOT = bytes(16)
_NO_IDS = hashlib.sha256(b"").hexdigest()


def _ordered(turns: DataFrame, conv_id: str, turn: str, role: str, text: str, all_ids: DataFrame | None) -> DataFrame:
    """conv_id, has_turn, role and text, each conversation together and in order; nulls count as empty."""
    def part(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.lit(True).alias("has_turn"),
                        F.col(turn).alias("turn"), part(role).alias("role"), part(text).alias("text"))
    if all_ids is not None:
        none = F.lit(None)
        rows = rows.unionByName(all_ids.select(
            F.col(conv_id).cast("bigint").alias("conv_id"), F.lit(False).alias("has_turn"),
            none.cast(rows.schema["turn"].dataType).alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text")))
    order = ["conv_id", "has_turn", F.col("turn").asc_nulls_first(), "role", "text"]
    return rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(*order).drop("turn")


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each prefix of each conversation.  Its digest continues that of the prefix before."""
    names = ["conv_id", "depth", "node", "parent", "words", "last"]
    current, depth, node, held = object(), 0, _ROOT, None

    for batch in batches:
        out: list[tuple] = []
        for conv, has_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != current:
                if held:
                    out.append((*held, True))
                current, depth, node, held = conv, 0, _ROOT, (conv, 0, _ROOT, None, 0)
            if has_turn:
                out.append((*held, False))
                said, spoken = role.encode(), text.encode()
                parent, depth = node, depth + 1
                node = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(said), said, spoken), digest_size=16).digest()
                held = conv, depth, node, parent, len(spoken.split())
        if out:
            yield _batch(out, names)
    if held:
        yield _batch([(*held, True)], names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _cells(nodes: pa.Array, width: int) -> np.ndarray:
    """The counter of each node in each row of the sketch (rows by nodes)."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), np.uint64).reshape(-1, 2)
    places = [(halves[:, 0] + np.uint64(row) * (halves[:, 1] | np.uint64(1))) % np.uint64(width) for row in range(ROWS)]
    return np.stack(places).astype(np.int64) + np.arange(ROWS)[:, None] * width


def _sketch(nodes: DataFrame, width: int) -> np.ndarray:
    """For each counter, packed as bits, whether it counted two or more prefixes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, counts = np.unique(_cells(batch.column(0), width), return_counts=True)
            blocks, starts = np.unique(cells // BLOCK, return_index=True)
            ends = np.append(starts[1:], len(cells))
            places = [(cells[a:b] % BLOCK).astype(np.uint16).tobytes() for a, b in zip(starts, ends)]
            twice = [np.packbits(counts[a:b] > 1).tobytes() for a, b in zip(starts, ends)]
            yield pa.record_batch([pa.array(blocks), pa.array(places, pa.binary()), pa.array(twice, pa.binary())],
                                  ["block", "places", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts = None, np.zeros(BLOCK, np.uint8)

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([block], pa.int64()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
                                   ["block", "shared"])

        for batch in batches:
            for at, places, twice in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    if block is not None:
                        yield done()
                    block, counts = at, np.zeros(BLOCK, np.uint8)
                places = np.frombuffer(places, np.uint16)
                more = np.unpackbits(np.frombuffer(twice, np.uint8), count=len(places))
                counts[places] = np.minimum(counts[places] + 1 + more, 2)
        if block is not None:
            yield done()

    parts = nodes.mapInArrow(count, "block bigint, places binary, twice binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block bigint, shared binary")
    shared = np.zeros(ROWS * width // 8, np.uint8)
    for row in merged.collect():  # bounded by MOST_WIDTH, whatever the corpus
        shared[row["block"] * BLOCK // 8:][: BLOCK // 8] = np.frombuffer(row["shared"], np.uint8)
    return shared


def _alone(sketch: np.ndarray, width: int) -> Callable[[Column], Column]:
    """Whether the sketch proves that one conversation alone has a prefix.  The root, or none, is never alone."""
    @F.arrow_udf("boolean")
    def alone(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for nodes in batches:
            cells = _cells(pc.fill_null(nodes, _ROOT), width)
            once = (sketch[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1 == 0).any(axis=0)
            yield pa.array(once & pc.not_equal(pc.fill_null(nodes, _ROOT), _ROOT).to_numpy(zero_copy_only=False))

    return alone


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """node and the SHA-256 of the conversations that end there, as decimal ids in order, joined by commas.

    Ids are joined in runs of neighbours first.  A node's runs then stream through one hash, so any number of
    equal conversations fits into a task.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            out = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != current:
                    if current is not None:
                        out.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if current is not None:
            yield pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    runs = ends.groupBy("node", F.shiftright("conv_id", 14).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _shared_nodes(rows: DataFrame) -> DataFrame:
    """Exact figures of the nodes in rows, which hold every prefix that may be shared and the ones right below.

    A prefix that very many conversations begin with is grouped and looked up under 32 salts.
    """
    salted = staged(rows.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int")), "shared")
    nodes = (salted.groupBy("node", "salt").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n"), F.min("parent").alias("parent"),
        F.count_if("last").alias("ends")).groupBy("node").agg(
        F.min("first").alias("first"), F.sum("n").alias("n_convs"), F.min("parent").alias("parent"), F.sum("ends").alias("ends"),
        F.collect_set("salt").alias("salts")))
    nodes = staged(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("below"))
    # Where one conversation is left, its next turn is the only child, and may have been given out already.
    n_children = F.when(F.col("n_convs") == 1, 1 - F.col("ends")).otherwise(F.coalesce("below", F.lit(0)))
    nodes = staged(nodes.join(children, "node", "left").withColumn("n_children", n_children).drop("below", "ends"), "nodes")

    per_salt = nodes.select("node", F.explode("salts").alias("salt"), "first", "n_children")
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    # A leaf is counted by its smallest conversation.  A conversation that goes on below these rows has its own.
    leads = (~F.col("last") | (F.col("n_children") == 0) & (F.col("first") == F.col("conv_id"))).cast("long")
    # From a node on, all conversations but the smallest repeat the node's text.
    repeated = F.when(F.col("first") != F.col("conv_id"), F.col("words")).otherwise(0)
    sums = (salted.join(per_salt, ["node", "salt"])
            .select("node", "depth", F.first(leads).over(down).alias("leaf"), F.sum(repeated).over(down).alias("saved"))
            .groupBy("node").agg(F.min("depth").alias("depth"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("above"))
    return (nodes.join(sums, "node").join(parents, "parent", "left")
            .join(_digests_of_ends(salted.where("last")), "node", "left")
            .select(F.col("first").alias("conv_id"), "depth",
                    # A parent that isn't here belongs to this conversation alone.
                    F.when(F.col("depth") > 0, F.coalesce("above", "first")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")))


def prefix_trie(turns: DataFrame, all_ids: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie of conversations, whose turns are compared by role and text.

    * ``conv_id``, ``depth``: the smallest conversation that begins like this, and the number of turns; the
      root has none.  Together they name the node.
    * ``parent_conv_id``: the smallest conversation of the node one turn up; null for the root.
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations, next nodes, and childless nodes at or below.
    * ``saved_tokens``: words that needn't be read again at or below this node if each node is read once.
    * ``ends_sha256``: SHA-256 of the ids of the conversations that end here, ascending, joined by commas.

    Ids are integers.  ``all_ids`` may name conversations without any turn, which end at the root.  Null roles and
    texts count as empty, null turns come first, and turns with equal numbers are ordered by role and text, so
so
    repeated rows are repeated turns.  Rows without a conversation's id and other columns are ignored; without
    conversations there is no root. columns are ignored; without conversations there is no root.
    Each conversation is read in order by one task, which holds one batch of its turns at a time.
    """
    ordered = _ordered(turns, conv_id, turn, role, text, all_ids)
    schema = "conv_id bigint, depth bigint, node binary, parent binary, words bigint, last boolean"
    rows = staged(ordered.mapInArrow(_prefixes, schema), "prefixes")
    width = min(MOST_WIDTH, max(BLOCK, 1 << int(4 * rows.count()).bit_length()))
    alone = _alone(_sketch(rows.where("depth > 0").select("node"), width), width)
    told = rows.withColumn("own", alone("parent"))
    ends = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_IDS)
    tails = told.where("own").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), ends.alias("ends_sha256"))
    return _shared_nodes(told.where("NOT own").drop("own")).unionByName(tails)
