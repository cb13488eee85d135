"""Trie of conversation prefixes: which conversations begin alike, how they branch, and what sharing them would save.

1. Every turn becomes a 128-bit hash, so a conversation is a path of hashes.  Sorted by path and id, the conversations
   that share a prefix stand next to each other.
2. Sampled paths split this order into shards.  Only prefixes of such splitters can reach from one shard into another.
   Their trie, the skeleton, is sent to all tasks.
3. A task walks through its sorted shard with the branch it is in.  Nodes outside the skeleton are finished there.  Those of
   the skeleton leave partial figures, which are added up over all shards and then over the skeleton.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mesura.llm.scratch import Scratch

HASH = 16  # bytes of a turn in a path
SHARD_TURNS = 1 << 22
SAMPLES = 16  # paths sampled for each shard
PIECE = 1 << 15  # ids listed in one row
ROWS = 1 << 13
NO_IDS = hashlib.sha256().hexdigest()

PART = ("skeleton int, shard int, id long, depth int, parent_id long, parent int, n long, children long, leaves long, saved long, "
        "words long, n_ends long, ends_sha256 string, piece int, ids string")
COLUMNS = [column.split()[0] for column in PART.split(", ")]


class Skeleton:
    """The trie of some paths; nodes are numbered in the order of a walk, a parent before its children."""

    def __init__(self, paths: list[bytes]):
        self.children: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths = [-1], [0]
        for path in sorted(paths):
            node = 0
            for at in range(0, len(path), HASH):
                step = (node, path[at:at + HASH])
                if step not in self.children:
                    self.children[step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(at // HASH + 1)
                node = self.children[step]


@dataclass(slots=True)
class _Node:
    turn: bytes
    words: int
    skeleton: int | None
    id: int | None = None
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    n_ends: int = 0
    pieces: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    waiting: list[list] = field(default_factory=list)  # finished children, which still need this node's id


class _Walk:
    """Walks through the sorted conversations of a shard and collects rows with the columns of ``PART``."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int]):
        self.skeleton, self.rows, self.shard, self.path, self.branch = skeleton, [], None, b"", []

    def add(self, shard: int, path: bytes, id_: int, words: list[int]) -> None:
        if shard != self.shard:
            self.close(0)
            self.shard, self.path, self.branch = shard, b"", [_Node(b"", 0, 0)]
        depth, most = 0, len(self.branch) - 1
        if path.startswith(self.path):
            depth = most
        else:
            while depth < most and path.startswith(self.branch[depth + 1].turn, depth * HASH):
                depth += 1
        self.close(depth + 1)
        for at in range(depth, len(path) // HASH):
            turn, above = path[at * HASH:(at + 1) * HASH], self.branch[-1].skeleton
            self.branch.append(_Node(turn, words[at], None if above is None else self.skeleton.get((above, turn))))
        self.path, node = path, self.branch[-1]
        node.ends.append(id_)
        if len(node.ends) == PIECE:
            self.note_ends(node)

    def note_ends(self, node: _Node) -> None:
        """Take the ids listed so far into the node's figures; a skeleton node's ids go on as text."""
        ends, node.ends = node.ends, []
        ids = ",".join(map(str, ends))
        node.n, node.n_ends = node.n + len(ends), node.n_ends + len(ends)
        node.id = ends[0] if node.id is None else min(node.id, ends[0])
        if node.skeleton is not None:
            self.rows.append([node.skeleton, self.shard, *[None] * 11, node.pieces, ids])
        else:
            node.digest = node.digest or hashlib.sha256()
            node.digest.update((("," if node.pieces else "") + ids).encode())
        node.pieces += 1

    def close(self, depth: int) -> None:
        """Finish the branch's nodes from ``depth`` on."""
        while len(self.branch) > depth:
            node, at = self.branch.pop(), len(self.branch)
            if node.ends:
                self.note_ends(node)
            above = self.branch[-1] if self.branch else None
            if node.skeleton is None:
                node.leaves += not node.children
                node.saved += (node.n - 1) * node.words
                above.children += 1
            row = [node.skeleton, self.shard, node.id, at, None, above.skeleton if above else None, node.n, node.children,
                   node.leaves, node.saved, node.words, node.n_ends, node.digest.hexdigest() if node.digest else NO_IDS, None, None]
            if above:
                above.n, above.leaves, above.saved = above.n + node.n, above.leaves + node.leaves, above.saved + node.saved
                above.id = node.id if above.id is None else min(above.id, node.id)
            for child in node.waiting:
                child[4] = node.id
            self.rows += node.waiting
            if above and above.skeleton is None:
                above.waiting.append(row)
            else:
                self.rows.append(row)

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
        columns = list(zip(*rows)) or [()] * len(COLUMNS)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kinds[column.split()[1]]) for values, column in zip(columns, PART.split(", "))], COLUMNS)


def _paths(df: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """``(id, path, words)`` of every conversation."""
    turns = F.coalesce(F.col(turns_col), F.array().cast(df.schema[turns_col].dataType))
    plain = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                  F.coalesce(t["text"], F.lit("")).alias("text")))
    hashes = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]), F.lit(":"), t["role"], t["text"])))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")))
    return (df.select(F.col(id_col).cast("long").alias("id"), plain.alias("turns")).where("id is not null")
            .select("id", F.unhex(F.array_join(hashes, "")).alias("path"), words.alias("words")))


def _splitters(paths: DataFrame, shards: int, count: int) -> list[tuple[bytes, int]]:
    """The sampled conversations, at most one less than ``shards``, at which a shard begins."""
    sample = paths.sample(min(1.0, SAMPLES * shards / count), 7) if count > SAMPLES * shards else paths
    found = sorted({(bytes(r.path), r.id) for r in sample.select("path", "id").collect()})
    return sorted({found[i * len(found) // shards] for i in range(1, shards)}) if found else []


def _ends(pieces: DataFrame) -> DataFrame:
    """``(skeleton, ends_sha256)``: one digest of the ids that a node's shards list one after the other."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            for number, ids in zip(batch["skeleton"].to_pylist(), batch["ids"].to_pylist()):
                if number != node:
                    if digest:
                        yield pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})
                    node, digest = number, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if digest:
            yield pa.RecordBatch.from_pydict({"skeleton": pa.array([node], pa.int32()), "ends_sha256": [digest.hexdigest()]})

    ordered = pieces.select("skeleton", "shard", "piece", "ids").repartition("skeleton").sortWithinPartitions("skeleton", "shard", "piece")
    return ordered.mapInArrow(read, "skeleton int, ends_sha256 string")


def _skeleton_rows(skeleton: Skeleton, parts: DataFrame) -> list[tuple]:
    """``(skeleton, id, depth, parent_id, n, children, leaves, saved, n_ends)`` of the skeleton's nodes."""
    sums = {r.skeleton: r for r in parts.groupBy("skeleton").agg(
        F.min("id").alias("id"), F.max("words").alias("words"),
        *[F.sum(name).alias(name) for name in ("n", "children", "leaves", "saved", "n_ends")]).collect()}
    size = len(skeleton.parents)
    children, leaves, saved = ([sums[i][name] for i in range(size)] for name in ("children", "leaves", "saved"))
    for parent in skeleton.parents[1:]:
        children[parent] += 1
    own = [(int(children[i] == 0), (sums[i].n - 1) * sums[i].words) for i in range(size)]
    for i in range(size - 1, -1, -1):  # ``own`` grows to the sum over the skeleton's nodes from here on
        leaves[i], saved[i] = leaves[i] + own[i][0], saved[i] + own[i][1]
        if i:
            above = skeleton.parents[i]
            own[above] = (own[above][0] + own[i][0], own[above][1] + own[i][1])
    return [(i, sums[i].id, skeleton.depths[i], sums[skeleton.parents[i]].id if i else None, sums[i].n, children[i], leaves[i],
             saved[i], sums[i].n_ends) for i in range(size)]


def conversation_trie(df: DataFrame, id_col: str, turns_col: str, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every different beginning of the conversations, from the empty one on.

    ``turns_col`` is an array of structs with ``role`` and ``text``, null for none; a null role or text is empty.  A node's
    members are the rows that begin with its turns.  Columns: ``id``, the smallest of a member; ``depth`` in turns; ``parent_id``;
    ``n`` members; ``children``; ``leaves`` below it or itself; ``saved``, the words (between ASCII white space) that would be
    saved by keeping each turn from here on once for all members; ``n_ends`` members without further turns and
    ``ends_sha256``, the digest of their ids in order with commas between.  Ids are whole numbers; rows without one are left out.
    Rows that share an id are members of their own.  Without rows there is no node.

    A conversation is read as one row.  The skeleton has at most as many nodes as there are turns in one path per shard.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "conversation-trie")
    paths = scratch.save(_paths(df, id_col, turns_col))
    count, turns = paths.agg(F.count("*"), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // shard_turns))
    splitters = _splitters(paths, shards, count)
    skeleton = Skeleton([path for path, _ in splitters])
    known = spark.sparkContext.broadcast((splitters, skeleton.children))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["path"].to_pylist(), batch["id"].to_pylist())
            shard = pa.array([bisect_right(known.value[0], row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Walk(known.value[1])
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("shard", "path", "id", "words"))):
                state.add(*row)
                if len(state.rows) >= ROWS:
                    yield state.taken()
        state.close(0)
        yield state.taken()

    dealt = (paths.mapInArrow(assign, "shard int, id long, path binary, words array<int>").repartitionById(shards, F.col("shard"))
             .sortWithinPartitions("shard", "path", "id"))
    parts = scratch.save(dealt.mapInArrow(walk, PART))
    scratch.drop(paths)
    columns = ["id", "depth", "parent_id", "n", "children", "leaves", "saved", "n_ends", "ends_sha256"]
    if not count:
        return parts.select(columns)
    top = spark.createDataFrame(_skeleton_rows(skeleton, parts.where("skeleton is not null and piece is null")),
                                "skeleton int, id long, depth int, parent_id long, n long, children long, leaves long, saved long, n_ends long")
    top = (top.join(_ends(parts.where("piece is not null")), "skeleton", "left")
           .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))))
    above = F.broadcast(top.select(F.col("skeleton").alias("parent"), F.col("id").alias("above")))
    rest = (parts.where("skeleton is null").join(above, "parent", "left")
            .withColumn("parent_id", F.coalesce("parent_id", "above")))
    return top.select(columns).unionByName(rest.select(columns))
