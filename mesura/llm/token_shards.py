"""Token files compressed by a grammar of repeated id pairs (Re-Pair), with random access.

A shard holds the ids of some documents.  Frequent neighbours are replaced by a new symbol, again and again; each rule
says which pair a new symbol stands for and each symbol's expanded length is stored, so any range of ids can be
decoded from the symbols that cover it.

File layout, all little-endian: the magic ``PAIRS001``; five int64 (first new symbol, rules, symbols, documents, bytes per
symbol); rules (pairs of uint32); expanded lengths of the rules (uint32); ids before every ``STEP``-th symbol (int64);
documents' first ids and the end (int64); the symbols.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mesura.llm.encoders import no_cycle_search, piece_encoder, vocabulary_path
from mesura.sources.files import open_file, write_file
from mesura.llm.scratch import Scratch
from mesura.llm.slices import map_slices
from mesura.session import scratch_path
from mesura.sources.tables import read_table

MAGIC = b"PAIRS001"
STEP = 1024
SHARD_IDS = 1 << 21  # a shard ends with the document that reaches this many ids
ROUNDS = 6
LEAST = 16  # times that a pair must occur in a shard to get a symbol
NEW_SYMBOLS_A_ROUND = 2500
HASH_BITS = 18


def _chosen_pairs(left: np.ndarray, right: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent pairs as sorted codes, and the code of every place."""
    codes = left.astype(np.uint32) << np.uint32(16) | right if max(left.max(), right.max()) < 1 << 16 else \
        left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
    ordered = np.sort(codes)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(np.append(starts, len(ordered)))
    frequent = np.flatnonzero(counts >= LEAST)
    if len(frequent) > most:
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:most]]
    return np.sort(ordered[starts[frequent]]), codes


def _places_of(chosen: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Where ``codes`` has one of the sorted ``chosen`` codes; a small table of hashes first rules out most other places."""
    bits = 8 * codes.itemsize
    factor, shift = codes.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)), codes.dtype.type(bits - HASH_BITS)
    known = np.zeros(1 << HASH_BITS, bool)
    known[(chosen * factor) >> shift] = True
    at = np.flatnonzero(known[(codes * factor) >> shift])
    found = codes[at]
    return at[chosen[np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)] == found]


@dataclass
class Grammar:
    """Ids as symbols and rules; symbols from ``first`` on stand for the pair of the rule with their number."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, first: int) -> Grammar:
        """Replace frequent pairs for ROUNDS rounds; ``first`` is above all ids."""
        symbols, rules, lengths = ids.astype(np.uint32), [], np.ones(first, np.uint32)
        for _ in range(ROUNDS):
            room = (1 << 16) - len(lengths) if first < 1 << 16 else NEW_SYMBOLS_A_ROUND
            if len(symbols) < 2 or room <= 0:
                break
            chosen, codes = _chosen_pairs(symbols[:-1], symbols[1:], min(room, NEW_SYMBOLS_A_ROUND))
            if not len(chosen):
                break
            at = _places_of(chosen, codes)
            # Of pairs that overlap in a row, every second one from the left is replaced.
            runs = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
            order = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
            at = at[order % 2 == 0]
            place = np.searchsorted(chosen, codes[at])
            where = np.full(len(chosen), -1)
            where[place] = at
            used = np.flatnonzero(where >= 0)
            new = np.zeros(len(chosen), np.uint32)
            new[used] = len(lengths) + np.arange(len(used))
            pairs = np.stack((symbols[where[used]], symbols[where[used] + 1]), axis=1)
            rules.append(pairs)
            lengths = np.concatenate((lengths, lengths[pairs].sum(axis=1, dtype=np.uint32)))
            symbols[at] = new[place]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols = symbols[keep]
        return cls(first, np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), lengths[first:], symbols)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that symbols stand for; each pass opens all rules one level."""
        symbols = symbols.astype(np.uint32)
        while (opened := symbols >= self.first).any():
            widths = opened + 1
            ends = np.cumsum(widths)
            wide = np.empty(ends[-1], np.uint32)
            wide[ends[~opened] - 1] = symbols[~opened]
            pairs = self.rules[symbols[opened] - self.first]
            wide[ends[opened] - 2], wide[ends[opened] - 1] = pairs[:, 0], pairs[:, 1]
            symbols = wide
        return symbols


def shard_bytes(documents: list[np.ndarray], first: int) -> list[bytes]:
    """The file of a shard."""
    starts = np.cumsum([0, *map(len, documents)], dtype=np.int64)
    grammar = Grammar.build(np.concatenate(documents), first)
    widths = np.concatenate((np.ones(first, np.int64), grammar.lengths))[grammar.symbols]
    before = (np.cumsum(widths) - widths)[::STEP]
    kind = np.uint16 if first + len(grammar.rules) <= 1 << 16 else np.uint32
    head = np.array([first, len(grammar.rules), len(grammar.symbols), len(documents), np.dtype(kind).itemsize], "<i8")
    return [MAGIC, head.tobytes(), grammar.rules.astype("<u4").tobytes(), grammar.lengths.astype("<u4").tobytes(),
            before.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), grammar.symbols.astype(kind).tobytes()]


class Shard:
    """Random access to the documents of a shard file."""

    def __init__(self, uri: str):
        self._file = open_file(uri)
        if self._file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{uri} is no token shard")
        first, rules, self._count, documents, width = self._read("<i8", 5).tolist()
        pairs, lengths = self._read("<u4", 2 * rules).reshape(-1, 2), self._read("<u4", rules)
        self._grammar = Grammar(first, pairs, lengths, np.empty(0, np.uint32))
        self._widths = np.concatenate((np.ones(first, np.int64), lengths))
        self._before = self._read("<i8", -(-self._count // STEP))
        self.starts = self._read("<i8", documents + 1)
        self._kind, self._body = f"<u{width}", self._file.tell()

    def _read(self, kind: str, n: int) -> np.ndarray:
        return np.frombuffer(self._file.read(n * np.dtype(kind).itemsize), kind)

    def ids(self, begin: int, end: int) -> np.ndarray:
        """The ids from ``begin`` up to ``end``, read from the symbols that cover them."""
        if begin >= end:
            return np.empty(0, np.uint32)
        low = int(np.searchsorted(self._before, begin, "right") - 1)
        high = int(np.searchsorted(self._before, end, "left"))
        self._file.seek(self._body + low * STEP * np.dtype(self._kind).itemsize)
        symbols = self._read(self._kind, min(high * STEP, self._count) - low * STEP)
        offset = int(self._before[low])
        ends = offset + np.cumsum(self._widths[symbols])
        some = slice(int(np.searchsorted(ends, begin, "right")), int(np.searchsorted(ends, end, "left")) + 1)
        skipped = begin - (int(ends[some.start - 1]) if some.start else offset)
        return self._grammar.expand(symbols[some])[skipped:skipped + end - begin]

    def document(self, number: int) -> np.ndarray:
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))


def write_token_shards(df: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int = 0,
                       first_symbol: int = 50_257) -> DataFrame:
    """Encode all texts in ascending id order into shard files; returns ``(path, place, ids, n_ids)`` per shard.

    ``place`` orders the shards, ``ids`` lists its documents.  Null texts are empty; every document ends with
    ``end_id``.  Rows that share an id follow each other by text.  ``first_symbol`` is above all ids of the vocabulary.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "token-shards")
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part = piece_encoder(vocabulary), TaskContext.get().partitionId()
        ids, documents, size, number = [], [], 0, 0

        def close() -> pd.DataFrame:
            path = f"{folder}/part-{part:06d}-{number:06d}.tokens"
            write_file(path, shard_bytes(documents, first_symbol))
            return pd.DataFrame({"path": [path], "place": [part << 32 | number], "ids": [ids], "n_ids": [size]})

        for batch in batches:
            for id_, text in zip(batch["id"].tolist(), batch["text"]):
                with no_cycle_search():
                    documents.append(np.append(np.frombuffer(encode(text), "<u4"), np.uint32(end_id)))
                ids.append(id_)
                size += len(documents[-1])
                if size >= SHARD_IDS:
                    yield close()
                    ids, documents, size, number = [], [], 0, number + 1
        if documents:
            yield close()

    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return Scratch(spark, "token-shards-list").save(
        map_slices(ordered, write, f"path string, place long, ids array<{kind}>, n_ids long"))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """``(id, start, tokens)`` of every document in the listed shards; ``start`` counts the ids of all before it."""
    totals = shards.select("place", "n_ids").withColumn(
        "before", F.sum("n_ids").over(Window.orderBy("place")) - F.col("n_ids")).drop("n_ids")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before, ids in zip(batch["path"], batch["before"], batch["ids"]):
                shard = Shard(path)
                for begin in range(0, len(ids), 200):
                    numbers = range(begin, min(begin + 200, len(ids)))
                    whole = shard.ids(int(shard.starts[begin]), int(shard.starts[numbers[-1] + 1]))
                    cuts = shard.starts[begin + 1:numbers[-1] + 1] - shard.starts[begin]
                    yield pd.DataFrame({"id": ids[begin:begin + 200], "start": before + shard.starts[begin:begin + len(numbers)],
                                        "tokens": [t.view(np.int32) for t in np.split(whole, cuts)]})

    kind = shards.schema["ids"].dataType.elementType.simpleString()
    spread = shards.join(totals, "place").repartition(max(1, shards.count()), "place")
    return map_slices(spread, read, f"id {kind}, start long, tokens array<int>")


def document_token_shards(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of all documents to compressed shards and reads them back."""
    shards = write_token_shards(read_table(spark, folder, "documents"), "doc_id", "text",
                                vocabulary_path("byte_bpe_50k.json", tokenizer_dir))

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["id"], "start": batch["start"], "n_tokens": [len(t) for t in batch["tokens"]],
                                "ids_crc32": [zlib.crc32(np.asarray(t, "<u4").tobytes()) for t in batch["tokens"]]})

    return map_slices(read_token_shards(shards), check, "doc_id long, start long, n_tokens long, ids_crc32 long")
