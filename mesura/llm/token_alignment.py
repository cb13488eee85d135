"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which tokens of the other.

Both tokenizers always cut a text where a space follows something else, so its tokens are those of the windows between these
places, mostly of one word.  The same words come again and again, so a worker encodes each once, checks the bytes of the tokens
against it and remembers how they align.  How often two tokens are linked in all texts is counted afterwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.encoders import Remembered, no_cycle_search, rank_encoder, ranked_tokens, vocabulary_path
from mesura.sources.files import open_file
from mesura.llm.scratch import Scratch
from mesura.sources.tables import read_table

TEXTS = 256  # texts aligned before their rows leave the task
WINDOWS = 250_000  # windows that a worker remembers
LONGEST = 100  # characters of a window that is remembered
PART_PAIRS = 1 << 21  # counted pairs that a task holds at a time
PAIR = "<u8"  # first id << 32 | second id

#: From a space that follows no white space up to the next such space; a last space stays with what is before it.
_windows = re.compile(r" (?:[^ ]+|(?<=\s) | \Z)*")


@lru_cache(maxsize=1)
def _ranked(path: str) -> list[bytes]:
    """The bytes of all tokens of a file of ranks."""
    tokens = {rank: token for token, rank in ranked_tokens(path).items()}
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


@lru_cache(maxsize=1)
def _sentence_pieces(path: str):
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    return pieces, [bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                    else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]


def align_ids(a: Sequence[int], b: Sequence[int], a_sizes: Sequence[int], b_sizes: Sequence[int]) -> tuple[str, list[int]]:
    """The groups (as text) and the linked pairs of ids that cover the same bytes; sizes are those of all tokens."""
    i = j = 0
    a_end, b_end = a_sizes[a[0]], b_sizes[b[0]]
    groups, of_a, of_b, links = [], [str(a[0])], [str(b[0])], [a[0] << 32 | b[0]]
    while True:
        if a_end == b_end:
            groups.append(f"{','.join(of_a)}|{','.join(of_b)}")
            if i + 1 == len(a):
                return ";".join(groups), links
            of_a, of_b = [], []
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a:
            i += 1
            a_end += a_sizes[a[i]]
            of_a.append(str(a[i]))
        if step_b:
            j += 1
            b_end += b_sizes[b[j]]
            of_b.append(str(b[j]))
        links.append(a[i] << 32 | b[j])


class Windows(Remembered):
    """Per window the groups, the links and the number of a's tokens, or None if the tokens of one do not give it back."""

    def __init__(self, ranks: str, sentence_pieces: str):
        encode, a_tokens = rank_encoder(ranks), _ranked(ranks)
        pieces, b_tokens = _sentence_pieces(sentence_pieces)
        sizes = [len(t) for t in a_tokens], [len(t) for t in b_tokens]

        def align(window: str) -> tuple[str, bytes, int] | None:
            a, b, data = encode(window), pieces.encode(window[1:], num_threads=1), window.encode()
            if b"".join([a_tokens[i] for i in a]) != data or b"".join([b_tokens[i] for i in b]) != data:
                return None
            groups, links = align_ids(a, b, *sizes)
            return groups, array("Q", links).tobytes(), len(a)

        super().__init__(align, WINDOWS)
        self._by_word = not any(b" " in t.lstrip(b" ") for t in b_tokens)

    def __missing__(self, window: str) -> tuple[str, bytes, int] | None:
        return super().__missing__(window) if len(window) <= LONGEST else self._compute(window)

    def of(self, text: str) -> list[tuple[str, bytes, int] | None]:
        """The windows of a text, which starts with a space; it is a single one if b has tokens that reach into the next word."""
        return list(map(self.__getitem__, _windows.findall(text) if self._by_word else [text]))


@lru_cache(maxsize=1)
def _known_windows(ranks: str, sentence_pieces: str) -> Windows:
    return Windows(ranks, sentence_pieces)


def align_texts(df: DataFrame, id_col: str, text_col: str, ranks: str, sentence_pieces: str) -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, groups, pairs, times)`` per row for the vocabulary files of a byte-level BPE (a, a file
    of ranks) and of a sentencepiece model (b), which every machine has.

    Both encode the text behind one space, without special tokens.  ``groups`` holds the smallest runs of tokens that end at
    the same bytes, as ``a1,a2|b1;a3|b2,b3``.  Two tokens are linked where their bytes overlap; ``pairs`` are the different
    linked ids as gaps between rising 64-bit numbers (a << 32 | b) and ``times`` how often each comes, in 32 bits.  Null and empty
    texts, and those that the tokens of one do not give back byte by byte, have no tokens and no groups.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _known_windows(ranks, sentence_pieces)

        def aligned(text: str) -> tuple:
            found = windows.of(" " + text) if text else [None]
            if None in found:
                return 0, 0, 0, 0, "", b"", b""
            parts, links, n_a = zip(*found)
            groups, links, n_a = ";".join(parts), np.frombuffer(b"".join(links), PAIR), sum(n_a)
            n_groups = groups.count(";") + 1
            pairs, times = np.unique(links, return_counts=True)
            # A group of m and n tokens has m + n - 1 links.
            return (n_a, len(links) + n_groups - n_a, n_groups, len(links), groups,
                    np.diff(pairs, prepend=pairs.dtype.type(0)).tobytes(), times.astype("<u4").tobytes())

        for batch in batches:
            for begin in range(0, len(batch), TEXTS):
                part = batch.slice(begin, TEXTS)
                with no_cycle_search():
                    out = [aligned(text) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], *map(pa.array, zip(*out))], names)

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def _numbers(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all values of a binary column, and how many each value holds."""
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), kind), np.array([len(p) for p in parts], np.int64) // np.dtype(kind).itemsize


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and times of all texts in a batch, and the number of pairs in each."""
    gaps, sizes = _numbers(batch["pairs"], PAIR)
    total, ends = np.cumsum(gaps), np.cumsum(sizes)
    before = np.concatenate((np.zeros(1, PAIR), total))[ends - sizes]  # whole numbers run over and back without loss
    return total - np.repeat(before, sizes), _numbers(batch["times"], "<u4")[0], sizes


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs, kind="stable")
    pairs, times = pairs[order], times[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1]))) if len(pairs) else np.empty(0, np.int64)
    return pairs[first], np.add.reduceat(times, first) if len(first) else times


def count_links(aligned: DataFrame) -> DataFrame:
    """``(pair, n, best)``: how often each pair of ids is linked in all texts, and whether no other of its b has more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, PAIR), np.empty(0, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 4 * TEXTS):
                pairs, times, _ = _pairs(batch.slice(begin, 4 * TEXTS))
                held = _summed(np.concatenate((held[0], pairs)), np.concatenate((held[1], times)))
                if len(held[0]) > PART_PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(held[0].view("<i8")), pa.array(held[1])], ["pair", "n"])
                    held = held[0][:0], held[1][:0]
        yield pa.RecordBatch.from_arrays([pa.array(held[0].view("<i8")), pa.array(held[1])], ["pair", "n"])

    counts = aligned.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    counts = counts.withColumn("b", b)
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


@lru_cache(maxsize=1)
def _counted(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    with open_file(path) as data:
        table = pq.read_table(data)
    return table["pair"].to_numpy().view(PAIR), table["n"].to_numpy(), table["best"].to_numpy()


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best``, the links whose pair is among the most frequent of its b, and ``count_sum``, the frequencies of all links.

    ``aligned``, from ``align_texts``, is read twice and should be a written table.  The counted pairs are at most as many as
    the vocabularies allow; tasks read them in sorted parts of bounded size, so no text's links are shuffled.
    """
    scratch = Scratch(aligned.sparkSession, "linked-tokens")
    counts = scratch.save(count_links(aligned))
    parts = -(-counts.count() // PART_PAIRS)
    if parts:
        ordered = scratch.save(counts.repartitionByRange(parts, "pair").sortWithinPartitions("pair"))
        scratch.drop(counts)
        paths = sorted(ordered.inputFiles())
    else:
        paths = []

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times, sizes = _pairs(batch)
            different, place = np.unique(pairs, return_inverse=True)
            n, best = np.zeros(len(different), np.int64), np.zeros(len(different), np.int64)
            for path in paths if len(different) else ():
                keys, counted, most = _counted(path)
                if len(keys):
                    some = slice(*np.searchsorted(different, [keys[0], keys[-1] + np.uint64(1)]))
                    at = np.searchsorted(keys, different[some])
                    n[some], best[some] = counted[at], most[at]
            text = np.repeat(np.arange(len(sizes)), sizes)
            sums = [np.zeros(len(sizes), np.int64) for _ in range(2)]
            for total, values in zip(sums, (best, n)):
                np.add.at(total, text, values[place] * times)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    kept = [name for name in aligned.columns if name not in ("pairs", "times")]
    kinds = ", ".join(f"`{name}` {aligned.schema[name].dataType.simpleString()}" for name in kept)
    return aligned.mapInArrow(score, f"{kinds}, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Aligns two public tokenizers on all documents and returns each document's figures with a digest of its groups."""
    aligned = align_texts(read_table(spark, folder, "documents"), "doc_id", "text",
                          vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir), vocabulary_path("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    scored = score_links(Scratch(spark, "aligned-texts").save(aligned.withColumn("groups", digest)))
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         F.col("groups").alias("groups_sha256"))
