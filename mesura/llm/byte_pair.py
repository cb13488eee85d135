"""Byte-level BPE encoding of whole texts in parallel chunks, and decoding.

A long text is cut into chunks that overlap.  Each chunk is cut into pre-tokens on its own; the first few may be wrong
because what stands before them is missing.  Where the pre-tokens of two chunks start at the same place inside their
overlap, they agree from there on, so the text can be divided there.  The pieces are encoded in parallel and their ids
put together again.  A text of one chunk is a single piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.encoders import SPLIT_PATTERN, decode, rank_encoder, vocabulary_path
from mesura.llm.scratch import Scratch
from mesura.llm.slices import map_slices
from mesura.sources.tables import read_table

CHUNK = 1 << 15  # characters
OVERLAP = 1 << 9
ROWS = 200  # texts encoded before their ids leave the task

_PRE_TOKENS = regex.compile(SPLIT_PATTERN)


def _starts(text: str, last: bool) -> list[int]:
    """Where pre-tokens start; without the end of the text the last ones are uncertain and left out."""
    found = [m.start() for m in _PRE_TOKENS.finditer(text)]
    return found if last else found[:-2]


def meeting_point(chunk: str, overlap: int, last: bool = False) -> tuple[int, bool] | None:
    """Where this chunk's pre-tokens and those of the next chunk (its last ``overlap`` characters) first agree.

    The flag says that the place is a border whatever stands before the chunk: white space after none.
    """
    begin = len(chunk) - overlap
    common = sorted({p for p in _starts(chunk, last) if p >= begin}
                    & {begin + p for p in _starts(chunk[begin:], last)} - {begin})
    sure = [p for p in common if chunk[p].isspace() and not chunk[p - 1].isspace() and chunk[p] in " \n\t"]
    return (sure[0], True) if sure else (common[0], False) if common else None


def divide(text: str, points: list[tuple[int, bool]]) -> list[str]:
    """The text cut at the meeting points that are certain or follow a cut at the chunk before."""
    cuts, trusted, before = [0], True, -1
    for number, place, sure in sorted(points):
        trusted = sure or (trusted and number == before + 1)
        before = number
        if trusted:
            cuts.append(place)
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def _pieces(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``(row, number, text)``: long texts of ``(row, text)`` in pieces that can be encoded on their own."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for number, begin in enumerate(range(0, len(text) - overlap, chunk)):
                    if begin + chunk + overlap < len(text):
                        yield pd.DataFrame({"row": [row], "number": [number], "begin": [begin],
                                            "text": [text[begin:begin + chunk + overlap]]})

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [meeting_point(text, overlap) for text in batch["text"]]
            rows = [(row, number, begin + point[0], point[1]) for row, number, begin, point
                    in zip(batch["row"], batch["number"], batch["begin"], found) if point]
            yield pd.DataFrame(rows, columns=["row", "number", "place", "sure"])

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text, points in zip(batch["row"], batch["text"], batch["points"]):
                points = [(p["number"], p["place"], p["sure"]) for p in points] if points is not None else []
                pieces = divide(text, points)
                yield pd.DataFrame({"row": row, "number": range(len(pieces)), "text": pieces})

    points = (map_slices(map_slices(texts, cut, "row long, number long, begin long, text string").repartition("row", "number"),
                         meet, "row long, number long, place long, sure boolean")
              .groupBy("row").agg(F.collect_list(F.struct("number", "place", "sure")).alias("points")))
    return map_slices(texts.join(points, "row", "left"), part, "row long, number long, text string")


def encode_texts(df: DataFrame, id_col: str, text_col: str, ranks: str, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """``(id, tokens)`` per row: ids of the whole text by a file of ranks, without special tokens.

    Null and empty texts have no tokens.  ``ranks`` is a path that every machine has.
    """
    scratch = Scratch(df.sparkSession, "long-texts")
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    is_long = F.char_length("text") > chunk + overlap

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text = rank_encoder(ranks)
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.iloc[begin:begin + ROWS]
                yield part.assign(tokens=[np.array(encode_text(t), np.int32) for t in part["text"]]).drop(columns="text")

    whole = map_slices(rows.where(~is_long), encode, f"id {kind}, tokens array<int>")
    long_rows = scratch.save(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()))
    pieces = _pieces(long_rows.select("row", "text"), chunk, overlap).repartition("row", "number")
    joined = (map_slices(pieces, encode, "row long, number long, tokens array<int>").groupBy("row")
              .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("number", "tokens"))),
                                         lambda piece: piece["tokens"])).alias("tokens")))
    return whole.unionByName(long_rows.select("row", "id").join(joined, "row").select("id", "tokens"))


def decode_tokens(df: DataFrame, ranks: str, tokens_col: str = "tokens") -> DataFrame:
    """Adds ``decoded``, the raw bytes that the tokens stand for, to every row."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.iloc[begin:begin + ROWS]
                yield part.assign(decoded=[decode(np.asarray(ids, np.int64), ranks) for ids in part[tokens_col]])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return map_slices(df, read, f"{kinds}, decoded binary")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids again and returns digests of both."""
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = encode_texts(read_table(spark, folder, "documents"), "doc_id", "text", ranks)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["id"], "n_tokens": [len(t) for t in batch["tokens"]],
                "ids_sha256": [hashlib.sha256(np.asarray(t, "<u4").tobytes()).hexdigest() for t in batch["tokens"]],
                "decoded_sha256": [hashlib.sha256(decode(np.asarray(t, np.int64), ranks)).hexdigest() for t in batch["tokens"]]})

    return map_slices(encoded, digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
