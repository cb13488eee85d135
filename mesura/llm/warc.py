"""Web archives (WARC): writing pages with revisits for repeated payloads, and reading them back in parallel.

Archives have no index, and a payload may hold bytes that look like the start of a record.  Reading therefore has two steps:

1. Tasks search blocks of bytes for record starts.  Each candidate names its successor, the place behind its content, and
   the place at which its chain leaves the block.
2. From the start of a file, doubling jumps from block to block find where the true chain enters each block.  Only records
   on that chain are read; look-alikes inside payloads are never reached.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.sources.files import make_folder, open_file, write_file
from mesura.llm.scratch import Scratch, by_key
from mesura.llm.slices import map_slices
from mesura.session import scratch_path
from mesura.sources.tables import read_table

MAGIC = b"WARC/1.1\r\n"
RECORD_START = re.compile(rb"WARC/1\.[01]\r\n")  # as long as MAGIC
HEADER_END = b"\r\n\r\n"
BLOCK = 1 << 24
ARCHIVE = 1 << 27  # bytes at which a new archive file begins
READ_ON = 1 << 20  # bytes read at a time when a header goes on behind its block
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)\r\n", re.I)
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives note it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit without content when it refers to another record."""
    http = b"" if refers_to else (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                                  b"Content-Length: %d\r\n\r\n" % len(payload))
    lines = [f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{quote(record_id)}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=~')}")
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{quote(refers_to)}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"" if refers_to else http + payload
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}"]).encode()
    return MAGIC + head + HEADER_END + body + HEADER_END


def write_archives(df: DataFrame, id_col: str, url_col: str, text_col: str, least_bytes: int = 0) -> str:
    """Write a record for every row into a new shared folder and return it.

    Of rows with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is a response and the others revisit
    it.  Null texts are empty payloads.  Rows with a null id are responses with an empty id; rows that share id and payload are all
    responses.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "archives")
    make_folder(folder)
    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                     F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    keyed = rows.where("id is not null").select("id", "same", F.length("payload").alias("n"))
    repeated = (keyed.where(F.col("n") >= least_bytes).groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("k"))
                .where("k > 1").drop("k"))
    # Written first, so that its size is known and few revisits are sent to the pages instead of shuffling these.
    revisits = Scratch(spark, "revisits").save(
        keyed.join(repeated, "same").where("id != first").select("id", "same", F.col("first").cast("string").alias("first")).distinct())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, parts, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for id_, url, payload, first in zip(batch["id"], batch["url"], batch["payload"], batch["first"]):
                parts.append(record_bytes(id_ or "", url, bytes(payload), first))
                size += len(parts[-1])
                if size >= ARCHIVE:
                    write_file(f"{folder}/part-{part:06d}-{number:06d}.warc", parts)
                    parts, size, number = [], 0, number + 1
        if parts:
            write_file(f"{folder}/part-{part:06d}-{number:06d}.warc", parts)
        yield pd.DataFrame({"files": [number + bool(parts)]})

    named = rows.join(revisits, ["id", "same"], "left").withColumn("id", F.col("id").cast("string"))
    Scratch(spark, "archives-list").save(map_slices(named.select("id", "url", "payload", "first"), write, "files long"))
    return folder


def _candidates(data, begin: int, end: int, size: int) -> pd.DataFrame:
    """Possible record starts in a block, their successors and where their chains leave the block."""
    data.seek(begin)
    found = bytearray(data.read(min(size, end + len(MAGIC) - 1) - begin))
    starts = [match.start() for match in RECORD_START.finditer(found)]
    searched = starts[-1] if starts else 0
    while starts and found.find(HEADER_END, searched) < 0 and (more := data.read(READ_ON)):
        searched = max(starts[-1], len(found) - len(HEADER_END) + 1)
        found += more
    offsets, following, head_end, length = [], [], -1, None
    for at in starts:
        # Look-alikes in a row share the header end and the length behind them, which are searched only once.
        if head_end < at:
            head_end = found.find(HEADER_END, at)
            if head_end < 0:
                break
            length = _LENGTH.search(found, at, head_end + 4)
        elif length and length.start() < at:
            length = _LENGTH.search(found, at, head_end + 4)
        if length:
            offsets.append(begin + at)
            following.append(begin + head_end + 4 + int(length[1]) + len(HEADER_END))
    leaves = dict(zip(offsets, following))
    for at in reversed(offsets):
        leaves[at] = leaves.get(leaves[at], leaves[at])
    return pd.DataFrame({"offset": offsets, "following": following, "leaves": [leaves[at] for at in offsets]}, dtype="int64")


def _entries(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """``(path, offset)`` at which the chain from each file's start enters a block."""
    targets = candidates.select("path", F.col("leaves").alias("offset")).distinct()
    jumps = scratch.save(candidates.where("offset = 0").unionByName(
        candidates.where("offset > 0").join(targets, ["path", "offset"], "left_semi"))
        .select("path", "offset", F.col("leaves").alias("next")))
    reached = jumps.where("offset = 0").select("path", "offset")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["path", "offset"]).select("path", F.col("next").alias("offset"))
        doubled = jumps.join(jumps.select("path", F.col("offset").alias("next"), F.col("next").alias("after")),
                             ["path", "next"]).select("path", "offset", F.col("after").alias("next"))
        reached, jumps = scratch.save(reached.unionByName(further).distinct()), scratch.save(doubled)
    return reached


def parse_record(record: bytes) -> tuple:
    """Columns of ``RECORD`` for the bytes of one record."""
    head, _, body = record.partition(HEADER_END)
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    ids = [unquote(v.strip("<>").removeprefix("urn:page:")) if v is not None else None
           for v in (fields.get("warc-record-id"), fields.get("warc-refers-to"))]
    body, url = body[:-len(HEADER_END)], fields.get("warc-target-uri")
    revisit = fields.get("warc-type") == "revisit"
    payload = body.partition(HEADER_END)[2] if fields.get("content-type", "").startswith("application/http") else body
    return (ids[0], fields.get("warc-type"), unquote(url) if url is not None else None, ids[1],
            fields.get("warc-payload-digest", "").removeprefix("sha1:"), None if revisit else payload)


def read_archives(spark: SparkSession, folder: str, block: int = BLOCK) -> DataFrame:
    """All records of the uncompressed archives (WARC/1.0 or 1.1) in a folder, with the columns of ``RECORD``.

    Revisits have a null payload.  A file that does not begin with a record, such as a compressed one, is an error.
    """
    scratch = Scratch(spark, "archive-blocks")
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block))).alias("block"))
    tasks = max(1, blocks.count())  # a number of its own, as small rows that name large blocks look like little work

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, number in batch.itertuples(index=False):
                with open_file(path) as data:
                    found = _candidates(data, number * block, min((number + 1) * block, length), length)
                if number == 0 and not (found["offset"] == 0).any():
                    raise ValueError(f"{path} does not begin with a WARC/1.0 or WARC/1.1 record")
                yield found.assign(path=path, block=number)

    candidates = scratch.save(map_slices(
        blocks.repartition(tasks, "path", "block"), search, "offset long, following long, leaves long, path string, block long"))
    entries = _entries(candidates, scratch).withColumn("entry", F.lit(True))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in by_key(batches, ["path", "block"]):
            expected, records, size = None, [], 0
            with open_file(rows["path"].iloc[0]) as data:
                for offset, following, entry in zip(rows["offset"].tolist(), rows["following"].tolist(), rows["entry"]):
                    if entry or offset == expected:
                        expected = following
                        data.seek(offset)
                        records.append(parse_record(data.read(following - offset)))
                        size += following - offset
                        if size >= 1 << 23:
                            yield pd.DataFrame(records, columns=columns)
                            records, size = [], 0
            yield pd.DataFrame(records, columns=columns)

    columns = [field.split()[0] for field in RECORD.split(", ")]
    marked = candidates.join(entries, ["path", "offset"], "left").withColumn("entry", F.coalesce("entry", F.lit(False)))
    dealt = marked.select("path", "block", "offset", "following", "entry").repartition(tasks, "path", "block")
    return map_slices(dealt.sortWithinPartitions("path", "block", "offset"), read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all crawled pages and describes each from the archives read back."""
    archives = write_archives(read_table(spark, folder, "pages"), "page_id", "url", "html")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = batch.pop("payload")
            batch["payload_bytes"] = [None if p is None else len(p) for p in payloads]
            batch["payload_bytes"] = batch["payload_bytes"].astype("Int64")
            batch["payload_digest"] = [d if p is None else payload_digest(p) for d, p in zip(batch["payload_digest"], payloads)]
            yield batch.drop(columns="url")

    records = Scratch(spark, "archived").save(map_slices(
        read_archives(spark, archives), describe, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"))
    full = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes")).distinct()
    return records.join(full, ["refers_to", "payload_digest"], "left").select(
        F.col("record_id").try_cast("long").alias("page_id"), F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
