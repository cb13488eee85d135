"""Near-duplicate documents: MinHash bands find candidates, signatures compared in batches drop those that are
too unlikely, and the full shingle sets confirm the rest.

1. Documents with equal shingle sets form one class; only its smallest id goes on.
2. Each class gets a MinHash signature.  Classes that share a band belong to the same *cloud* (a connected
   component of the band buckets, found without listing pairs).  Every similar pair lies within one cloud.
3. Clouds are compared in blocks of bounded size: every block with itself and with the cloud's first block.
   That already joins most of a large group of copies.
4. Documents outside the largest group of a cloud are then compared with all blocks of the cloud.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.components import connected_components
from mesura.llm.scratch import Scratch, by_key
from mesura.llm.slices import map_slices
from mesura.sources.tables import read_table

HASHES = 256
BATCH = 32  # signature values compared before the next look at the odds
BLOCK = 256  # documents compared with each other in one go
#: Up to this many ids (about 200 MB) are sent to the texts; for more, the texts are shuffled to the ids.
BROADCAST_IDS = 2_000_000
WORDS_AT_ONCE = 1 << 16
SHINGLES_AT_ONCE = 512

_rng = np.random.default_rng(20240611)
_FACTORS = (_rng.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_OFFSETS = _rng.integers(0, 1 << 32, HASHES, np.uint32)[:, None]


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's different runs of ``width`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words is one shingle; a text
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    width = min(width, len(words))
    parts = []
    for begin in range(0, len(words) - width + 1 if width else 0, WORDS_AT_ONCE):
        piece = words[begin:begin + WORDS_AT_ONCE + width - 1]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, piece), np.uint64, len(piece))
        n = len(piece) - width + 1
        mixed = np.full(n, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        parts.append(mixed)
    return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for begin in range(0, len(short), SHINGLES_AT_ONCE):
        hashed = _FACTORS * short[None, begin:begin + SHINGLES_AT_ONCE]
        hashed += _OFFSETS
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def band_rows(threshold: float, miss: float = 1e-4) -> int:
    """The longest bands with which a pair at the threshold shares no band with a chance of at most ``miss``."""
    return max((r for r in range(1, 17) if (1 - threshold ** r) ** (HASHES // r) <= miss), default=1)


def fewest_matches(threshold: float, miss: float) -> list[int]:
    """Matches needed after each batch of signature values for a pair to stay.

    With a uniform prior the posterior chance of a similarity of at least ``threshold`` after ``m`` matches in
    ``n`` values is that of at most ``m`` successes in ``n + 1`` draws; a pair goes when it is under ``miss``.
    """
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _links(rows: pd.DataFrame, percent: int, needed: list[int]) -> list[tuple[int, int]]:
    """Confirmed links (as row numbers) that connect the similar documents of one block.

    Rows of side 0 meet each other and those of side 1; with a column ``part``, only rows of different parts
    meet.  Pairs that are already connected need no confirmation, as a further link changes no component.
    """
    own = np.flatnonzero(rows["side"].to_numpy() == 0)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    signs = np.frombuffer(b"".join(rows["signature"]), np.uint32).reshape(len(rows), HASHES)
    sizes, ids = np.array([len(s) for s in sets]), rows["id"].to_numpy()
    part = rows["part"].to_numpy()
    other = np.arange(len(rows))
    meet = (own[:, None] < other[None, :]) | (rows["side"].to_numpy()[None, :] == 1)
    meet &= ids[own][:, None] != ids[None, :]
    meet &= (part[own][:, None] != part[None, :]) | (part[own][:, None] < 0)
    low, high = np.minimum(sizes[own][:, None], sizes[None, :]), np.maximum(sizes[own][:, None], sizes[None, :])
    left, right = np.nonzero(meet & (100 * low >= percent * high))
    left, matches = own[left], np.zeros(len(left), np.int32)
    for k, least in enumerate(needed):
        for begin in range(0, len(left), 1 << 15):
            at = slice(begin, begin + (1 << 15))
            columns = slice(k * BATCH, (k + 1) * BATCH)
            matches[at] += (signs[left[at], columns] == signs[right[at], columns]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        left, right, matches = left[stay], right[stay], matches[stay]
    top, links = list(range(len(rows))), []

    def find(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    for k in np.argsort(-matches, kind="stable").tolist():
        i, j = int(left[k]), int(right[k])
        a, b = find(i), find(j)
        if a != b and _similar(sets[i], sets[j], percent):
            top[b] = a
            links.append((i, j))
    return links


def _confirmed(rows: DataFrame, keys: list[str], percent: int, miss: float) -> DataFrame:
    """Links between the documents that meet in each group of ``keys``."""
    kind, needed = rows.schema["id"].dataType.simpleString(), fewest_matches(percent / 100, miss)

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in by_key(batches, keys):
            links = _links(group, percent, needed) if len(group) > 1 else ()
            if links:
                ids = group["id"].to_numpy()
                yield pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]})

    return map_slices(rows.repartition(*keys).sortWithinPartitions(*keys), confirm, f"a {kind}, b {kind}")


def _summaries(docs: DataFrame, width: int, rows_per_band: int) -> DataFrame:
    """Set size, a 128-bit hash of the set and one key per band for every document."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, width)
                if len(found):
                    signs = signature(found)
                    bands = [np.int64(xxhash.xxh3_64_intdigest(signs[b:b + rows_per_band].tobytes(), b) - (1 << 63))
                             for b in range(0, HASHES - rows_per_band + 1, rows_per_band)]
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), bands))
                else:
                    rows.append((0, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "same", "bands"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = docs.schema["id"].dataType.simpleString()
    return map_slices(docs, summarise, f"id {kind}, n_shingles long, same binary, bands array<long>")


def _with_sets(docs: DataFrame, width: int) -> DataFrame:
    """Adds signature and shingle set to rows of ``(cloud, blocks, id, text)``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                part = batch.iloc[begin:begin + BLOCK]
                sets = [shingle_set(text, width) for text in part.pop("text")]
                yield part.assign(signature=[signature(s).tobytes() for s in sets],
                                  shingles=[s.tobytes() for s in sets])

    kind = docs.schema["id"].dataType.simpleString()
    return map_slices(
        docs.select("cloud", "blocks", "id", "text"), read, f"cloud {kind}, blocks int, id {kind}, signature binary, shingles binary")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """``(id, n_shingles, component, kept)`` per row: documents linked by similar word shingles.

    Two documents are linked when their shared shingles are at least ``percent`` of all their shingles.
    ``component`` is the smallest id that can be reached over links, ``kept`` marks that document.  ``miss`` is the
    accepted chance of overlooking a pair right at the threshold, once for the bands and once for the early drop.
    Null texts and texts without words have no shingles and stay alone.  Rows that share an id count as one
    document; rows with a null id come back alone with a null component and are kept.
    """
    spark = df.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    summaries = scratch.save(_summaries(docs, shingle_words, band_rows(percent / 100, miss)))
    usable = summaries.where("id is not null and n_shingles > 0")
    classes = usable.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = usable.select("id", "same").join(classes.where("n > 1"), "same").where("id != first")
    copy_links = scratch.save(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))

    banded = (usable.join(copy_links.select(F.col("a").alias("id")), "id", "left_anti")
              .select("id", F.posexplode("bands").alias("band", "key")))
    leaders = (banded.groupBy("band", "key").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
               .where("leader != last").drop("last"))
    touching = banded.join(leaders, ["band", "key"]).where("id != leader")
    clouds = connected_components(spark, touching.select("id", "leader").distinct(), "id", "leader")
    clouds = scratch.save(clouds.select(F.col("node").alias("id"), F.col("component").alias("cloud")))
    blocks = clouds.groupBy("cloud").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = scratch.save(clouds.join(blocks, "cloud"))
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    members = scratch.save(_with_sets(docs.join(wanted, "id"), shingle_words))

    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.withColumn("own", own_block).withColumn("part", F.lit(-1))
    everywhere = F.when(F.col("own") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("own"))
    first_round = (placed.withColumn("block", F.explode(everywhere))
                   .withColumn("side", (F.col("block") != F.col("own")).cast("int")))
    links = scratch.save(_confirmed(first_round, ["cloud", "block"], percent, miss))

    large = members.where("blocks > 1")
    if not large.isEmpty():
        groups = scratch.save(connected_components(spark, links))
        parted = scratch.save(large.select("cloud", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                              .select("cloud", "id", F.coalesce("component", "id").alias("component")))
        main = (parted.groupBy("cloud", "component").agg(F.count("*").alias("n"))
                .groupBy("cloud").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
        parted = scratch.save(parted.join(main, "cloud").withColumn("part", F.pmod(F.xxhash64("component"), F.lit(1 << 62))))
        outside = parted.where("component != main")
        outside_blocks = outside.groupBy("cloud").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("others"))
        placed = (large.join(parted.select("id", "part", "component", "main"), "id").join(outside_blocks, "cloud")
                  .withColumn("own", own_block).withColumn("other", F.pmod(F.xxhash64("id"), F.col("others")).cast("int")))
        all_rows = (placed.withColumn("block", F.col("own")).withColumn("side", F.lit(0))
                    .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("others") - 1))))
        rest = (placed.where("component != main").withColumn("against", F.col("other")).withColumn("side", F.lit(1))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        columns = ["cloud", "block", "against", "side", "part", "id", "signature", "shingles"]
        second_round = all_rows.select(columns).unionByName(rest.select(columns))
        links = links.unionByName(scratch.save(_confirmed(second_round, ["cloud", "block", "against"], percent, miss)))
    found = connected_components(spark, links.unionByName(copy_links))
    return (summaries.join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups all documents whose 3-word shingles agree to at least 85 %."""
    found = near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text", shingle_words=3, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
