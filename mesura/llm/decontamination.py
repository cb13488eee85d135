"""Benchmark decontamination: documents that repeat runs of words of a benchmark item.

A *window* is a run of item words (a whole item if it is shorter).  A document holds a window only if it holds each of
its shingles (runs of a few words) in place, so it is enough to look where the window's rarest shingle occurs:

1. Every document is cut into shingles once; those that occur in some window are kept with their position.
2. Shingles are ordered by how often the documents hold them; each window's rarest one is its prefix.
3. Occurrences of a prefix give the only possible starts of the window; starts outside the document drop out.
4. A start counts when all shingles of the window stand at their places behind it.

Everything is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.scratch import Scratch
from mesura.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of a text with A-Z lower-cased
SHINGLE = 3
#: Up to this many benchmark shingles (about 200 MB) are sent to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000


def words(text: Column) -> Column:
    """Words of a text in order: A-Z lower-cased, ended by any ASCII character but letters and digits."""
    ascii_only = F.char_length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, NO_WORD), "")


def _windows(items: DataFrame, length: int) -> DataFrame:
    """``(item, window)`` for every run of ``length`` words of an item, or all words of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (items.where(F.size("words") > 0).withColumn("start", F.explode(starts))
            .select("item", F.slice("words", F.col("start"), F.lit(length)).alias("window")))


def _shingles(array: str, width: int) -> Column:
    """All runs of ``width`` neighbours of an array as structs ``w0, w1, ...``; the last ones end in nulls."""
    parts = [F.slice(array, F.lit(k + 1), F.greatest(F.size(array), F.lit(1))).alias(f"w{k}") for k in range(width)]
    return F.arrays_zip(*parts)


def _occurrences(docs: DataFrame, known: DataFrame, width: int) -> DataFrame:
    """Positions of known shingles of ``width`` words, and one row without a shingle for each document's start."""
    names = [f"w{k}" for k in range(width)]
    cut = (docs.withColumn("n_words", F.size("words"))
           .select("id", "id_hash", "text_hash", "n_words", F.posexplode_outer(_shingles("words", width))
                   .alias("pos", "run")).select("id", "id_hash", "text_hash", "n_words", "pos", "run.*"))
    same = F.xxhash64(*names) == F.col("key")
    for name in names:
        same = same & (F.col(name) == F.col(f"known_{name}"))
    renamed = known.select("sid", F.xxhash64(*names).alias("key"), *[F.col(n).alias(f"known_{n}") for n in names])
    if renamed.count() <= BROADCAST_SHINGLES:
        renamed = F.broadcast(renamed)
    return (cut.join(renamed, same, "left").where("sid is not null or coalesce(pos, 0) = 0")
            .select("id", "id_hash", "text_hash", "n_words", "pos", "sid"))


def contaminated_words(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10) -> DataFrame:
    """``(id, n_words, n_hit, items)`` per document row.

    ``n_hit`` counts the words inside any occurrence of a window, ``items`` lists the items (sorted as strings)
    with occurring windows.  Null texts have no words.  Equal rows have equal results; rows that share only the id are
    judged each by its own text.  Windows may have up to 60 words.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("id_hash"),
                        F.xxhash64(text_col).alias("text_hash"),
                        F.coalesce(words(F.col(text_col)), F.array().cast("array<string>")).alias("words"))
    row = ["id_hash", "text_hash"]

    named = scratch.save(_windows(items.select(F.col(item_col).cast("string").alias("item"),
                                               words(F.col(item_text_col)).alias("words")), window))
    windows = scratch.save(named.select("window").distinct()
                           .select(F.monotonically_increasing_id().alias("wid"), "window"))
    widths = {r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()}
    found = members = None
    for width in sorted(widths | {SHINGLE}, reverse=True):
        names = [f"w{k}" for k in range(width)]
        runs = (windows.where(F.least(F.size("window"), F.lit(SHINGLE)) == width)
                .select("wid", F.size("window").alias("length"), F.posexplode(_shingles("window", width)).alias("at", "run"))
                .select("wid", "length", "at", "run.*").where(f"w{width - 1} is not null"))
        known = scratch.save(runs.select(names).distinct()
                             .select((F.monotonically_increasing_id() * 4 + width).alias("sid"), *names))
        held, part = _occurrences(texts, known, width), runs.join(known, names).select("wid", "length", "at", "sid")
        if found is None:
            found, members = held, part
        else:
            found, members = found.unionByName(held.where("sid is not null")), members.unionByName(part)
    found, members = scratch.save(found), scratch.save(members)
    occurring = found.where("sid is not null").drop("id")

    rarity = occurring.groupBy("sid").agg(F.count("*").alias("held"))
    prefixes = (members.join(rarity, "sid", "left").groupBy("wid", "length")
                .agg(F.min_by(F.struct("sid", "at"), F.struct(F.coalesce("held", F.lit(0)), "sid", "at")).alias("p"))
                .select("wid", "length", "p.*"))
    starts = (occurring.join(scratch.save(prefixes), "sid").withColumn("start", F.col("pos") - F.col("at"))
              .where("start >= 0 and start + length <= n_words").select(*row, "wid", "length", "start"))
    needed = starts.join(members.drop("length"), "wid").withColumn("pos", F.col("start") + F.col("at"))
    whole = (needed.join(occurring.select(*row, "pos", "sid"), [*row, "pos", "sid"])
             .groupBy(*row, "wid", "length", "start").agg(F.expr("bit_or(shiftleft(1L, at))").alias("present"))
             .join(members.groupBy("wid").agg(F.expr("bit_or(shiftleft(1L, at))").alias("all")), "wid")
             .where("present = all").select(*row, "wid", "length", "start"))
    whole = scratch.save(whole)
    hits = (whole.select(*row, F.explode(F.expr("sequence(start, start + length - 1)")).alias("pos")).distinct()
            .groupBy(row).agg(F.count("*").alias("n_hit")))
    owners = named.join(windows, "window").select("wid", "item").distinct()
    item_lists = (whole.select(*row, "wid").distinct().join(owners, "wid").groupBy(row)
                  .agg(F.sort_array(F.collect_set("item")).alias("items")))
    starts_of_rows = f"sid is null or pos = 0 and sid % 4 = {SHINGLE}"  # one for each row, whatever other widths found
    return (found.where(starts_of_rows).groupBy("id", *row, "n_words", "pos")
            .agg(F.count("*").alias("n")).withColumn("n", F.explode(F.sequence(F.lit(1), F.col("n"))))
            .join(hits, row, "left").join(item_lists, row, "left")
            .select("id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item."""
    found = contaminated_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
