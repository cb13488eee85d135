"""Removal of lines that many documents repeat, such as menus, licence notes and footers.

Lines are exploded, normalised and hashed.  The documents of each hash are counted, lines over the threshold are dropped
from all documents but the last one that holds them, and the rest of each text is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.scratch import Scratch
from mesura.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: A line is common when it makes up more than this part of all lines, so there are never more common lines than this.
COMMON_PARTS = 100_000
KEY = ["key", "check"]


def _line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """``(id, copy, place, key, check)`` of every line that is long enough; the last two are one 128-bit hash."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    line = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), upper, upper.lower())
    return (docs.where("id is not null")
            .select("id", "copy", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
            .select("id", "copy", "place", line.alias("line")).where(F.char_length("line") >= least_chars)
            .select("id", "copy", "place", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("check")))


def _repeated(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """``(id, copy, place)`` of the lines to drop.

    The common lines are few, whatever the input's size, and are sent to all tasks.  Every other line is rare enough
    for the task that joins it.
    """
    common = F.col("n") > lines.count() / COMMON_PARTS
    marked = lines.join(F.broadcast(frequent.where(common).select(*KEY, "last")), KEY, "left")
    rare = (marked.where("last is null").drop("last")
            .join(frequent.where(~common).select(*KEY, "last"), KEY))
    return marked.unionByName(rare).where("id < last").select("id", "copy", "place")


def _without(text: str, places: str) -> F.Column:
    """The text without the lines at the sorted ``places``: the stretches between them, joined again."""
    def stretch(lines: F.Column, i: F.Column) -> F.Column:
        before = F.when(i == 0, -1).otherwise(F.get(places, i - 1))
        after = F.when(i == F.size(places), F.size(lines)).otherwise(F.get(places, i))
        return F.slice(lines, before + 2, after - before - 1)

    # The lines are bound to a name of the inner function, so that a text is split only once.
    kept = F.transform(F.array(F.split(text, "\n", -1)), lambda lines: F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(places)), lambda i: stretch(lines, i))))
    return F.array_join(kept[0], "\n")


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 20,
                        least_docs: int = 3) -> DataFrame:
    """``(id, text, n_lines, n_dropped)`` per row, with the text that is left and its number of lines before.

    Lines end at a line feed.  They are compared without ASCII white space at both ends and with A-Z in lower case.  A line of
    at least ``least_chars`` characters that at least ``least_docs`` documents hold stays only in that with the largest id.
    Null and empty texts are one empty line.  Rows that share an id count as one document; rows with a null id keep all
    their lines and count for no line.
    """
    scratch = Scratch(df.sparkSession, "line-duplicates")
    docs = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("copy", F.xxhash64("text"))  # tells the texts of rows that share an id apart
    lines = scratch.save(_line_hashes(docs, least_chars))
    frequent = scratch.save(lines.groupBy(KEY).agg(F.count_distinct("id").alias("n"), F.max("id").alias("last"))
                            .where(F.col("n") >= least_docs))
    dropped = scratch.save(_repeated(lines, frequent).groupBy("id", "copy")
                           .agg(F.sort_array(F.collect_set("place")).alias("places")))
    scratch.drop(lines, frequent)
    return docs.join(dropped, ["id", "copy"], "left").select(
        "id", F.when(F.col("places").isNull(), F.col("text")).otherwise(_without("text", "places")).alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drops the repeated lines of all documents and returns a digest of what is left of each."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
