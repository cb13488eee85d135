"""Prepares a document table for training: known languages, no near duplicates, no benchmark passages, token ids.

Every stage takes ``(spark, docs, folder)``, with ``docs`` as the stage before left it, and returns a DataFrame.  All but the
last return the columns they were given.  A document needs ``doc_id``, ``text`` and ``lang``; further columns are kept.
Rows that share an id are kept or dropped together; rows with a null id are judged by language only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.byte_pair import decode_tokens, encode_texts
from mesura.llm.decontamination import contaminated_words
from mesura.llm.encoders import vocabulary_path
from mesura.llm.language_id import in_known_language, learn_languages, least_scores
from mesura.llm.near_duplicates import near_duplicates
from mesura.llm.scratch import Scratch
from mesura.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in none of the languages that the labelled documents show."""
    return in_known_language(docs, "text", learn_languages(docs, "text", "lang"), least_scores(docs, "text", "lang"), "lang")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    copies = near_duplicates(docs, "doc_id", "text").where("not kept").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat ten words in a row of a benchmark item."""
    leaks = contaminated_words(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0")
    return docs.join(leaks.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, n_tokens, tokens, n_bytes)``: ids of every document and the size of the text they decode to.

    The ids are written before they are decoded, so that a task never needs two Python workers at the same time.
    """
    ranks = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = Scratch(spark, "token-ids").save(encode_texts(docs, "doc_id", "text", ranks))
    decoded = decode_tokens(encoded, ranks)
    return decoded.select(F.col("id").alias("doc_id"), F.size("tokens").alias("n_tokens"), "tokens",
                          F.length("decoded").alias("n_bytes"))


STAGES = [("language", known_languages), ("near_duplicates", one_of_each), ("decontamination", without_benchmarks),
          ("tokens", token_ids)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is written and read again."""
    scratch, docs = Scratch(spark, "corpus"), read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, folder))
    return docs
