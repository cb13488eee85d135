"""Language identification with n-gram filters that hold one bit per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.slices import map_slices
from mesura.sources.tables import read_table

GRAM = 4
HASHES = 2
PIECE = 1 << 18  # characters looked at in one go; long texts are summed over pieces
UNKNOWN = "und"
SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([c if chr(c).isalpha() else SPACE for c in range(0x110000)], np.uint32)


def grams(text: str) -> np.ndarray:
    """Hashes of the runs of GRAM characters of a lower-cased text whose non-letters count as one space."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not (codes != SPACE).any():
        return np.empty(0, np.uint64)
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)))]
    codes = np.concatenate((codes, np.full(max(0, GRAM - len(codes)), SPACE, np.uint64)))
    mixed = codes[:len(codes) - GRAM + 1].copy()
    for k in range(1, GRAM):
        mixed *= np.uint64(0x100000001B3)
        mixed += codes[k:len(codes) - GRAM + 1 + k]
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def text_pieces(text: str) -> Iterator[str]:
    """The text in pieces that overlap so that every run of GRAM characters is whole in one of them."""
    for begin in range(0, max(1, len(text)), PIECE):
        yield text[max(0, begin - GRAM + 1):begin + PIECE]


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters of all languages, stored by position: bit ``i`` of a slot belongs to language ``i``.

    One lookup per hash answers for every language at once; the slots' AND has a bit for each language whose
    filter contains the n-gram.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rate: np.ndarray  # of each language's filter

    @classmethod
    def build(cls, known: dict[str, np.ndarray], bits: int = 18) -> LanguageFilters:
        languages = tuple(sorted(known))
        slots = np.zeros((1 << bits, (len(languages) + 63) // 64), np.uint64)
        rates = []
        for i, language in enumerate(languages):
            bit = np.uint64(1 << (i % 64))
            for where in cls._places(known[language], len(slots)):
                slots[where, i // 64] |= bit
            rates.append(((slots[:, i // 64] & bit) != 0).mean() ** HASHES)
        return cls(languages, slots, np.array(rates))

    @staticmethod
    def _places(hashes: np.ndarray, size: int) -> list[np.ndarray]:
        return [((hashes >> np.uint64(21 * k)) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share of known n-grams, and that share; ``und`` without letters."""
        counts, total = np.zeros(len(self.languages)), 0
        for piece in text_pieces(text or ""):
            hashes = grams(piece)
            if not len(hashes):
                continue
            first, *others = self._places(hashes, len(self.slots))
            found = self.slots[first]
            for where in others:
                found &= self.slots[where]
            for i in range(len(self.languages)):
                counts[i] += np.count_nonzero(found[:, i // 64] & np.uint64(1 << (i % 64)))
            total += len(hashes)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        shares = np.clip((counts / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def learn_languages(df: DataFrame, text_col: str, language_col: str, min_share: float = 5e-5,
                    bits: int = 18) -> LanguageFilters:
    """Filters of the frequent n-grams of each language, from labelled rows.

    All labelled texts count.  An n-gram enters a filter if it makes up at least ``min_share`` of that language's
    n-grams, so at most ``1 / min_share`` of them per language reach the driver whatever the size of the table.  Rows
    with null text or language are left out; without labelled rows the filters know no language.
    """
    rows = df.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                for begin in range(0, len(texts), 100):
                    hashes = [grams(p) for text in texts.iloc[begin:begin + 100] for p in text_pieces(text)]
                    values, n = np.unique(np.concatenate(hashes), return_counts=True)
                    yield pd.DataFrame({"language": language, "gram": values.view(np.int64), "n": n})

    counts = (map_slices(rows, count, "language string, gram long, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    counts = counts.persist()
    try:
        totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
        frequent = counts.join(F.broadcast(totals), "language").where(F.col("n") >= min_share * F.col("total"))
        table = frequent.select("language", "gram").toPandas()
    finally:
        counts.unpersist()
    return LanguageFilters.build({k: g["gram"].to_numpy(np.int64).view(np.uint64)
                                  for k, g in table.groupby("language")}, bits)


def identify_languages(df: DataFrame, id_col: str, text_col: str, filters: LanguageFilters) -> DataFrame:
    """``(id, language, score)`` per row; null texts and texts without a letter are ``und`` with score 0.

    The score is the share of a text's n-grams that the language's filter knows, less the expected false hits.
    The whole text counts.  The filters are a few MB at most and travel as one broadcast.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "language": [f[0] for f in found],
                                "score": [f[1] for f in found]}).astype({"language": object, "score": float})

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_slices(rows, predict, f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")


def least_scores(df: DataFrame, text_col: str, language_col: str) -> dict[str, float]:
    """For each language, half the median score of the labelled texts that were held out of learning, a quarter of all.

    Texts in a language without labels share many n-grams with a learned one in the same script, but far fewer than its
    own texts do.  A language without a held-out text that is recognised has no entry.
    """
    rows = df.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).dropna()
    held_out = F.crc32(F.col("text").cast("binary")) % 4 == 0
    filters = learn_languages(rows.where(~held_out), "text", "language")
    found = identify_languages(rows.where(held_out), "language", "text", filters)
    medians = found.where("id = language").groupBy("language").agg(F.percentile_approx("score", 0.5).alias("score"))
    return {r["language"]: r["score"] / 2 for r in medians.collect()}


def in_known_language(df: DataFrame, text_col: str, filters: LanguageFilters, least: dict[str, float] | None = None,
                      language_col: str | None = None, least_score: float = 0.1) -> DataFrame:
    """The rows, with all their columns, whose text is in one of the learned languages.

    Texts that are null, hold no letter or score below their language's entry in ``least`` go.  ``least_score`` holds
    for languages without an entry, and for rows with a label in ``language_col``, as the label speaks for them too.
    """
    shared = df.sparkSession.sparkContext.broadcast(filters)
    limits = least or {}

    @F.pandas_udf("boolean")
    def known(texts: pd.Series, labelled: pd.Series) -> pd.Series:
        found = [shared.value.predict(text) for text in texts]
        return pd.Series([language != UNKNOWN and score >= (least_score if label else limits.get(language, least_score))
                          for (language, score), label in zip(found, labelled)], dtype=bool)

    return df.where(known(F.col(text_col), F.col(language_col).isNotNull() if language_col else F.lit(False)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts every document's language; a quarter of the documents, picked by id, is held out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    filters = learn_languages(docs.where(~held_out), "text", "lang")
    found = identify_languages(docs, "doc_id", "text", filters)
    return found.select(F.col("id").alias("doc_id"),
                        (F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2).alias("held_out"),
                        F.col("language").alias("lang_pred"), "score")
