"""URL filter: host and path rules first, then a weighted vocabulary of unwanted terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mesura.llm.slices import map_slices
from mesura.sources.tables import read_table

#: One of these in a URL is enough to reject it.
STRICT_TERMS = ("casino", "escort", "gambling", "hentai", "pills", "porn", "spam", "viagra", "xxx")
#: Each of these also occurs in decent URLs; several different ones together do not.
SOFT_TERMS = ("adult", "bet", "bonus", "cam", "cheap", "date", "free", "hot", "loan", "lucky", "sex", "win")

#: (verdict, host, path): the site rules of the page table.
PAGE_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/"))

RESULT = "url string, host string, path string, rule string, strict_hits int, soft_hits int, verdict string"

_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term in soft:
        terms.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        terms.add_word(term.lower(), (term.lower(), True))
    terms.make_automaton()
    return terms


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms that stand in the URL between non-alphanumeric characters."""
    terms, text, hits = _automaton(strict, soft), url.translate(_LOWER), set()
    if not len(terms):
        return 0, 0
    for end, (term, is_strict) in terms.iter(text):
        begin = end - len(term) + 1
        if (begin == 0 or not text[begin - 1].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def matching_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str, str] | None:
    """The longest rule whose host is this host or a parent domain and whose path begins this path."""
    best, domain = None, host
    while domain:
        for rule_path, verdict in rules.get(domain, ()):
            if path.startswith(rule_path) and (best is None or len(domain + rule_path) > len(best[0])):
                best = (domain + rule_path, verdict)
        domain = domain.partition(".")[2]
    return best


def filter_urls(df: DataFrame, id_col: str, url_col: str, rules=(), strict: tuple[str, ...] = STRICT_TERMS,
                soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """One row per input row: its id, URL parts, the rule that decided, term counts and the verdict.

    ``rules`` are ``(verdict, host, path)``; the longest fitting one decides.  Without one, a URL is blocked when
    it holds one strict term or at least ``soft_limit`` different soft terms.  A null URL, or one without
    ``://``, has an empty host and path; its text is still searched for terms and null is allowed.  Rules and
    terms are parameters that travel with each task.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for url in batch["url"]:
                host, path = split_url(url)
                rule = matching_rule(host, path, by_host)
                n_strict, n_soft = term_hits(url or "", strict, soft)
                blocked = n_strict > 0 or n_soft >= soft_limit
                rows.append((url, host, path, rule and rule[0], n_strict, n_soft,
                             rule[1] if rule else "block" if blocked else "allow"))
            out = pd.DataFrame(rows, columns=["url", "host", "path", "rule", "strict_hits", "soft_hits", "verdict"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    rows = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    return map_slices(rows, judge, f"id {rows.schema['id'].dataType.simpleString()}, {RESULT}")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every crawled page by the site rules and the term vocabulary."""
    judged = filter_urls(read_table(spark, folder, "pages"), "page_id", "url", PAGE_RULES)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "strict_hits", "soft_hits")
