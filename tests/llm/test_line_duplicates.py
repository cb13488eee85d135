"""Repeated lines against a plain-Python version, on small made-up texts with odd rows."""

import hashlib
import os
import random
from collections import defaultdict

from mesura.llm import line_duplicates

SCHEMA = "doc_id long, text string, id string, line string, places string, n int"


def brute_force(rows, least_chars, least_docs):
    """``{(id, text): (kept text, lines, dropped lines)}`` for rows of ``(id, text)``."""
    def key(line):
        bare = line.strip(" \t\n\x0b\x0c\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in bare)

    holders = defaultdict(set)
    for id_, text in rows:
        if id_ is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(id_)
    out = {}
    for id_, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if id_ is None or len(key(x)) < least_chars or len(holders[key(x)]) < least_docs
                or id_ == max(holders[key(x)])]
        out[id_, text] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def made_up_rows():
    rng = random.Random(5)
    pool = ["Éé menu | home | about us", "  MENU | home \t", "menu | HOME", "short", "", " ", "\r", " padded by a no-break space ",
            "x" * 500, "𝒳𝒴𝒵 astral", "all rights reserved", "All Rights Reserved \r"]
    pool += [f"line number {i}" for i in range(40)]
    rows = [(i * 3 - 20, "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(60)]
    rows += [(1000 + i, "all rights reserved") for i in range(5)]
    rows += [(2000, "menu | home\n" * 2000), (None, "all rights reserved\nx"), (None, None), (9007199254740993, None), (9007199254740992, "")]
    # Repeated rows, and an id with two texts.
    return rows + rows[:4] + [(rows[5][0], "all rights reserved\nonly here"), (rows[5][0], "other\nall rights reserved")]


def test_equals_plain_python(spark, monkeypatch):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "a", "b", "c", 1) for r in rows], SCHEMA).repartition(3)
    want = brute_force(rows, 9, 3)
    expected = sorted((str(r[0]), *want[r]) for r in rows)
    for parts in (line_duplicates.COMMON_PARTS, 20, 1):  # all, some and none of the frequent lines are common
        monkeypatch.setattr(line_duplicates, "COMMON_PARTS", parts)
        got = line_duplicates.drop_repeated_lines(df, least_chars=9, least_docs=3).collect()
        assert sorted((str(r.id), r.text, r.n_lines, r.n_dropped) for r in got) == expected


def test_empty_table(spark):
    assert line_duplicates.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
        want = brute_force(docs, 20, 3)
        expected = sorted((str(d[0]), want[d][1], want[d][2], hashlib.sha256(want[d][0].encode()).hexdigest()) for d in docs)
        got = [(str(r[0]), *r[1:]) for r in line_duplicates.documents_without_repeated_lines(spark, folder).collect()]
        assert sorted(got) == expected
        assert sum(r[2] for r in got) > 0
