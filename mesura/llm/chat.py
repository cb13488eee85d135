"""Chat formatting: every root-to-leaf path of a reply tree becomes one training conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mesura.llm.scratch import Scratch

TURN_START, TURN_END = "### ", " </turn>\n"

#: Control strings and what stands for them inside texts and roles; the backslash comes first when escaping.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"))
ROLE_ESCAPES = (*ESCAPES, (":", "\\c"), ("\n", "\\n"))


def escape(text: str, escapes=ESCAPES) -> str:
    for plain, escaped in escapes:
        text = text.replace(plain, escaped)
    return text


def unescape(text: str, escapes=ESCAPES) -> str:
    for plain, escaped in reversed(escapes):
        text = text.replace(escaped, plain)
    return text


def format_turns(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the (start, end) characters of the texts that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{escape(role, ROLE_ESCAPES)}: ", escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, TURN_END)
        at += len(head) + len(body) + len(TURN_END)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted conversation holds."""
    turns = []
    for part in formatted.split(TURN_END)[:-1]:
        role, _, text = part[len(TURN_START):].partition(": ")
        turns.append((unescape(role, ROLE_ESCAPES), unescape(text)))
    return turns


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(tree, leaf, node, height)``: every message on the way from each leaf (height 0) up to its root.

    ``messages`` has ``tree, node, parent``; a parent that is null or missing makes a root.  Each round joins the
    paths with links twice as long as before, so a path of n messages takes log2(n) rounds.  Paths that run
    into a loop have no root and are left out.
    """
    scratch = Scratch(messages.sparkSession, "reply-paths")
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = scratch.save(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")))
    inner = jumps.select("tree", F.col("above").alias("node")).distinct()
    paths = scratch.save(nodes.join(inner, ["tree", "node"], "left_anti")
                         .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")))
    roots = nodes.join(jumps, ["tree", "node"], "left_anti").select("tree", "node")
    step, most = 1, None
    while not jumps.isEmpty():
        most = most or nodes.groupBy("tree").count().agg(F.max("count")).first()[0]
        if step > most:
            break
        longer = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("above").alias("node"), (F.col("height") + step).alias("height"))
        doubled = jumps.join(jumps.select("tree", F.col("node").alias("above"), F.col("above").alias("top")),
                             ["tree", "above"]).select("tree", "node", F.col("top").alias("above"))
        paths, jumps, old = scratch.save(paths.unionByName(longer)), scratch.save(doubled), (paths, jumps)
        if step > 1:
            scratch.drop(*old)
        step *= 2
    complete = paths.join(roots, ["tree", "node"]).select("tree", "leaf").distinct()
    return paths.join(complete, ["tree", "leaf"])


def format_conversations(messages: DataFrame, branches: int | None = None,
                         trained_role: str = "assistant") -> DataFrame:
    """One conversation per chosen path of each reply tree.

    ``messages`` has ``tree, node, parent, role, text, score``, a message once each.  Branches of a tree are
    ranked by their mean score (null counts 0), ties by the leaf; ``branches`` keeps the best ones, None all.
    Returns ``tree, leaf, rank, n_turns, formatted, loss_spans``; the spans are (start, end) characters of the
    texts of ``trained_role``.  Null roles and texts are empty strings.
    """
    paths = reply_paths(messages)
    turn = F.struct((-F.col("height")).alias("order"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    gathered = (paths.join(messages.drop("parent"), ["tree", "node"]).groupBy("tree", "leaf")
                .agg(F.avg(F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias("score"),
                     F.sort_array(F.collect_list(turn)).alias("turns")))
    ranked = gathered.select("tree", "leaf", "score").withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("rank") <= branches)
    chosen = gathered.drop("score").join(ranked.drop("score"), ["tree", "leaf"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = batch.pop("turns")
            done = [format_turns([(t["role"], t["text"]) for t in ts], trained_role) for ts in turns]
            yield batch.assign(n_turns=[len(ts) for ts in turns], formatted=[text for text, _ in done],
                               loss_spans=[[{"start": a, "end": b} for a, b in spans] for _, spans in done])

    tree, leaf = (messages.schema[c].dataType.simpleString() for c in ("tree", "node"))
    return chosen.select("tree", "leaf", "rank", "turns").mapInPandas(
        write, f"tree {tree}, leaf {leaf}, rank int, n_turns long, formatted string, "
               "loss_spans array<struct<start: long, end: long>>")


def linear_conversations(turns: DataFrame) -> DataFrame:
    """Formats ``conv_id, turn, role, text`` rows, each answering the turn before it, and reads the result back.

    Returns per conversation: the number of turns, a digest of all roles and texts, length and digest of the text
    that counts for the loss, and the formatted length.  Rows with equal turn numbers follow each other by role
    and text; rows without a conversation id are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = (turns.where("conv_id is not null")
                .select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
                .withColumn("parent", F.col("node") - 1).withColumn("score", F.lit(0.0)))
    messages = Scratch(turns.sparkSession, "messages").save(messages)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(batch["tree"], batch["formatted"], batch["loss_spans"]):
                back = parse_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                rows.append((conv, len(back), _sha256("".join(f"{r}\n{t}\n" for r, t in back)), len(loss),
                             _sha256(loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return format_conversations(messages).select("tree", "formatted", "loss_spans").mapInPandas(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
