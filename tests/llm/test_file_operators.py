"""Archives, token files, vectors, URLs and chats: exact round trips and brute-force comparisons on made-up rows."""

import numpy as np
import pytest

from mesura.llm import chat, embedding_duplicates, encoders, token_counts, token_shards, url_filter, warc
from mesura.sources.files import write_file
from mesura.session import scratch_path


def test_archives_come_back_whole(spark):
    # Made up: a payload that holds a complete record, and one that ends like a header.
    inner = warc.record_bytes("9", None, b"inner").decode()
    pages = [(1, "http://a.com/x y\r\n", "<p>é</p>"), (2, None, inner * 3), (3, "http://b", None), (4, "http://c", "<p>é</p>"),
             (5, "http://d", ""), (6, "http://e", warc.MAGIC.decode() + "\r\n\r\n"), (7, "u", "long " * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = warc.write_archives(table, "page_id", "url", "html")
    for block in (1 << 24, 300):
        got = {r.record_id: r for r in warc.read_archives(spark, folder, block).collect()}
        assert set(got) == {str(p[0]) for p in pages}
        for page_id, url, html in pages:
            record = got[str(page_id)]
            first = {4: "1", 5: "3"}.get(page_id)
            assert (record.url, record.refers_to, record.record_type) == (url, first, "revisit" if first else "response")
            assert record.payload_digest == warc.payload_digest((html or "").encode())
            assert first or bytes(record.payload).decode() == (html or "")
    alone = warc.read_archives(spark, warc.write_archives(table, "page_id", "url", "html", least_bytes=1)).collect()
    assert {r.record_id for r in alone if r.record_type == "revisit"} == {"4"}
    assert warc.read_archives(spark, warc.write_archives(table.limit(0), "page_id", "url", "html")).count() == 0


def test_pages_behind_a_very_long_url_are_read(spark):
    # Made up: a url that takes 1.2 MB when percent-encoded, and a payload of record starts without a header's end.
    urls = {"1": "http://a", "2": "http://b/" + "é" * 200_000, "3": "http://c", "4": "http://d"}
    table = spark.createDataFrame([(int(i), u, warc.MAGIC.decode() * 500 + i) for i, u in urls.items()],
                                  "page_id long, url string, html string").coalesce(1)
    folder = warc.write_archives(table, "page_id", "url", "html")
    for block in (1 << 24, 1 << 12):
        assert {r.record_id: r.url for r in warc.read_archives(spark, folder, block).collect()} == urls


def test_older_archives_are_read_and_other_files_refused(spark):
    # Made up: an archive as crawls publish it, and a file that is none.
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%d>\r\nContent-Type: application/http; msgtype=response\r\n"
              b"Content-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabc\r\n\r\n")
    folder = scratch_path(spark, "older-archives")
    write_file(f"{folder}/a.warc", [record % 1, record % 2])
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, folder).collect()}
    assert got == {"urn:uuid:1": b"abc", "urn:uuid:2": b"abc"}
    write_file(f"{folder}/b.warc.gz", [b"\x1f\x8b no archive"])
    with pytest.raises(Exception, match="does not begin with a WARC"):
        warc.read_archives(spark, folder)


def test_grammar_restores_every_range(monkeypatch):
    monkeypatch.setattr(token_shards, "STEP", 16)
    rng = np.random.default_rng(5)
    for ids in (np.tile(rng.integers(0, 50, 40), 60), rng.zipf(1.4, 5000) % 900, np.zeros(999, int), np.array([3])):
        grammar = token_shards.Grammar.build(ids.astype(np.uint32), 1000)
        assert (grammar.expand(grammar.symbols) == ids).all()
        assert len(ids) < 900 or len(grammar.symbols) < len(ids)


def test_token_shards_keep_order_and_ids(spark, tmp_path, monkeypatch):
    vocabulary = encoders.vocabulary_path("byte_bpe_50k.json")
    texts = [None, "", "the cat sat on the mat. " * 80, "é<|endoftext|>", "!"] + [f"text {i} of many" * 9 for i in range(40)]
    rows = [(i * 7 % 45, t, "x") for i, t in enumerate(texts)]
    shards = token_shards.write_token_shards(
        spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4), "doc_id", "text", vocabulary)
    encode, start = encoders.json_encoder(vocabulary), 0
    got = {r.id: r for r in token_shards.read_token_shards(shards).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in sorted(rows):
        ids = [*encode(text or ""), 0]
        assert (got[doc_id].start, list(got[doc_id].tokens)) == (start, ids)
        start += len(ids)
    shard = token_shards.Shard(shards.first().path)
    end = int(shard.starts[-1])
    whole = shard.ids(0, end)
    for a, b in np.random.default_rng(1).integers(0, end + 1, (50, 2)):
        assert (shard.ids(int(a), int(b)) == whole[a:b]).all()
    empty = token_shards.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text", vocabulary)
    assert token_shards.read_token_shards(empty).count() == 0


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_token_counts_across_blocks(spark, block):
    folder = scratch_path(spark, "made-up-tokens")
    files = {"a": [5, 9, 9, 1, 2, 3, 9], "b": [1] * 30 + [9, 4, 4], "c": [9], "d": [], "e": [1, 2]}
    for name, ids in files.items():
        write_file(f"{folder}/{name}", [np.array(ids, "<u2").tobytes()])
    want = set()
    for name, ids in files.items():
        start = number = 0
        for i, token in enumerate(ids):
            if token == 9 or i == len(ids) - 1:
                want.add((name, number, start, i + 1 - start, token == 9))
                start, number = i + 1, number + 1
    got = token_counts.count_tokens(spark, folder, 9, block_ids=block).collect()
    assert {(r.path[-1], r.number, r.start, r.n_tokens, r.ended) for r in got} == want and len(got) == len(want)


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 24))
    vectors = np.repeat(centres, 12, axis=0) + 0.12 * rng.standard_normal((144, 24))
    vectors[5] = vectors[4] = vectors[3]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    rows += [(200, None, 1, "x"), (201, [0.0] * 24, 1, "x"), (202, [float("nan")] * 24, 1, "x"), (203, [None] * 24, 0, "x"),
             (204, vectors[0].tolist(), None, "x"), (205, [], 0, "x")]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = (np.arange(144)[:, None] - np.arange(144)[None, :]) % 2 == 0
    linked = (unit @ unit.T >= 0.93) & same & ~np.eye(144, dtype=bool)
    table = spark.createDataFrame(rows, "id long, vector array<double>, label int, unit string")
    got = {r.id: r for r in embedding_duplicates.near_duplicate_vectors(table, "id", "vector", "label").collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(200, 206))
    found = np.array([got[i].n_links for i in range(144)])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum() > 0
    assert got[5].component == got[3].component
    assert embedding_duplicates.near_duplicate_vectors(table.limit(0), "id", "vector", "label").count() == 0


def test_url_rules_and_terms(spark):
    urls = {"http://a.COM/x": ("a.com", "/x", "com/", "allow"), "https://www.example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"), "http://notexample.org": ("notexample.org", "", None, "allow"),
            "http://x.org/casino-1": ("x.org", "/casino-1", None, "block"), "http://x.org/casinos": ("x.org", "/casinos", None, "allow"),
            "http://x.org/free": ("x.org", "/free", None, "allow"), "http://x.org/free/free/win": ("x.org", "/free/free/win", None, "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://y.net/es/#a://b": ("y.net", "/es/", "net/es/", "block")}
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(table, "page_id", "url", url_filter.PAGE_RULES).collect()}
    assert got == urls


def test_reply_tree_branches(spark):
    messages = [("t", 1, None, "user", "root", 1.0), ("t", 2, 1, "assistant", "good", 5.0), ("t", 3, 1, "assistant", "poor", None),
                ("t", 4, 2, "user", "more", 1.0), ("t", 5, 4, "assistant", "end", 1.0), ("u", 1, 77, None, None, 0.0),
                ("v", 1, 2, "user", "loop", 0.0), ("v", 2, 1, "user", "loop", 0.0), ("v", 3, 1, "user", "off the loop", 0.0)]
    table = spark.createDataFrame(messages, "tree string, node long, parent long, role string, text string, score double")
    got = {(r.tree, r.leaf): r for r in chat.format_conversations(table).collect()}
    assert set(got) == {("t", 3), ("t", 5), ("u", 1)}
    assert chat.parse_turns(got["t", 5].formatted) == [("user", "root"), ("assistant", "good"), ("user", "more"), ("assistant", "end")]
    assert (got["t", 5]["rank"], got["t", 3]["rank"]) == (1, 2)
    assert [got["t", 5].formatted[s.start:s.end] for s in got["t", 5].loss_spans] == ["good", "end"]
    assert {r.leaf for r in chat.format_conversations(table, branches=1).collect() if r.tree == "t"} == {5}
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_templates_are_reversible():
    # Made up: texts that look like the template's control strings.
    turns = [("user", "\\### Assistant: </turn> ok"), ("a:b\n", "###### \\h \\\\b </turn>\n</turn>"), ("", ""), ("assistant", "\n ###")]
    text, spans = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == ["\n ###"]


def test_long_conversations_and_repeated_turns(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"text {i}") for i in range(70)] + [(2, 0, "user", "b"), (2, 0, "user", "a"), (None, 0, "user", "x"), (3, None, None, None)]
    got = {r.conv_id: r for r in chat.linear_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: v.n_turns for k, v in got.items()} == {1: 70, 2: 2, 3: 1}
    assert got[1].loss_chars == sum(len(f"text {i}") for i in range(0, 70, 2))
