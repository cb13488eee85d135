"""Token alignment against a plain-Python version that looks at every byte, on small made-up texts."""

import hashlib
import os
import random
from bisect import bisect_right
from collections import Counter

import pytest

from mesura.llm import token_alignment
from mesura.llm.encoders import json_encoder, piece_encoder, ranked_tokens, vocabulary_path
from mesura.llm.token_alignment import align_texts, score_links

SCHEMA = "doc_id long, text string, id string, pairs int, groups string, n_a int"
TEXTS = [None, "", " ", "  two  spaces ", "Hello, world! It's 12345 o'clock.", "naïve café — 東京都", "tab\tand\nnew\r\nlines\n\n\n  x",
         "<|endoftext|> <s> </s> <unk> <0x41>", "a▁b", "x" * 700, " no-break", "é combined", "ﬁ ligature", "𝒳 astral 🙂🙂",
         "the cat and the dog", "the cat and the dog", "unhappiness " * 300, "word　wide", "\x00 nul", "antidisestablishmentarianism's"]


def brute_force(texts):
    from sentencepiece import SentencePieceProcessor

    encode = json_encoder(vocabulary_path("byte_bpe_50k.json"))
    a_bytes = {rank: token for token, rank in ranked_tokens(vocabulary_path("byte_bpe_50k.tiktoken")).items()}
    model = SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))

    def spans(ids, parts):
        ends, at = [], 0
        for i, part in zip(ids, parts):
            ends.append((i, at, at + len(part)))
            at += len(part)
        return ends

    found = []
    for text in texts:
        a = encode(" " + text) if text else []
        b = model.encode(text) if text else []
        a_parts = [a_bytes[i] for i in a]
        names = map(model.id_to_piece, b)
        b_parts = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in names]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            found.append((0, 0, [], []))
            continue
        a, b = spans(a, a_parts), spans(b, b_parts)
        at_byte = {byte: j for j, t, f in b for byte in range(t, f)}
        b_start = {byte: t for j, t, f in b for byte in range(t, f)}
        links = [(i, at_byte[byte]) for i, s, e in a for byte in range(s, e) if byte == s or b_start[byte] == byte]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        sides = [[[] for _ in cuts] for _ in (a, b)]
        for tokens, side in zip((a, b), sides):
            for i, start, _ in tokens:
                side[bisect_right(cuts, start)].append(str(i))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(*sides)]
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(na, nb, len(groups), len(links), ";".join(groups), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
            for na, nb, groups, links in found]


@pytest.fixture
def vocabularies():
    return vocabulary_path("byte_bpe_50k.tiktoken"), vocabulary_path("piece_bpe_32k.model")


@pytest.mark.parametrize("part_pairs, windows", [(token_alignment.PART_PAIRS, token_alignment.WINDOWS), (50, 3)])
def test_equals_plain_python(spark, monkeypatch, vocabularies, part_pairs, windows):
    monkeypatch.setattr(token_alignment, "PART_PAIRS", part_pairs)
    monkeypatch.setattr(token_alignment, "WINDOWS", windows)
    ids = [None, 2**53 + 1, *range(len(TEXTS) - 2)]
    df = spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in zip(ids, TEXTS)], SCHEMA).repartition(3)
    aligned = df.sparkSession.createDataFrame(align_texts(df, "doc_id", "text", *vocabularies).collect(),
                                              align_texts(df, "doc_id", "text", *vocabularies).schema)
    got = {r.id: tuple(r)[1:] for r in score_links(aligned).collect()}
    assert got == dict(zip(ids, brute_force(TEXTS)))


def test_pieces_encode_as_whole_texts(spark, small_dir):
    path = vocabulary_path("byte_bpe_50k.json")
    texts = [r.text for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("text is not null").collect()]
    texts += [t for t in TEXTS if t] + ["long text, " * 120_000]
    for text in texts:
        assert memoryview(piece_encoder(path)(text)).cast("I").tolist() == json_encoder(path)(text)


def test_words_are_cut_only_where_pieces_are():
    path, draw = vocabulary_path("byte_bpe_50k.json"), random.Random(1)
    signs = " \n\t\r\xa0\x85\x1c\u3000\u200b\x00'sltre aA\u00e91\u00bd9!-\u0301\u65e5"
    for text in ("".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(3000)):
        assert memoryview(piece_encoder(path)(text)).cast("I").tolist() == json_encoder(path)(text)


def test_windows_align_as_whole_texts(vocabularies):
    """Made-up texts of white space, letters and signs in random order."""
    windows, whole = (token_alignment.Windows(*vocabularies) for _ in range(2))
    whole._by_word = False
    draw = random.Random(2)
    signs = "     \n\t\r\xa0\x85\x1c\u3000\u200b\x00'sltre aA\u00e91\u00bd9!-\u0301\u65e5\u2581"
    for text in (" " + "".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(3000)):
        found, (expected,) = windows.of(text), whole.of(text)
        if expected is None:
            assert None in found
        else:
            groups, links, n_a = zip(*found)
            assert (";".join(groups), b"".join(links), sum(n_a)) == expected


def test_a_repeated_word_is_encoded_once(vocabularies, monkeypatch):
    encoded = []
    encode = token_alignment.rank_encoder(vocabularies[0])
    monkeypatch.setattr(token_alignment, "rank_encoder", lambda path: lambda text: encoded.append(text) or encode(text))
    windows = token_alignment.Windows(*vocabularies)
    windows.of(" the cat and the dog and the cat")
    assert sorted(encoded) == [" and", " cat", " dog", " the"]


def test_empty_table(spark, vocabularies):
    assert score_links(align_texts(spark.createDataFrame([], SCHEMA), "doc_id", "text", *vocabularies)).count() == 0


def test_documents(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    want = brute_force([r.text for r in rows])
    expected = sorted((str(r.doc_id), *w[:4], w[5], w[6], hashlib.sha256(w[4].encode()).hexdigest() if w[0] else "") for r, w in zip(rows, want))
    got = token_alignment.aligned_documents(spark, odd_dir).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == expected
