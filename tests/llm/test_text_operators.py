"""Document operators against plain-Python versions, on small made-up texts with odd rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mesura.llm import byte_pair, decontamination, encoders, language_id, near_duplicates
from mesura.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, id string, component string, words string"


def made_up_documents(seed=3, n=60):
    """Random words, near copies, exact copies, short, empty and null texts; further columns clash with inner names."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéÉTS", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 90))) for _ in range(n)]
    for text in texts[:20]:
        parts = text.split()
        for changes in (1, 2, 4):
            copy = list(parts)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append("\t ".join(copy))
        texts.append(text.lower().replace(" ", "\n"))
    texts += [None, "", " \n ", "one", "One", "one two", "x" * 3000, "a  b   c\t\td \n e " * 5, "<|endoftext|> ### it's"]
    return [(i, t, "en", "x", "y", "z") for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, width, percent):
    rows = made_up_documents()
    sets = {r[0]: shingles(r[1], width) for r in rows}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    got = near_duplicates.near_duplicates(frame(spark, rows), shingle_words=width, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component, r.kept) for r in got} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()}


def test_large_cloud_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(base[:k] + [f"v{i}"] + base[k + 1:]), "", "", "", "") for i, k in enumerate(range(0, 60, 2))]
    rows += [(100 + i, " ".join(base[:30] + [f"u{j}" for j in range(i)] + base[30:]), "", "", "", "") for i in range(20)]
    sets = {r[0]: shingles(r[1], 3) for r in rows}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {k: low if v == high else v for k, v in component.items()}
    got = near_duplicates.near_duplicates(frame(spark, rows), shingle_words=3, percent=85).collect()
    assert {r.id: r.component for r in got} == component


def test_near_duplicates_of_repeated_null_and_missing_rows(spark):
    rows = [(1, "a b c d", *"xxxx"), (1, "a b c d", *"xxxx"), (2, "a b c d", *"xxxx"), (None, "a b c d", *"xxxx")]
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.id or 0, r.component or 0, r.kept) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_early_drop_keeps_pairs_at_the_threshold():
    needed = near_duplicates.fewest_matches(0.85, 1e-4)
    draws = np.random.default_rng(0).random((20_000, near_duplicates.HASHES)) < 0.85
    matches = draws.cumsum(axis=1)[:, near_duplicates.BATCH - 1::near_duplicates.BATCH]
    assert (matches < needed).any(axis=1).mean() < 0.01


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (500, 499)]
    got = connected_components(spark, spark.createDataFrame(edges, "a long, b long"))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {499: 499, 500: 499}
    assert {r.node: r.component for r in got.collect()} == want


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contaminated_words_equal_direct_search(spark):
    rows = made_up_documents()
    items = [(1, rows[0][1][:200]), (10, rows[1][1]), (2, "one"), (3, "ONE, two!"), (4, None), (5, " .. "), (6, rows[1][1])]
    windows = [(str(i), tuple(w[k:k + 10])) for i, t in items if (w := benchmark_words(t))
               for k in range(max(1, len(w) - 9))]
    want = {}
    for doc_id, text, *_ in rows:
        words, hit, found = benchmark_words(text), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found.add(item)
        want[doc_id] = (len(words), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated_words(frame(spark, rows), table).collect()
    assert len(got) == len(rows)
    assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert sum(hit > 0 for _, hit, _ in want.values()) > 5


def test_decontamination_of_repeated_rows_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "p q r s")], "item_id long, text string")
    rows = [(1, "o p q r s", *"xxxx"), (1, "o p q r s", *"xxxx"), (1, "clean", *"xxxx"), (None, "p q r s", *"xxxx")]
    got = decontamination.contaminated_words(frame(spark, rows), items).collect()
    assert sorted((r.id or 0, r.n_words, r.n_hit) for r in got) == [(0, 4, 4), (1, 1, 0), (1, 5, 4), (1, 5, 4)]
    assert decontamination.contaminated_words(frame(spark, []), items).count() == 0
    assert [r.n_hit for r in decontamination.contaminated_words(frame(spark, rows), items.limit(0)).collect()] == [0] * 4


@pytest.mark.parametrize("chunk,overlap", [(1 << 15, 1 << 9), (40, 12)])
def test_chunked_encoding_equals_encoding_whole_texts(spark, chunk, overlap):
    ranks = encoders.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encode, rows = encoders.rank_encoder(ranks), made_up_documents(n=25)
    encoded = byte_pair.encode_texts(frame(spark, rows), "doc_id", "text", ranks, chunk, overlap)
    got = byte_pair.decode_tokens(encoded, ranks).collect()
    assert {r.id: list(r.tokens) for r in got} == {r[0]: encode(r[1] or "") for r in rows}
    assert {r.id: bytes(r.decoded).decode() for r in got} == {r[0]: r[1] or "" for r in rows}
    assert byte_pair.encode_texts(frame(spark, []), "doc_id", "text", ranks).count() == 0


def test_language_held_out_accuracy_and_odd_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    got = language_id.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert len(got) > 100 and (got.lang_pred == got.lang).mean() > 0.97
    assert got.score.between(0, 1).all()
    rows = [(1, "the cat and the dog", "en", *"xxx"), (2, "der Hund und die Katze", "de", *"xxx"), (3, None, "de", *"xxx"),
            (4, "12 ?!", None, *"xxx"), (5, "", "en", *"xxx"), (6, "the dog " * 60_000, None, *"xxx")]
    filters = language_id.learn_languages(frame(spark, rows), "text", "lang")
    found = {r.id: r.language for r in language_id.identify_languages(frame(spark, rows), "doc_id", "text", filters).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en"}
    kept = language_id.in_known_language(frame(spark, rows), "text", filters)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 6} and kept.columns == frame(spark, rows).columns
    none = language_id.learn_languages(frame(spark, []), "text", "lang")
    assert {r.language for r in language_id.identify_languages(frame(spark, rows), "doc_id", "text", none).collect()} == {"und"}


@pytest.mark.parametrize("unlearned", ["es", "de"])
def test_unlearned_language_in_the_same_script_goes(spark, mid_dir, unlearned):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").withColumn("true_lang", F.col("lang"))
    hidden = (F.col("lang") == unlearned) | (F.col("doc_id") % 5 == 0)
    docs = docs.withColumn("lang", F.when(~hidden, F.col("lang")))
    kept = {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, mid_dir).select("doc_id").collect()}
    rows = docs.select("doc_id", "lang", "true_lang").collect()
    foreign = [r.doc_id in kept for r in rows if r.true_lang == unlearned]
    unlabelled = [r.doc_id in kept for r in rows if r.true_lang != unlearned and r.lang is None]
    assert len(foreign) > 100 and sum(foreign) <= 0.02 * len(foreign)
    assert len(unlabelled) > 100 and sum(unlabelled) >= 0.98 * len(unlabelled)
    assert all(r.doc_id in kept for r in rows if r.lang is not None)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rows = [(1, "The quick brown fox jumps over the lazy dog near the old river bank today", "en", *"xxx"),
            (2, "The quick  brown fox jumps over the lazy dog near the old river bank today", "en", *"xxx"),
            (3, "leak: one two three four five six seven eight nine ten eleven", "en", *"xxx"),
            (4, "Quite another text about the weather in the mountains", None, *"xxx"), (5, None, "en", *"xxx"),
            (6, "123", "en", *"xxx")]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.n_bytes for r in got} == {1: len(rows[0][1]), 4: len(rows[3][1])}


def test_token_ids_need_one_python_worker_a_task(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(5)
    decoded = corpus_pipeline.token_ids(spark, docs, small_dir)
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert decoded.count() == 5


def test_digest_of_tokens(spark, small_dir):
    got = byte_pair.document_tokens(spark, small_dir).first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(f"doc_id = {got.doc_id}").first().text
    ids = encoders.rank_encoder(encoders.vocabulary_path("byte_bpe_multi_50k.tiktoken"))(text)
    assert got.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert got.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_every_labelled_text_counts(spark):
    draw = np.random.default_rng(8)
    words = ["".join(letters) for letters in draw.choice(list("abcdefghijklmnopqrstuvwxyz"), (6000, 8))]  # made up for the test
    docs = spark.createDataFrame([(w, "en") for w in words], "text string, lang string")
    filters = language_id.learn_languages(docs, "text", "lang", min_share=0, bits=20)
    assert min(filters.predict(w)[1] for w in words) > 0.99
