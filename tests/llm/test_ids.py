"""Ids come back exactly, also large ones beside nulls; archives keep pages with null or repeated ids apart."""

from mesura.llm import byte_pair, encoders, language_id, near_duplicates, token_shards, url_filter, warc

BIG = 2**53 + 1
ROWS = [(None, "http://a.org/x", "one two three four five six"), (BIG, "http://b.org/y", "seven eight nine ten eleven twelve")]


def test_large_ids_beside_nulls(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, url string, text string").coalesce(1)
    ranks = encoders.vocabulary_path("byte_bpe_50k.tiktoken")
    filters = language_id.learn_languages(df.selectExpr("text", "'en' lang"), "text", "lang")
    shards = token_shards.write_token_shards(df, "doc_id", "text", encoders.vocabulary_path("byte_bpe_50k.json"))
    for found in (near_duplicates.near_duplicates(df), language_id.identify_languages(df, "doc_id", "text", filters),
                  url_filter.filter_urls(df, "doc_id", "url"), byte_pair.encode_texts(df, "doc_id", "text", ranks),
                  token_shards.read_token_shards(shards)):
        assert {r.id for r in found.select("id").collect()} == {None, BIG}


def test_archived_pages_with_null_and_repeated_ids(spark, tmp_path):
    pages = [(None, "u", "<p>same</p>"), (5, "u", "<p>same</p>"), (7, "u", "<p>same</p>"), (7, "u", "<p>other</p>"), (9, "u", None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = warc.archived_pages(spark, str(tmp_path)).collect()
    digests = {text: warc.payload_digest((text or "").encode()) for _, _, text in pages}
    want = [(None, 11, digests["<p>same</p>"], "response", None), (5, 11, digests["<p>same</p>"], "response", None),
            (7, 11, digests["<p>same</p>"], "revisit", 5), (7, 12, digests["<p>other</p>"], "response", None),
            (9, 0, digests[None], "response", None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_every_archive_block_has_a_task(spark):
    df = spark.createDataFrame([(i, "u", f"<p>{i}</p>") for i in range(64)], "id long, url string, html string").repartition(16)
    records = warc.read_archives(spark, warc.write_archives(df, "id", "url", "html"))
    assert records.count() == 64
    assert records.selectExpr("spark_partition_id() p").distinct().count() > 4
