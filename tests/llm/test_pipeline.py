"""Stages of the corpus pipeline on a few made-up documents. The credential is made up for these tests."""

from collections import defaultdict

import corpus_pipeline


def test_batches_hold_the_masked_texts(spark):
    secret = "only-here-4711-x"
    texts = {1: f'a password: "{secret}" b ' + "é" * 9000, 2: "plain", 3: "", 4: None}
    docs = spark.createDataFrame([(i, t, "en", f"site{i}") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string")
    batches = corpus_pipeline.pack(spark, corpus_pipeline.hide_secrets(spark, docs, ""), "")
    got = defaultdict(bytes)
    for r in batches.orderBy("doc_id", "piece").collect():
        assert r.first_token == len(got[r.doc_id]) and r.n_tokens - len(r.bytes) in (0, 1)
        got[r.doc_id] += r.bytes
    assert {i: t.decode() for i, t in got.items()} == {
        1: texts[1].replace(f'password: "{secret}', "[secret]"), 2: "plain", 3: "", 4: ""}


def test_short_benchmark_items_drop_no_longer_document(spark, scratch):
    passage = "a b c d e f g h i j k l"
    items = spark.createDataFrame([("short", "Yes"), ("long", passage)], "item_id string, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    texts = {1: "yes we can", 2: "yes " * 12, 3: "Yes!", 4: f"x {passage[2:21]} x", 5: f"x {passage[2:19]} x yes", 6: None,
             7: passage.replace(" ", " and ")}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_benchmark(spark, docs, scratch).collect()} == {1, 2, 5, 6}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    other = "another text of more than five words in all"
    rows = [(1, text, 0), (1, text, 0), (2, text + " more", 0), (3, other, 0), (3, other, 0), (4, None, 0), (4, "", 0), (None, other, 0), (None, other, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 3, 4]


def test_bad_documents_go(spark, scratch):
    # Made-up junk: digits and marks against plain sentences; the tables have columns of other uses, too.
    rows = [(i, "#$% 12345 | 99 !! " * 5 if i % 2 else "some plain words about nothing much at all", f"s{i % 3}", "en", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, _id int")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(30)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(0, 40, 2))


def test_stages_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", "b c")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
