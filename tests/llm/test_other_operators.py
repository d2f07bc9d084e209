"""URL filter, archive, neighbour search, tokenizer and the pipeline."""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobscope.llm import neighbours, queries, url_filter, warc
from jobscope.llm.sentencepiece_codec import SentencePieceCodec, decode_documents, encode_documents, read_model


def test_url_rules_and_parts(spark):
    urls = ["https://A.Example.ORG/es/1?x=/de/", "http://example.org/en/12", "http://x.com/de/", "http://x.com/fr/#a", "http://x.com/it",
            "no scheme", None, "http://example.org", "ftp://notexample.org/es/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, queries.URL_RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("x.com", "/de/", "com/de/"),
        ("x.com", "/fr/", "com/fr/"), ("x.com", "/it", None), ("", "", None), ("", "", None), ("example.org", "", None),
        ("notexample.org", "/es/1", "org/")]
    assert [got[i].verdict for i in (0, 1, 2, 3, 8)] == ["block", "block", "block", "allow", "allow"]


def test_trees_learn_from_labelled_urls(spark):
    rows = [(f"http://h{i % 9}.net/" + ("buy-now-" if i % 4 == 0 else "") + "x" * (i % 5), i % 4 == 0) for i in range(400)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    pages = labelled.withColumn("page_id", F.monotonically_increasing_id())
    judged = url_filter.filter_urls(pages, [], labelled=labelled).join(pages, "page_id")
    assert judged.filter((F.col("verdict") == "block") != F.col("blocked")).count() == 0


def test_each_url_is_read_once(spark):
    # Made-up URLs: an identifier that comes twice, a null and an empty one.
    urls = [(1, "http://x.com/de/a"), (1, "http://x.com/fr/b"), (2, None), (3, ""), (4, "http://example.org/it"), (5, "http://x.com/de/a")]
    reads = spark.sparkContext.accumulator(0)

    def counted(url):
        reads.add(1)
        return url

    pages = spark.createDataFrame(urls, "page_id long, url string").withColumn("url", F.udf(counted, "string")("url").alias("url"))
    judged = url_filter.filter_urls(pages, queries.URL_RULES).collect()
    assert sorted((r.page_id, r.host, r.rule) for r in judged if r.rule) == [
        (1, "x.com", "com/de/"), (1, "x.com", "com/fr/"), (4, "example.org", "org/"), (5, "x.com", "com/de/")]
    assert sorted(r.page_id for r in judged if not r.rule) == [2, 3] and all(r.verdict in ("allow", "block") for r in judged)
    assert reads.value == len(urls)


def test_entropy_takes_the_share_of_a_letter_once(spark):
    texts = {"": 0.0, "aaaa": 0.0, "abab": 1.0, "é😀é😀": 1.0, "abcd": 2.0}
    found = url_filter._lexical(spark.createDataFrame([(t, "", "") for t in texts], "url string, host string, path string"))
    assert {r.url: r.entropy for r in found.collect()} == texts
    assert found.select("entropy")._jdf.queryExecution().optimizedPlan().toString().count("replace(url") == 1


def test_archive_round_trip(spark, scratch):
    # Made-up pages: equal, empty and missing bodies, and a URL with a line break.
    rows = [(3, "http://a/", "<p>é</p>"), (1, "http://b/\r\nX: 1", "<p>é</p>"), (2, None, ""), (5, "http://c/", None), (4, "http://d/", "other")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/archive")
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == 3
    got = {r.id: r for r in warc.read_archive(spark, f"{scratch}/archive").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: None, 5: 2}
    for page, _, html in rows:
        body, record = (html or "").encode(), bytes(got[page].record)
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert bytes(got[page].payload) == body
        assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(hashlib.sha1(body).digest())
        assert len(rest) == int(fields[b"Content-Length"]) + 4
        assert rest.endswith((b"" if got[page].refers_to else body) + b"\r\n\r\n") and b"X" not in fields


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 600, 100):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(600), away)) if i != query][:10]
        mine = [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(mine) == 10 and all(score == away[i] for i, score in mine)
        hits += len({i for i, _ in mine} & set(best))
        if query in (0, 100):
            assert [i for i, _ in mine] == best
    assert hits >= 54 and len(got) == 60


def test_tokens_equal_sentencepiece(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_MODEL)
    model = read_model(path)
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").unionByName(spark.createDataFrame(
        [(-1, "  a  b"), (-2, "\tx======y "), (-3, "日本語 🎉"), (-4, "<s> </s>"), (-5, " ")], "doc_id long, text string"))
    tokens = encode_documents(docs, model)
    expected = SentencePieceProcessor(model_file=path)
    decoded = decode_documents(tokens, model).withColumnRenamed("text", "decoded")
    for r in tokens.join(docs, "doc_id").join(decoded, "doc_id").collect():
        assert r.token_ids == expected.encode(r.text or "") and r.n_tokens == len(r.token_ids)
        assert r.decoded == (r.text or "") and r.lossless
    assert SentencePieceCodec(model).differing(["plain text", "", "....", "é"]) == []


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        assert 0.85 * docs.count() <= after.count() <= 1.15 * docs.count(), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() == docs.count()


def test_documents_without_any_language_label_stay(spark):
    import corpus_pipeline

    texts = ["ein kurzer Text", "é", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert [tuple(r) for r in kept.orderBy("doc_id").collect()] == [(0, texts[0], None), (1, texts[1], None)]


def test_missing_language_labels_are_filled_in(spark):
    import corpus_pipeline

    rows = [(0, "the cat and the dog are asleep", "en"), (1, "der Hund und die Katze schlafen", "de"),
            (2, "die Katze und der Hund", None), (3, "the dog and the cat", None), (4, "12 + 3", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {0: "en", 1: "de", 2: "de", 3: "en"}


def test_each_text_is_identified_once(spark, capsys):
    import corpus_pipeline

    rows = [(0, "the cat and the dog are asleep", "en"), (1, "der Hund und die Katze schlafen", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    corpus_pipeline.keep_identified_languages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_texts_in_no_known_language_are_dropped(spark, odd):
    import corpus_pipeline

    # Made-up texts: two in languages that the table lacks, one of random letters, and two in known ones.
    texts = ["Это обычный русский текст о погоде и природе в нашем городе", "Tämä on tavallinen suomenkielinen teksti säästä ja luonnosta",
             "xkqz vvbn qwrt zzxcv pplk mnbv qqwx jjkh", "The weather in our town is fine today and the children are playing",
             "Das Wetter in unserer Stadt ist heute schön und die Kinder spielen"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-i, t, None) for i, t in enumerate(texts, 1)], docs.schema)
    kept = corpus_pipeline.keep_identified_languages(spark, docs.unionByName(added), "").filter("doc_id < 0")
    assert {r.doc_id: r.lang for r in corpus_pipeline.encode(spark, kept, "").collect()} == {-4: "en", -5: "de"}


def test_a_url_cannot_replace_header_fields(spark, scratch):
    # A made-up URL whose last byte before the field name is a line end to some readers.
    pages = spark.createDataFrame([(1, "http://a/\u00c5WARC-Payload-Digest: sha1:FORGED", "body")], "page_id long, url string, html string")
    os.makedirs(f"{scratch}/tables")
    pages.write.parquet(f"{scratch}/tables/pages.parquet")
    row = queries.archived_pages(spark, f"{scratch}/tables").first()
    assert row.payload_digest == base64.b32encode(hashlib.sha1(b"body").digest()).decode() and row.record_type == "response"
