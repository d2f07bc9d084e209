"""Each operator applied to a whole table of a folder of Parquet tables.

Every function takes `(spark, tables_dir)` and returns one row per row of the
table that it names, unless its docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (
    language,
    lm_scoring,
    minhash,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    resampling,
    sentencepiece_codec,
    url_filter,
    warc,
)
from jobscope.operators import materialize, scratch_path

#: Hosts and paths whose verdict is settled.
URL_RULES = [
    url_filter.UrlRule("allow", "org", "/"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]

TOKENIZER_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out() -> Column:
    """One fifth of the documents, by a checksum of the identifier, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base limits and the learned rules keep it.

    A document fails the base limits with fewer than 20 words or more than 30 %
    of its words in repeated runs. `rule` is the number of the learned rule that
    rejects a document, else null.
    """
    stats = materialize(quality_rules.text_statistics(_table(spark, tables_dir, "documents")), "statistics")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(stats.join(labels, "doc_id"), "doc_id", F.col("quality") == 0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), quality_rules.first_matching_rule(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by the overlap of their two-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model of the other four fifths."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out())
    model = language.fit_language_model(docs.filter("not held_out"))
    return docs.select("doc_id", "held_out", language.language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL, by explicit rules and the model learned from them."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document, repeats counted."""
    mixed = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its WARC record says after the pages were archived and read back."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        F.col("id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(warc.header_field(F.col("record"), "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        warc.header_field(F.col("record"), "WARC-Type").alias("record_type"),
        "refers_to",
    )


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every whole document, and whether they decode to the same text.

    The SentencePiece model is that of `model_path`, or `piece_bpe_32k.model` in the folder `TOKENIZER_DIR`.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)
    return sentencepiece_codec.encode_documents(
        _table(spark, tables_dir, "documents"), sentencepiece_codec.read_model(path))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others; one row per neighbour."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a document is of good quality, from a model of the labelled other four fifths."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _held_out())
    model = quality_classifier.fit_quality_classifier(docs.filter("not held_out"), _table(spark, tables_dir, "labels"))
    score = quality_classifier.quality_score(F.col("text"), model)
    return docs.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their word pairs are like those of the benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model of the six sevenths that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = lm_scoring.score_documents(_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
