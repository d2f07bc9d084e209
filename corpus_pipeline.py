"""From raw documents to training tokens, stage by stage.

Each stage takes `(spark, docs, tables_dir)` and returns a DataFrame; its result
is written and read again as the next stage's documents. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import language, minhash, mixing, passages, sentencepiece_codec
from jobscope.llm.queries import TOKENIZER_MODEL
from jobscope.operators import scratch_path

#: A text with less confidence than this is in no language of the model, or in none at all.
LEAST_CONFIDENCE = 0.5


def keep_identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents whose text is in a language that a model recognises, and name that language where it is missing.

    The model learns from the documents that name their language, and judges every text.
    Null texts and texts without a letter are dropped. Where no document names its
    language, all others stay, without one.
    """
    readable = docs.filter(F.col("text").rlike(r"\p{L}"))
    model = language.fit_language_model(docs)
    if not model.families:
        return readable
    judged = readable.withColumn("_found", language.language_of(F.col("text"), model)).filter(F.col("_found.score") >= LEAST_CONFIDENCE)
    return judged.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates."""
    copies = minhash.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave passages that several documents share only in the first of them."""
    return passages.remove_repeated_passages(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that every source gives its share of words."""
    copies = mixing.mix_sources(docs).filter("copies > 0").select(F.col("doc_id").alias("_of"), F.col("copies").alias("_copies")).distinct()
    taken = docs.join(copies, F.col("doc_id") == F.col("_of"))
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids and language of every document, by the SentencePiece model in the folder `TOKENIZER_DIR`."""
    model = sentencepiece_codec.read_model(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL))
    return sentencepiece_codec.encode_documents(docs, model, carried=["lang"])


STAGES = [
    ("language identification", keep_identified_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
