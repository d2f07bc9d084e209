"""What the registered document queries promise about every row, on a small folder of tables with odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import queries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents of two languages; good ones are varied and bad ones repeat the same three words."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(240):
        letters = ["abcde", "vwxyz"][i % 2]
        vocabulary = ["".join(rng.choice(list(letters), 5)) for _ in range(60)] if i % 3 else [5 * x for x in letters[:3]]
        rows.append((i, " ".join(rng.choice(vocabulary, 40)), ["en", "de"][i % 2], f"s{i % 4}", 9, 9))
    rows += [(240, None, None, None, None, None), (241, "", "en", "s0", 0, 0), (242, "12 34", None, "s1", 0, 0)]
    path = str(tmp_path_factory.mktemp("tables"))
    # `quality` and `copies` clash with columns that the operators use.
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int, copies int")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_quality_scores(spark, tables):
    rows = queries.document_quality(spark, tables).collect()
    assert len(rows) == 243 and all(r.held_out == held_out(r.doc_id) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    judged = [r.predicted == int(r.doc_id % 3 > 0) for r in rows if r.held_out and r.doc_id < 240]
    assert np.mean(judged) > 0.9


def test_models_do_not_learn_from_held_out_rows(spark, tables, tmp_path):
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    hidden = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents.withColumn("lang", F.when(hidden, "xx").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("quality", F.when(hidden, 1 - F.col("quality")).otherwise(F.col("quality"))).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.document_quality, queries.document_languages):
        assert sorted(query(spark, str(tmp_path)).collect()) == sorted(query(spark, tables).collect())


def test_languages(spark, tables):
    rows = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert all(r.held_out == held_out(i) for i, r in rows.items())
    assert {rows[i].lang_pred for i in (240, 241, 242)} == {"und"}
    assert all(rows[i].lang_pred == ["en", "de"][i % 2] for i in range(240))


def test_quality_rules_and_mix(spark, tables):
    rules = queries.quality_rule_verdicts(spark, tables).collect()
    for r in rules:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    mix = queries.source_mix(spark, tables).collect()
    assert len(mix) == 243 and all(r.taken <= 3 * r.size for r in mix)
    sources = {240: None, 241: 0, 242: 1}
    for source in range(4):
        own = [r for r in mix if sources.get(r.doc_id, r.doc_id % 4) == source]
        assert len({r.target for r in own}) == 1 and {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=40)
