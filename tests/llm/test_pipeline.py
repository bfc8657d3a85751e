"""The corpus pipeline follows every document, whatever else its table holds."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, `odd name` int, " + ", ".join(
    f"{c} string" for c in ("kept_id", "kept_sha256", "kept_text", "other_id", "near_copy", "mix_key", "mix_source", "mix_size",
                            "planned_source", "lang_found", "lang_support", "id", "key", "node"))


def made_up(draw: random.Random, letters: str, words: int) -> str:
    """A text of invented words."""
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    draw = random.Random(8)
    texts = {i: (made_up(draw, "aeioumnlr" if i % 2 else "kstzyxwvu", 60), "aa" if i % 2 else "bb") for i in range(40)}
    extra = tuple(f"x{k}" for k in range(14))
    rows = [(i, t, lang, "web" if i % 3 else None, i, *extra) for i, (t, lang) in texts.items()]
    copy, near = texts[4][0], texts[5][0].split(" ")
    near[-1] = "changed"
    rows += [(100, copy.upper(), "bb", "web", 1, *extra), (7, " ".join(near), "aa", "web", 1, *extra),
             (101, None, "aa", "web", 1, *extra), (102, "", None, None, None, *extra), (None, texts[9][0] + " end", "aa", "web", 1, *extra)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = f"{tmp_path}/{name}"
        stage(spark, left, "").write.parquet(path)
        left = spark.read.parquet(path)
        assert left.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in left.collect()), key=repr)
    # document 7 has a text of its own and a near copy of 5: only the copy goes; of equal texts the larger id stays
    expected = [(i, t) for i, (t, _) in texts.items() if i not in (4, 9)] + [(100, copy.upper()), (None, texts[9][0] + " end")]
    assert got == sorted(expected, key=repr)
    assert left.where("doc_id = 11").select("`odd name`", "kept_id", "node").first() == (11, "x0", "x13")
    mixed = corpus_pipeline.mixed_sources(spark, left, "")
    assert mixed.columns == docs.columns
    tokens = corpus_pipeline.token_ids(spark, mixed, "")
    assert tokens.count() == mixed.count() > 0
    assert tokens.where(F.size("token_ids") < 60).count() == 0


def test_empty_documents(spark):
    left = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, "")
    assert left.count() == 0


def test_languages_are_told_in_small_batches(spark, monkeypatch):
    """36 MB of texts in one task; a batch's size stands in for its language."""
    size = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
    monkeypatch.setattr(corpus_pipeline, "identify_language", lambda docs, _: docs.withColumn("lang_pred", size("text").cast("string")).withColumn("lang_support", F.lit(1.0)))
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('ab ', 4000) AS text", "if(id = 0, 'aa', null) AS lang", "'web' AS source")
    found = corpus_pipeline.known_languages(spark, docs, "")
    assert found.count() == 3000
    assert found.agg(F.max(F.col("lang").cast("long"))).first()[0] < 10 << 20
