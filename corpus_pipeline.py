"""The corpus pipeline: from raw documents to token ids, one operator a stage.

Each stage takes what the one before kept, read back from storage, so a lost
executor costs a stage's tasks and never the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.byte_bpe import encode_documents, read_ranks
from storeflow.llm.exact_dedup import drop_exact_duplicates
from storeflow.llm.language import fit_filters, identify_language
from storeflow.llm.mixing import mixed_documents
from storeflow.llm.queries import rank_file
from storeflow.llm.scratch import Scratch, small_batches
from storeflow.llm.similar_sets import drop_similar_documents
from storeflow.sources.tables import table_path

LEAST_SUPPORT = 0.2  # share of its n-grams that a text must have in common with its language

USED = ("doc_id", "text", "lang", "source")


def _bare(docs: DataFrame) -> DataFrame:
    """The documents with all columns that no stage works on in one, so that none can clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, F.struct(*others).alias("others")) if others else docs.select(*USED)


def _whole(bare: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``bare`` with the columns of ``docs`` in their order."""
    return bare.select(*[F.col(c if c in USED else f"others.`{c}`").alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found, and drop texts without letters or in no known language."""
    filters = fit_filters(docs, "text", "lang")
    if not filters.languages:
        return docs
    found = identify_language(_bare(docs), filters).where((F.col("lang_pred") != "und") & (F.col("lang_support") >= LEAST_SUPPORT))
    with small_batches(spark):
        return Scratch(spark, "languages").save(_whole(found.withColumn("lang", F.col("lang_pred")), docs))


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of equal texts, that of the largest id; a null text counts as empty."""
    return _whole(drop_exact_duplicates(_bare(docs)), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share four fifths of their five-word shingles, that of the smallest id."""
    return _whole(drop_similar_documents(_bare(docs)), docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents to its target weight; a document taken twice has two rows."""
    return _whole(mixed_documents(_bare(docs)), docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id`` and ``token_ids``."""
    with small_batches(spark):
        return Scratch(spark, "token_ids").save(encode_documents(docs, read_ranks(rank_file())))


STAGES = [
    ("language", known_languages),
    ("exact_duplicates", different_texts),
    ("near_duplicates", without_near_copies),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
