"""Training-data queries over a folder of tables, each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storeflow.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from storeflow.llm.chat import rotate_perspectives
from storeflow.llm.exact_dedup import exact_duplicates
from storeflow.llm.importance import resample
from storeflow.llm.language import fit_filters, identify_language
from storeflow.llm.main_text import extract_main_text
from storeflow.llm.mixing import mix_sources
from storeflow.llm.nearest import nearest_neighbours
from storeflow.llm.packing import pack_documents, read_model
from storeflow.llm.periodic_runs import periodic_runs
from storeflow.llm.scratch import Scratch, small_batches
from storeflow.llm.similar_sets import similar_documents
from storeflow.llm.toxicity import fit_examples, score_toxicity
from storeflow.llm.url_filter import judge_urls
from storeflow.sources.tables import table_path

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
TOXIC_FROM = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MODEL_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(id_col: str, folds: int, held: int) -> Column:
    """Whether a row is held out from training, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)) == held, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file."""
    return tokenizer_file(RANK_FILE, folder)


@F.arrow_udf(StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    """Checksum of each list of token ids, written as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(row.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest() for row in ids], pa.string())


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = _table(spark, folder, "documents")
    held = _fold("doc_id", 5, 0)
    filters = fit_filters(docs.where(~held), "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_support")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of the three quarters that are not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held = _fold("doc_id", 4, 2)
    examples = fit_examples(docs, labels.where(~held))
    scored = score_toxicity(docs.select("doc_id", "text"), examples)
    like = (F.col("toxicity") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held.alias("held_out"), F.col("toxicity").alias("score"), like.alias("predicted"), "toxic_like")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's token ids and of the text decoded from them."""
    tokens = read_ranks(rank_file())
    encoded = encode_documents(_table(spark, folder, "documents"), tokens)
    counted = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _ids_sha256("token_ids").alias("ids_sha256"), "token_ids")
    digests = decode_documents(counted, tokens).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
    with small_batches(spark):
        return Scratch(spark, "token_digests").save(digests)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: nine tenths of their three-word shingles in common."""
    return similar_documents(_table(spark, folder, "documents"), shingle_words=3, percent=90)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all the others."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest of them, and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("fast"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.fast")).alias("period"),
        F.expr("1000 * longest.length div -longest.fast").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def target_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth that is drawn by it."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in training sequences of 4,096 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), read_model(tokenizer_file(MODEL_FILE)))
    return packed.withColumnRenamed("checksum", "ids_crc32").withColumn("piece", F.col("piece").cast("int"))
