"""Corpus jobs over the shared tables: each takes (spark, tables_dir) and returns a table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import (
    extraction, langid, mixing, neardup, packing, quality, ranking, surrogates, topk, urlrules,
    whitening, wordbpe,
)
from kontor.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.measure_quality(read_table(spark, tables_dir, "documents"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    plan = mixing.mix_plan(read_table(spark, tables_dir, "documents"))
    each = plan.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return each.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document and which one of each stays."""
    groups = neardup.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the kinds that were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, surrogate_key(spark), result="replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind all surrogates: ``spark.kontor.surrogateKey``, which gives the same
    surrogates in every run, or else a random one that is used once and not kept."""
    return spark.conf.get("spark.kontor.surrogateKey", None) or secrets.token_hex(32)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    prototypes = langid.learn_prototypes(docs.filter(~F.coalesce("held_out", F.lit(False))))
    return (docs.select("doc_id", "held_out", langid.identify(prototypes, F.col("text")).alias("found"))
            .select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "found.*"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the url of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return urlrules.judge_urls(pages, urlrules.alias_links(pages))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to."""
    path = tokenizer_path(WORD_TOKENIZER_FILE)
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", wordbpe.encode_texts(F.col("text"), path).alias("ids"))
    decoded = wordbpe.decode_ids(F.col("ids"), path)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2(decoded, 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranking.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one per row."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
