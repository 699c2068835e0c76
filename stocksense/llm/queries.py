"""The text operators applied to whole tables: each query takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksense.llm import (
    contamination,
    hidden_markov,
    language,
    lexical_search,
    mixing,
    pseudonyms,
    quality,
    simhash,
    token_counts,
    token_files,
)
from stocksense.llm.common import crc_remainder, documents, new_folder
from stocksense.sources.tables import read_table


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens and bytes of every document, to budget a training run and find texts over 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids never takes part in training, so errors can be measured."""
    docs, held_out = documents(spark, data_dir, "doc_id", "text"), crc_remainder(F.col("doc_id"), 5) == 0
    weights = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = quality.score_quality(docs, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(documents(spark, data_dir))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms; the key comes from PSEUDONYM_KEY, or is a new one for each run."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return pseudonyms.pseudonymise(docs, key or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from every document, with sources weighed 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(documents(spark, data_dir), keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, which would spoil an evaluation."""
    return contamination.find_passages(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids never takes part in training, so errors can be measured."""
    docs, held_out = documents(spark, data_dir, "doc_id", "text", "lang"), crc_remainder(F.col("doc_id"), 4) == 2
    models = language.train_languages(docs.where(~held_out))
    found = language.identify_language(docs.drop("lang"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a hidden Markov model; a fifth of the ids never takes part in training."""
    held_out = crc_remainder(F.col("doc_id"), 5) == 1
    docs = documents(spark, data_dir, "doc_id", "text").withColumn("held_out", held_out)
    return hidden_markov.score_documents(docs)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item in its words, to see what a model may have learnt from."""
    return lexical_search.search(documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids for training, read them back, and give each one's place, size and checksum."""
    folder = new_folder(spark, "tokens")
    definition = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(documents(spark, data_dir, "doc_id", "text"), definition, folder)
    found = token_files.read_tokens(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
