"""The corpus operations run over the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import (
    embedding_links,
    host_rules,
    language_id,
    language_model,
    mixing,
    phrase_mining,
    piece_encoding,
    secret_scan,
    sharding,
    shingle_join,
    substring_dedup,
    url_filter,
)

#: What is known of whole sites; any other page is judged by the list of addresses.
URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the documents by id."""
    docs = read_table(spark, data_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    prototypes = language_id.train_prototypes(docs.where(remainder != 1))
    found = docs.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"),
                        language_id.identify_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), ["doc_id"])
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"))


def judge_quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures, and whether it stays after its own and its host's failures."""
    judged = host_rules.apply_host_rules(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "source", "host_rate")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, by pattern and by the random field."""
    docs = read_table(spark, data_dir, "documents")
    field = secret_scan.train_random_field(docs)
    return docs.select("doc_id", secret_scan.find_secrets(F.col("text"), field).alias("found")).select("doc_id", "found.*")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's piece codes, and whether they decode to its text.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = piece_encoding.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", "text", piece_encoding.encode_texts(F.col("text"), vocabulary).alias("codes"))
    restored = piece_encoding.decode_texts(F.col("codes"), vocabulary).eqNullSafe(F.col("text"))
    return coded.select("doc_id", "codes", restored.alias("restored"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def join_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: 85% of all four-word sequences in common, by links."""
    return shingle_join.join_alike(read_table(spark, data_dir, "documents"), size=4, percent=85)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one holds."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's near duplicates, counted, and its group."""
    return embedding_links.link_embeddings(read_table(spark, data_dir, "embeddings"))


def classify_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document reads like those that are labelled good."""
    labels = read_table(spark, data_dir, "labels")
    return language_model.classify_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1 AND toxic = 0"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 best phrases of two to four words."""
    return phrase_mining.mine_phrases(read_table(spark, data_dir, "documents"))


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address.

    The list holds the addresses of pages that read as junk, so that their
    other spellings are blocked as well.
    """
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.junk_addresses(pages), URL_RULES)
