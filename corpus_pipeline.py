"""Preparing a corpus for training: from raw documents to piece codes.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm import language_id, mixing, piece_encoding, secret_scan, shingle_join
from cohortwise.llm.storage import shared_folder

#: From here on, a text is surely like a language: five times the standard deviation of an unrelated text's score.
SURE_LANGUAGE_SCORE = 5 / language_id.DIMENSIONS**0.5


def _with_changes(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs``, which ``found`` holds in ``row``, some of them changed."""
    return found.select(*[changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters; fill in missing language labels.

    A text too short to judge, or in an unknown language, stays without a label.
    """
    prototypes = language_id.train_prototypes(docs)
    found = docs.select(F.struct("*").alias("row"), language_id.identify_language(F.col("text"), prototypes).alias("found"))
    known = found.where(F.col("found.lang_pred") != language_id.UNDETERMINED)
    sure = F.when(F.col("found.score") >= SURE_LANGUAGE_SCORE, F.col("found.lang_pred"))
    return _with_changes(known, docs, lang=F.coalesce("row.lang", sure))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Documents without an id stay, and so do rows that repeat the id that stays.
    """
    groups = shingle_join.join_alike(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    field = secret_scan.train_random_field(docs)
    found = docs.select(F.struct("*").alias("row"), secret_scan.find_secrets(F.col("text"), field, masked=True)["masked"].alias("masked"))
    return _with_changes(found, docs, text=F.coalesce("masked", "row.text"), n_chars=F.coalesce(F.length("masked"), "row.n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's id and piece codes, by the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = piece_encoding.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", piece_encoding.encode_texts(F.col("text"), vocabulary).alias("codes"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last stage's result for the documents of ``data_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
