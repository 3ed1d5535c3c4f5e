"""Corpus operations held against independent programs or rules of their own."""

import os

import pytest
from pyspark.sql import functions as F

from cohortwise.llm import host_rules, piece_encoding, sharding


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_codes_are_those_of_the_vocabularys_own_encoder(spark, small_dir, vocabulary_file):
    sentencepiece = pytest.importorskip("sentencepiece")
    # Made up for the test: blanks, line ends, characters without a piece, a very long word.
    odd = ["", None, " ", "  two  blanks ", "\n\na\n b", "tab\tand\rreturn", "河流 石头 🎈🎈 ж", "▁ marks ▁▁", "ab" * 400, "x" * 1001, "1234567890 0.5%", "\x00\x01"]
    odd_rows = spark.createDataFrame([(text,) for text in odd], "text string")
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("text").unionByName(odd_rows)
    vocabulary = piece_encoding.Vocabulary.read(vocabulary_file)
    coded = texts.select("text", piece_encoding.encode_texts(F.col("text"), vocabulary).alias("codes"))
    rows = coded.select("*", piece_encoding.decode_texts(F.col("codes"), vocabulary).alias("restored")).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    assert len(rows) > len(odd)
    for row in rows:
        # The vocabulary writes a blank as this mark, so both become one.
        assert row["restored"] == (None if row["text"] is None else row["text"].replace("▁", " "))
        assert row["codes"] == (None if row["text"] is None else own.encode(row["text"]))


def test_only_oversized_shards_are_split(spark):
    limit = 3000
    docs = spark.createDataFrame([(i, "x" * (i * 37 % 211)) for i in range(900)] + [(7, "y" * 150)] * 40, "doc_id long, text string")
    found = sharding.assign_shards(docs, shard_bytes=limit).collect()
    shards = {row["shard"] for row in found}
    assert len(found) == 940 and len({len(shard) for shard in shards}) > 1
    for shard in shards:
        assert sum(row["bytes"] for row in found if row["shard"] == shard) <= limit
        # Each shard's parent, with all that lies below it, was too large.
        assert sum(row["bytes"] for row in found if row["shard"].startswith(shard[:-1])) > limit
        assert not any(other != shard and other.startswith(shard) for other in shards)


def test_a_bad_host_loses_its_good_documents(spark):
    # Made up for the test: "bad" mostly repeats itself, "new" has failed once in its only document.
    good = " ".join(f"word{k}" for k in range(80))
    junk = " ".join(["buy it now"] * 40)
    hosts = {f"fine{k}": [good] * 30 for k in range(8)} | {"bad": [junk] * 38 + [good] * 2, "new": [junk], None: [good] * 3}
    rows = [(text, host) for host, texts in hosts.items() for text in texts]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    found = {row["doc_id"]: row for row in host_rules.apply_host_rules(docs).collect()}
    assert len(found) == len(rows)
    for key, (text, host) in enumerate(rows):
        assert found[key]["base_failed"] == (text == junk)
        assert found[key]["kept"] == (text == good and host != "bad")
    rate = {host: found[key]["host_rate"] for key, (_, host) in enumerate(rows)}
    assert rate["bad"] > host_rules.MAX_HOST_RATE and rate["fine0"] < rate["new"] < 1
