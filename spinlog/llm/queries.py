"""Each training-data operator applied to its whole table: functions of the session and the tables' folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlog.llm import (covertree, exactdedup, languages, mixing, ngramjoin, packing, pieces, styletree, surrogates,
                         tokencounts, warc, whitening, wordruns)
from spinlog.session import fresh_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file in ``folder``, which defaults to environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds a context of 2048 tokens."""
    counts = tokencounts.count_tokens(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                      fresh_dir(spark, "token_counts"))
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", "n_tokens > 2048 over_limit")


def document_piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return pieces.encoding_digests(_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    return exactdedup.find_copies(_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix at weights 1, 2, 3 in turn takes of every document."""
    return mixing.mix_sources(_table(spark, sf_dir, "documents"))


def _finite_embeddings(spark: SparkSession, sf_dir: str, entry: str) -> DataFrame:
    """Embeddings without a null or non-finite component as ``vec_id`` and ``vector``, each entry x made ``entry``."""
    return (_table(spark, sf_dir, "embeddings")
            .where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
            .selectExpr("vec_id", f"transform(embedding, x -> {entry}) vector"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors by inner product for every fiftieth embedding, in whole 1/256 steps."""
    vectors = _finite_embeddings(spark, sf_dir, "floor(256 * double(x))")
    return covertree.top_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a fixed quarter of the documents is held out from training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = languages.identify(docs, languages.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return styletree.extract_text(_table(spark, sf_dir, "pages"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then read all records back: sizes, digests and which page each revisit repeats."""
    index = warc.write_archives(_table(spark, sf_dir, "pages"), fresh_dir(spark, "archives"))
    return warc.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by 0.8 or more of their five-word runs in common, with each one's links."""
    return ngramjoin.similar_documents(_table(spark, sf_dir, "documents"))


def private_documents(spark: SparkSession, sf_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data and credentials replaced by surrogates.

    Without a ``key`` a random one is drawn for the run, so that nobody can repeat the replacement.
    """
    return surrogates.replace_personal_data(_table(spark, sf_dir, "documents"), key or os.urandom(32))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's 32 whitened components, from entries in whole 1/64 steps, raised by a million.

    ``deviation`` is null where it exceeds a long, which takes some millions of rows.
    """
    vectors = _finite_embeddings(spark, sf_dir, "floor(64 * double(x)) + 1000000")
    return whitening.whiten(vectors).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 2048 tokens, related texts together."""
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_summaries(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: their number, the longest one, and digests of all runs and the collapsed text."""
    found = wordruns.find_runs(docs).withColumn("longest", F.expr(
        "array_max(transform(runs, x -> struct(x.length as length, -x.start as start, -x.period as period)))"))
    return found.selectExpr(
        "doc_id", "cast(size(runs) as long) n_runs", "-longest.start start", "longest.length length",
        "-longest.period period", "1000 * longest.length div -longest.period exponent_milli",
        r"sha2(array_join(transform(runs, x -> concat(x.start, ',', x.length, ',', x.period, '\n')), ''), 256) runs_sha256",
        "sha2(text, 256) collapsed_sha256")
