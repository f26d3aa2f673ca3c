"""From raw documents to token ids: identify, de-duplicate, mix and encode a text corpus.

Each stage takes all that its predecessor kept and returns the rows that stay, with the columns of
``documents``; the last returns token ids. Results are written between stages, so a lost executor costs
at most the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlog.llm import exactdedup, languages, mixing, ngramjoin, pieces
from spinlog.llm.queries import tokenizer_file
from spinlog.session import fresh_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language; labelled documents teach the languages."""
    return languages.keep_identified(docs, languages.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal but for the case of A-Z, keep the document with the largest id."""
    return exactdedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 0.8 or more of their five-word runs in common."""
    return ngramjoin.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their target shares; a document taken in several epochs comes that often."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_exact_copies),
    ("near de-duplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus_" + name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
