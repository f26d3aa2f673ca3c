"""Token counts of whole texts, kept in a cache keyed by content and tokenizer.

A text's count is stored under the digest of its normalised content and the digest of the tokenizer
file. A run digests every text, joins the cache, encodes one text of each content that the cache does
not know, and appends those counts, so repeated texts and repeated runs cost a digest only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlog.llm.wordtable import WordTable
from spinlog.session import materialize, ship_by_value

CACHE = "content binary, tokenizer string, n_tokens long"


def tokenizer_version(tokenizer: bytes) -> str:
    """The digest that names a tokenizer file's content."""
    return hashlib.sha256(tokenizer).hexdigest()


def normalised(text: bytes) -> bytes:
    """The content that decides a text's count: runs of white space are one space, A-Z are lower case.

    Special tokens start with ``<|`` and are found before letters are lowered, so such texts keep theirs.
    """
    text = b" ".join(text.split())
    return text if b"<|" in text else text.lower()


def _digested(docs: DataFrame, with_text: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text.as_py() or "").encode() for text in batch.column(1)]
            columns = [batch.column(0), pa.array([hashlib.sha256(normalised(x)).digest() for x in texts], pa.binary()),
                       pa.array(map(len, texts), pa.int64())]
            names = ["doc_id", "content", "n_bytes"]
            if with_text:
                columns, names = [*columns, batch.column(1)], [*names, "text"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, content binary, n_bytes long" + ", text string" * with_text
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


class TokenCounter:
    """Counts a text's tokens exactly as the ``tokenizers`` library does, without added begin or end tokens.

    The tokenizer drops white space and splits words there, so a text's count is the sum over its words.
    """

    def __init__(self, tokenizer: bytes, table_limit: int = 1_000_000):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.table = WordTable(self._count, table_limit)

    def _count(self, words: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def count(self, text: str) -> int:
        return sum(self.table.look_up(text.split(" ")))


def _encoded(texts: DataFrame, tokenizer: bytes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([counter.count(x.as_py() or "") for x in batch.column(1)], pa.int64())],
                ["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(run, "content binary, n_tokens long")


def read_cache(spark, path: str) -> DataFrame:
    """The cache stored at ``path``, or an empty one where nothing is stored yet."""
    try:
        return spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, tokenizer: bytes, cache_path: str) -> DataFrame:
    """Count the tokens of every row's whole ``text``: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is the content of a tokenizer's JSON file, ``cache_path`` a folder that all executors
    share; counts of new contents are appended there. A null text counts as empty. Every input row gives
    one output row, repeated or null ids included; other columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    seen = materialize(_digested(docs, with_text=False), "token_contents")
    stored = read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("content", "n_tokens")
    # One row supplies the text of each unknown content; the text itself moves only for those rows.
    missing = (seen.groupBy("content").agg(F.min("doc_id").alias("supplier"))
               .join(stored, "content", "left_anti").withColumnRenamed("content", "wanted"))
    texts = _digested(docs, with_text=True)
    texts = texts.join(missing, (texts.content == missing.wanted) & texts.doc_id.eqNullSafe(missing.supplier),
                       "left_semi")
    (_encoded(texts, tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path))
    counts = (read_cache(spark, cache_path).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    return seen.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


ship_by_value(__name__)
