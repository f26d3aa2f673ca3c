"""SentencePiece encoding and decoding of whole texts through a table of distinct marked words.

SentencePiece writes each space as a marker. No piece of the models used here has a marker after
another character, so a merge never crosses from a word into the next one: a text's ids are the ids of
its marked words, one after another. Each task segments every distinct marked word once and joins the
ids back by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinlog.llm.wordtable import WordTable
from spinlog.session import ship_by_value

MARKER = "▁"


def marked_words(text: str) -> list[str]:
    """Split a text before each run of spaces; the marker that the encoder itself adds is left off.

    ``"a  b c"`` gives ``["a", " b", "c"]``: the first space of each run is the one the encoder adds. A
    text's last word is empty where a single space ends it.
    """
    if not text:
        return []
    words = text.split(" ")
    if "" not in words:
        return words
    out, spaces = [], 0
    for word in words:
        if word:
            out.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    return [*out, " " * (spaces - 1)] if spaces else out


class PieceCoder:
    """Encodes and decodes whole texts exactly as the model does, segmenting each distinct word once."""

    def __init__(self, model: bytes, table_limit: int = 1_000_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        crossing = next((p for p in map(self.model.id_to_piece, range(self.model.get_piece_size()))
                         if MARKER in p.lstrip(MARKER)), None)
        if crossing is not None:
            raise ValueError(f"piece {crossing!r} crosses a word marker; this model needs whole-text encoding")
        self.starts = np.array([self.model.id_to_piece(i).startswith(MARKER)
                                for i in range(self.model.get_piece_size())])
        self.table = WordTable(self._segment, table_limit)

    def _segment(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Plain words go to the model by the line, which is cut at the markers."""
        found = {"": np.array([self.model.piece_to_id(MARKER)], dtype="<u4").tobytes()}
        plain = [word for word in words if word and " " not in word]
        lines = [plain[i:i + 64] for i in range(0, len(plain), 64)]
        for line, ids in zip(lines, self.model.encode([" ".join(line) for line in lines], num_threads=1), strict=True):
            ids = np.array(ids, dtype="<u4")
            cuts = [*(np.flatnonzero(self.starts[ids]) * 4).tolist(), len(ids) * 4]
            ids = ids.tobytes()
            for word, start, end in zip(line, cuts[:-1], cuts[1:], strict=True):
                found[word] = ids[start:end]
        for word in words:
            if " " in word:
                found[word] = np.array(self.model.encode(word), dtype="<u4").tobytes()
        return [found[word] for word in words]

    def encode(self, text: str) -> list[int]:
        if MARKER in text:  # the model takes a written marker for a space
            return self.model.encode(text)
        return np.frombuffer(b"".join(self.table.look_up(marked_words(text))), dtype="<u4").tolist()

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids) if ids else ""


ENCODED = "doc_id long, ids array<int>, decoded string"


def encode_texts(docs: DataFrame, model: bytes, table_limit: int = 1_000_000) -> DataFrame:
    """Encode and decode the ``text`` of every row: ``doc_id``, ``ids``, ``decoded``.

    ``model`` is the content of a SentencePiece model file. A null or empty text has no ids and decodes
    to the empty string. Every input row gives one output row, whatever its id; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model, table_limit)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [coder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array([coder.decode(x) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, ENCODED)


def encoding_digests(docs: DataFrame, model: bytes, table_limit: int = 1_000_000) -> DataFrame:
    """Token counts and digests of every text's encoding and of its decoded form, for checking a copy.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256``. Only these short values leave the task. Nulls behave as in :func:`encode_texts`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model, table_limit)
        decimal = [str(i) for i in range(coder.model.get_piece_size())]
        for batch in batches:
            out = []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                listed = ",".join([decimal[i] for i in ids])
                out.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                            hashlib.sha256(coder.decode(ids).encode()).hexdigest()))
            counts, listed, decoded = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(listed, pa.string()),
                 pa.array(decoded, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


ship_by_value(__name__)
