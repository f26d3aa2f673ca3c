"""Token ids of whole texts, encoding each distinct run of letters of a task once.

Many tokenizers drop white space and never join a letter with a sign, so a text's ids are those of its words in a
row, and a word's are those of its runs. A task splits texts into words and words into runs, asks the tokenizer only
for runs that it has not met, and puts the ids together again by position; all but the asking is Arrow's own code.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlog.llm.wordtable import WordTable
from spinlog.session import ship_by_value

# What the normaliser or a contraction may join or change, special tokens, the mark below, and scripts after Cyrillic.
UNUSUAL = r"['\x00ΣİſͿ\x{0300}-\x{036F}\x{0374}\x{037E}\x{0387}\x{0483}-\x{0489}]|<\||[^\x00-\x{052F}]"


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable Latin-1 as itself, the rest from U+0100 on in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}


def joined(parts: pa.Array, places: pa.Array, ends: np.ndarray) -> pa.Array:
    """Binary values made of ``parts`` at ``places`` in a row; value i ends before place ``ends[i]``."""
    taken = parts.take(places)
    stops = np.frombuffer(taken.buffers()[1], dtype=np.int64)[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(stops), taken.buffers()[2]])


def list_ends(lists: pa.Array) -> np.ndarray:
    return lists.offsets.to_numpy()[1:].astype(np.int64) - lists.offsets[0].as_py()


class TextEncoder:
    """Ids of texts exactly as the ``tokenizers`` library gives them, without added begin or end tokens.

    ``id_type`` is the type that holds one id in the bytes returned: 16 bits where every id fits, else 32.
    """

    def __init__(self, tokenizer: bytes, table_limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.table = WordTable(self._runs, table_limit)
        self.byte_letters = byte_letters()
        spec = json.loads(self.tokenizer.to_str())
        kinds = [[x["type"] for x in (spec[part] or {}).get(steps, [])]
                 for part, steps in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        splitter = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        # This splitter keeps runs of letters, single digits and runs of signs, and drops white space. Any other
        # tokenizer encodes whole texts.
        self.by_runs = (kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]
                        and splitter["invert"] and splitter["behavior"] == "Removed"
                        and splitter["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"))

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, dtype=self.id_type).tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _runs(self, runs: list[str]) -> list[bytes]:
        """Ids of runs of lower-case letters, which the model takes as one word, and of runs without letters."""
        model, code, out, others = self.tokenizer.model, self.id_type.char, [], []
        for i, run in enumerate(runs):
            if run.isalpha():
                letters = run if run.isascii() else run.encode().decode("latin-1").translate(self.byte_letters)
                out.append(array(code, [x.id for x in model.tokenize(letters)]).tobytes())
            else:
                others.append(i)
                out.append(b"")
        for i, ids in zip(others, self._library([runs[i] for i in others]), strict=True):
            out[i] = ids
        return out

    def _words(self, words: pa.Array) -> pa.Array:
        unusual = pc.match_substring_regex(words, UNUSUAL)
        marked = pc.replace_substring_regex(pc.utf8_lower(words.filter(pc.invert(unusual))), r"(\pL+)", "\x00\\1\x00")
        runs = pc.split_pattern(marked, "\x00")
        found = runs.flatten().dictionary_encode()
        ids = pa.array(self.table.look_up(found.dictionary.to_pylist()), pa.large_binary())
        usual = joined(ids, found.indices, list_ends(runs))
        whole = pa.array(self._library(words.filter(unusual).to_pylist()), pa.large_binary())
        places = np.empty(len(words), dtype=np.int64)
        mask = unusual.to_numpy(zero_copy_only=False)
        places[~mask], places[mask] = np.arange(len(usual)), len(usual) + np.arange(len(whole))
        return pa.concat_arrays([usual, whole]).take(pa.array(places))

    def encode(self, texts: pa.Array, end: int) -> pa.Array:
        """The ids of each text followed by the id ``end``, as bytes of ``id_type``. A null text counts as empty."""
        texts, last = texts.fill_null(""), pa.array([np.array([end], dtype=self.id_type).tobytes()], pa.large_binary())
        if self.by_runs:
            words = pc.split_pattern(texts, " ")
            ends, found = list_ends(words), words.flatten().dictionary_encode()
            parts, places = self._words(found.dictionary), found.indices.to_numpy()
        else:
            ends, places = np.arange(1, len(texts) + 1), np.arange(len(texts))
            parts = pa.array(self._library(texts.to_pylist()), pa.large_binary())
        places = np.insert(places, ends, len(parts))
        return joined(pa.concat_arrays([parts, last]), pa.array(places), ends + np.arange(1, len(ends) + 1))


ship_by_value(__name__)
