"""Packed sequences hold every document's ids once, in order, and related documents together."""

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spinlog.llm import packing, queries
from spinlog.llm.wordids import TextEncoder
from tests.llm.rows import documents


def library_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_buffer(queries.tokenizer_file(name))
    return [x.ids + [1] for x in tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    draw = random.Random(3)
    # Made-up texts of letters, marks and signs that normalisers and splitters treat in special ways.
    signs = [*"abcXYZ's'tdl  \t\n.,!?0123½²①_-<|>éÉßẞΣςσİıſǅͅͺ·漢字각ᄀ́̇ ﬁÅÅ👩‍👧क्षि\x00", "<|endoftext|>", "'s", "'re", "</w>"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 25))) for _ in range(5000)] + [None, "", " "]
    encoder = TextEncoder(queries.tokenizer_file(name), table_limit=500)
    got = [np.frombuffer(x, dtype=encoder.id_type).tolist() for x in encoder.encode(pa.array(texts).slice(3), 1).to_pylist()]
    assert got == library_ids(texts[3:], name)


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_curve_visits_neighbouring_cells(dimensions):
    cells = np.array(list(itertools.product(range(8), repeat=dimensions)))
    index = packing.hilbert_index(cells, 3)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def check(pieces, texts, size):
    """``pieces`` lay out the ids of ``texts`` (id and text of each row) without loss, overlap or needless padding."""
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        whole[p.doc_id, p.doc_tokens].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    expected = defaultdict(list)
    for (doc_id, _), ids in zip(texts, library_ids([t for _, t in texts]), strict=True):
        expected[doc_id, len(ids)] += ids
    assert {k: sorted(i for _, ids in v for i in ids) for k, v in whole.items()} == {k: sorted(v) for k, v in expected.items()}
    for key, parts in whole.items():
        if sum(len(ids) for _, ids in parts) == key[1]:  # not a repeated row
            assert [i for _, ids in sorted(parts) for i in ids] == expected[key]
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == size or ends[-1] < size and ends[-1].bit_count() == 1


def test_odd_rows(spark):
    docs = documents(spark)
    tokenizer = queries.tokenizer_file("word_bpe_49k.json")
    for size, per_range in ((2048, 1 << 26), (100, 3000)):
        pieces = packing.pack_documents(docs, tokenizer, 1, size, per_range).collect()
        check(pieces, [(r.doc_id, r.text) for r in docs.collect()], size)
    assert packing.pack_documents(documents(spark, []), tokenizer, 1).count() == 0


def test_related_documents_share_sequences(spark):
    draw = random.Random(4)
    topics = [[f"{a}{b}" for a in "bcdfg" for b in pair] for pair in (("ola", "ime"), ("urst", "ank"), ("eep", "oat"))]
    texts = [(i, " ".join(draw.choices(topics[i % 3], k=60)), "en", "web") for i in range(600)]
    pieces = packing.pack_documents(documents(spark, texts), queries.tokenizer_file("word_bpe_49k.json"), 1).collect()
    held = defaultdict(lambda: [0, 0, 0])
    for p in pieces:
        held[p.sequence_id][p.doc_id % 3] += p.length
    assert sum(map(max, held.values())) > 0.8 * sum(map(sum, held.values()))


def test_all_documents(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    pieces = defaultdict(list)
    for p in queries.packed_documents(spark, sf0001).collect():
        pieces[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
    for row, ids in zip(rows, library_ids([r.text for r in rows]), strict=True):
        parts = sorted(pieces.pop(row.doc_id))
        assert sum(x[1] for x in parts) == len(ids) == parts[0][3]
        assert all(zlib.crc32(np.array(ids[s:s + n], dtype="<u4").tobytes()) == crc for s, n, crc, _ in parts)
    assert not pieces
