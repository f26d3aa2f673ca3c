"""Token counts and pieces equal what the libraries give for whole texts."""

import os
import tempfile

import pytest

from spinlog.llm import pieces, tokencounts
from spinlog.llm.queries import tokenizer_file
from tests.llm.rows import DOCUMENTS, documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def by_repr(rows):
    return sorted(map(tuple, rows), key=repr)


def test_counts_equal_the_library_and_fill_the_cache(spark):
    from tokenizers import Tokenizer

    file = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_buffer(file)
    expected = [(i, len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False)))
                for i, text, *_ in DOCUMENTS]
    cache = tempfile.mkdtemp() + "/cache"
    assert by_repr(tokencounts.count_tokens(documents(spark), file, cache).collect()) == by_repr(expected)
    stored = tokencounts.read_cache(spark, cache).count()
    assert by_repr(tokencounts.count_tokens(documents(spark), file, cache).collect()) == by_repr(expected)
    assert tokencounts.read_cache(spark, cache).count() == stored
    assert tokencounts.count_tokens(documents(spark, []), file, cache).count() == 0


def test_special_tokens_keep_their_case():
    file = tokenizer_file("word_bpe_49k.json")
    assert tokencounts.normalised(b" A \n B ") == b"a b"
    assert tokencounts.normalised(b"<|EndOfText|>") == b"<|EndOfText|>"
    assert tokencounts.TokenCounter(file).count("<|endoftext|>") == 1


def test_pieces_equal_the_library_and_round_trip(spark):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = pieces.encode_texts(documents(spark), model).collect()
    assert by_repr(got) == by_repr((i, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t, *_ in DOCUMENTS)
    assert pieces.encode_texts(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("text", ["", " ", "  ", " a", "a ", "a  ", "a   b", "▁", "a▁b ▁", "▁ ", "x▁ ", "▁ Σ", "\n \n", "<s> </s>"])
def test_spaces_and_markers(text):
    coder = pieces.PieceCoder(tokenizer_file("piece_bpe_32k.model"), table_limit=2)
    assert coder.encode(text) == coder.model.encode(text)
