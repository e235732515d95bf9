"""Byte-level BPE encoding against the tokenizer library, and decoding back.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from rivulet.llm import bpe_codec, pretokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe_codec.read_ranks(path), special_tokens={})


def texts(ranks, count):
    """Random characters, letters, tokens and long runs."""
    rng, tokens = random.Random(1), [*ranks]
    yield from ("", " ", "\n\n x's  \u0085 12½ ٣", "<|endoftext|>", "a" * 5000, "né" * 3000, "😀👩‍👩‍👧 \U0001e030")
    for _ in range(count):
        yield "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x80, 0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(9))
        yield "".join(rng.choices("abtheino r", k=30))
        yield b"".join(rng.choices(tokens, k=4)).decode(errors="ignore")
        yield rng.choice("a =-e.\n\t") * rng.randrange(1, 200) + rng.choice(["", "b", " "])


def test_ids_equal_the_library_and_decode_back(spark, path, library):
    rows = [*enumerate(texts(bpe_codec.read_ranks(path), 300)), (None, None), (3, "again")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = bpe_codec.decode(bpe_codec.encode(table, path), path).collect()
    assert sorted((r.doc_id or -1, r.text) for r in found) == sorted((k or -1, text or "") for k, text in rows)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text) for r in found)
    assert bpe_codec.encode(table.limit(0), path).count() == 0


def test_tokens_are_written_before_the_text_ends(path, library):
    transducer = bpe_codec.Transducer(bpe_codec.read_ranks(path))
    text = "thequickbrownfoxjumpsoverthelazydog" * 20
    assert np.frombuffer(transducer.encode(text.encode()), "<u4").tolist() == library.encode_ordinary(text)
    # No state holds back more than a few tokens, however long the text.
    assert max(len(held) for ways in transducer.ways for held, _, _ in ways) <= 10


def test_ends_of_rare_words_leave_no_states(path, library):
    transducer = bpe_codec.Transducer(bpe_codec.read_ranks(path))
    encoded = lambda text: np.frombuffer(transducer.encode(text.encode()), "<u4").tolist()
    assert encoded(" quixotrie") == library.encode_ordinary(" quixotrie") and len(transducer.ways) == 1
    # What texts share is remembered, a step further with each of them.
    words = [" quixotrie" + end for end in "abcdefghijklmnop"]
    assert [encoded(word) for word in words] == [library.encode_ordinary(word) for word in words]
    assert 1 < len(transducer.ways) <= 1 + len(" quixotrie")


def test_text_streams_out_as_characters_complete(path):
    ranks = bpe_codec.read_ranks(path)
    stream = bpe_codec.TextStream({rank: token for token, rank in ranks.items()})
    first, *others = ([ranks[bytes([byte])]] for byte in "é😀".encode())
    assert stream.feed(first) == "" and [stream.feed(ids) for ids in others] == ["é", "", "", "", "😀"]
    assert stream.feed([ranks[b"\xf0"], ranks[b"a"]]) == "�a" and stream.end() == ""
    assert stream.feed([ranks[b"\xe2"]]) == "" and stream.end() == "�"


def test_splits_without_rare_characters_are_the_same():
    characters = pretokens.classes(bpe_codec._matching)
    split = pretokens.splitter(characters)
    assert split("a b  c's 1½!") == split("a b  c's 1½!\U0001f600")[:-1] + ["!"]
