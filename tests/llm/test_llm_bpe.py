"""Byte-level BPE against the tokenizer library itself, over stored documents and odd texts made up for the test."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import bpe, jobs
from carelake.sources.tables import read_table


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def tokenizer(definition):
    return bpe.ByteTokenizer(definition)


PIECES = ["a", "e", "s", "'", " ", "  ", "\n", "'s", "'ll", "re", "ing", "the", "12", "3", "==", "é", "́", "中文", "字", "🙂", "ⅷ",
          "\x1c", "\t", " ", "<|endoftext|>", "<|end"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=80).map("".join), st.integers(1, 40))
def test_joined_parts_equal_the_whole(tokenizer, text, longest):
    parts = list(tokenizer.halves(text, longest))
    assert "".join(parts) == text
    expected = tokenizer.library.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode([text])[0].tolist() == expected
    assert tokenizer.join_all(tokenizer.encode(parts)).tolist() == expected
    assert tokenizer.decode(pa.array([expected, None], pa.list_(pa.int32()))).to_pylist() == [text, ""]


def test_tables(spark, definition, tokenizer, smallest):
    unsplit = "".join(chr(97 + i * i % 23) for i in range(40_000))
    texts = [None, "", " ", unsplit, "a" * 33_333, "字" * 20_000, "= " * 9_000 + "<|endoftext|>", "don't"]
    rows = [(i, t, "own", [i]) for i, t in enumerate(texts)] + [(3, unsplit, "own", None), (None, None, None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, ids string, own array<int>")
    library = tokenizer.library
    plain = lambda t: library.encode(t or "", add_special_tokens=False).ids

    encoded = bpe.encode(odd, definition, part_chars=1000)
    assert encoded.columns == ["doc_id", "own", "ids"]
    got = [(r[0], r[1], r.ids, r.text) for r in bpe.decode(encoded, definition).collect()]
    key = repr
    assert sorted(got, key=key) == sorted([(r[0], r[3], plain(r[1]), r[1] or "") for r in rows], key=key)
    assert bpe.encode(odd.limit(0), definition).count() == 0

    docs = read_table(spark, smallest, "documents").select("doc_id", "text").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = [(r.doc_id, len(plain(r.text)), digest(",".join(map(str, plain(r.text)))), digest(r.text or "")) for r in docs]
    assert sorted(map(tuple, jobs.round_trip_tokens(spark, smallest).collect()), key=key) == sorted(expected, key=key)
