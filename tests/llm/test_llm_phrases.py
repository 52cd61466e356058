"""Phrase mining against a plain count of all phrases, over stored documents and odd rows made up for the test."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import collocations
from carelake.sources.tables import read_table


def plain(rows, longest=3, least=10, covered=50, top=2000):
    """All phrases counted one by one."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        hidden = {p[i:i + k] for p in phrases for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * phrases[p] >= covered * f[p[i:i + k]]}
        scored = []
        for p, a in phrases.items():
            if p not in hidden:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, blanks, separators only, repeated rows, ties, a long text and other columns."""
    texts = [None, "", " \t ", "..,;!", "New York City, new york! NEW\tYORK city", "x\x00y \x1cz é É", "a a a a a a"]
    texts += ["big red fox. big red dog"] * 12 + ["tie one tie two tie one"] * 5 + [" ".join(f"w{i % 61}" for i in range(20_000))]
    rows = [(None if i % 3 == 0 else "en", t, "own", i) for i, t in enumerate(texts)] + [("und", "a a a a a a", "own", None)] * 3
    return spark.createDataFrame(rows, "lang string, text string, phrase string, n int")


def same(df, **settings):
    rows = [tuple(r) for r in df.select("lang", "text").collect()]
    got = sorted(tuple(r) for r in collocations.collocations(df, **settings).collect())
    expected = plain(rows, **{k: v for k, v in settings.items() if k not in ("shards", "bits")})
    assert got == expected
    return got


def test_stored_documents(spark, smallest):
    docs = read_table(spark, smallest, "documents")
    assert len(same(docs)) > 100
    assert len(same(docs, least=3, top=50, shards=4)) == 200


def test_odd_rows_and_full_tables(odd):
    assert same(odd)
    # A table of 2**15 bits is crowded: phrases start too early, and counts stay exact.
    assert same(odd, longest=4, least=2, covered=80, bits=15)


def test_no_phrases(odd):
    assert same(odd.limit(0)) == []


def test_counts_beyond_64_bits(spark, monkeypatch):
    counts = spark.createDataFrame(
        [("en", "", 0, 10**13), ("en", "a b", 2, 3 * 10**12), ("en", "a", 1, 4 * 10**12), ("en", "b", 1, 6 * 10**12)], "lang string, phrase string, size int, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *a: counts)
    row = collocations.collocations(counts).first()
    assert (row.score, row.n) == (375_000, 10**13)


def test_memory_of_a_task_is_bounded():
    """Three million words made up for the test, all phrases of which are frequent and most distinct."""
    numbers = np.random.default_rng(7).integers(0, 30_000, (3000, 1000))
    batches = (pa.record_batch({"lang": ["en"] * 100, "text": [" ".join(map(str, row)) for row in numbers[i:i + 100]]})
               for i in range(0, 3000, 100))
    everything = collocations._Marks(np.full(1 << 12, 255, np.uint8))
    found = Counter()
    tracemalloc.start()
    try:
        for block in collocations._blocks(batches, 3):
            for rows in block.frequent(everything):
                assert rows.nbytes < 8 << 20
                found.update(dict(zip(rows["size"].unique().to_pylist(), [sum(rows["n"].to_pylist())])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == {0: 3_000_000, 1: 3_000_000, 2: 2_997_000, 3: 2_994_000}
    assert peak < 150 << 20
