"""Tests of suffix arrays and repeat removal against plain versions."""

import random

import numpy as np
import pytest

from carelake.llm import repeats
from carelake.sources.tables import read_table


def plain_rest(rows, length=100):
    """Bytes left of each (doc_id, text), by looking up every window among all earlier ones."""
    seen, left = set(), {}
    for doc, text in sorted({(d, t or "") for d, t in rows}, key=lambda r: (r[0], repeats._check(r[1].encode()))):
        data, gone = text.encode(), set()
        for i in range(len(data) - length + 1):
            if (window := data[i:i + length]) in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        left[doc, text] = bytes(b for i, b in enumerate(data) if i not in gone)
    return left


@pytest.mark.parametrize("alphabet", [1, 2, 4, 200])
def test_suffix_array(alphabet):
    draw = np.random.default_rng(alphabet)
    for n in [*range(1, 40), 500]:
        values = draw.integers(1, alphabet + 1, n)
        assert repeats.suffix_array(values).tolist() == sorted(range(n), key=lambda i: values[i:].tolist())


def made_up_rows():
    draw = random.Random(3)
    words = lambda n: " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 9))) for _ in range(n))
    passages = [words(n) for n in (12, 17, 20, 24, 40, 90)]
    rows = []
    for i in range(260):
        parts = [words(draw.randint(0, 30))] + [draw.choice(passages)[draw.randint(0, 9):] + words(draw.randint(0, 5)) for _ in range(i % 4)]
        rows.append((i, " ".join(parts)))
    rows += [(300 + i, rows[i * 7][1]) for i in range(20)]
    rows += [(400, "a" * 5000), (401, "ab" * 300 + words(30)), (402, "abcdefghij" * 15), (403, None), (404, ""), (405, passages[5] * 3),
             (406, "x" * 99), (407, "x" * 100), (408, "x" * 101)]
    return rows


def check(spark, docs, length=100):
    rows = docs.collect()
    expected = plain_rest([(r.doc_id, r.text) for r in rows if r.doc_id is not None], length)
    got = repeats.mark_repeats(docs, length).collect()
    assert len(got) == len(rows)
    for r in got:
        data = (r.text or "").encode()
        left = expected[r.doc_id, r.text or ""] if r.doc_id is not None else data
        assert bytes(r.rest) == left, (r.doc_id, len(data), len(left), len(r.rest))
        assert (r.n_bytes, r.n_removed) == (len(data), len(data) - len(left))
        assert (r.n_spans > 0) == (r.n_removed > 0)


def test_repeats_in_made_up_texts(spark):
    check(spark, spark.createDataFrame(made_up_rows(), "doc_id long, text string"))


def test_repeats_in_stored_documents(spark, smallest):
    check(spark, read_table(spark, smallest, "documents"))


def test_small_shards_give_the_same(spark, monkeypatch):
    whole = repeats._compare
    monkeypatch.setattr(repeats, "_compare", lambda length, size: whole(length, 3_000))
    check(spark, spark.createDataFrame(made_up_rows(), "doc_id long, text string"))


def test_a_frequent_line_is_found_in_all_its_groups(spark):
    draw = random.Random(5)
    words = lambda n: " ".join(str(draw.randint(0, 10 ** 9)) for _ in range(n))
    line, tail = words(6), words(20)
    texts = [words(draw.randint(0, 12)) + line + (tail[:draw.randint(0, 90)] if i % 3 else "") + words(draw.randint(0, 12)) for i in range(600)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i, texts[i]) for i in range(0, 600, 50)] + [(700 + i, texts[i]) for i in range(90)]
    draw.shuffle(rows)
    # In the small blocks the line isn't frequent.
    blocks = [rows[:500], rows[500:510], rows[510:512], rows[512:]]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(blocks, 4).flatMap(list), "doc_id long, text string")
    anchor = np.array([7] * 100 + list(range(100, 200)))
    salt, hot = repeats.spread(anchor, np.arange(200))
    assert hot.sum() == 100 and len(set(salt[hot])) == repeats.SALTS and not salt[~hot].any() and 0 in salt[hot]
    check(spark, docs)


def test_repeats_in_odd_rows(spark):
    long = "".join(chr(97 + i % 7) + str(i) for i in range(100))
    rows = [(1, long, "a"), (1, long, "a"), (2, "other " + long, "b"), (2, "different " + long, "b"), (None, long, "c"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Rest string")
    check(spark, docs)
    check(spark, docs.limit(0))


def test_cut_texts_stay_valid(spark):
    passage = "".join(f"{i}é" for i in range(60))
    rows = [(1, "x é" + passage + "é", 9), (2, "y è" + passage + "è end", 9), (3, None, 9), (4, "� short", 9)]
    cut = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert cut.columns == ["doc_id", "text", "n_chars"]
    texts = {r.doc_id: (r.text, r.n_chars) for r in cut.collect()}
    assert texts == {1: (rows[0][1], len(rows[0][1])), 2: ("y è end", 7), 3: (None, None), 4: ("� short", 7)}
