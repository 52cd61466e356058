"""Tests of the text steps against plain Python versions, over stored documents and odd rows made up for the test."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from carelake.llm import decontamination, jobs, mixing, quality, simhash, tokens, toxicity
from carelake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score string, size string, n_words string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, blanks, a long text, repeated rows and ids, and columns named like results."""
    long = " ".join(f"w{i % 997}" for i in range(60_000))
    texts = [None, "", "  \n\t ", "one", "Ünïcode wörds are here — and there", long, "a b c d e f g h i j k l", "a b c d e f g h i j k l",
             "x  y   z ", " lead", "tail ", "line\nline\nline\nother", "<s> </s> \x00 \x01", "1234 $$$ ###"]
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, None, "own", "own", "own") for i, t in enumerate(texts)]
    rows += [rows[6], rows[3], (None, "a b c d e f g h i j k l", None, None, None, None, None, None), (None,) * 8]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def stored(spark, smallest):
    return read_table(spark, smallest, "documents")


def empty(df):
    return df.limit(0)


def words(text):
    return WORD.findall(text or "")


def test_passages_equal_a_plain_search(spark, stored, odd, smallest):
    items = [(r.item_id, r.text) for r in read_table(spark, smallest, "benchmark").collect()]
    items += [(900, "B c, d"), (901, None), (902, ""), (903, "a b c d e f g h i j k"), (900, "B c, d")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, t in items:
        w = fold(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    sizes = {len(w) for w in windows}

    for docs, block in ((stored.select("doc_id", "text"), 8_000_000), (odd, 8_000_000), (odd, 4_000)):
        expected = Counter()
        for r in docs.collect():
            w, hit, found = fold(r.text), set(), set()
            for n in sizes:
                for k in range(len(w) - n + 1):
                    if ids := windows.get(tuple(w[k:k + n])):
                        hit.update(range(k, k + n))
                        found |= ids
            expected[r.doc_id, len(w), len(hit), ",".join(sorted(found))] += 1
        got = Counter((r.doc_id, r.n_words, sum(b - a for a, b in r.hit_spans), ",".join(sorted({m.item_id for m in r.matches})))
                      for r in decontamination.find_passages(docs, bench, block_chars=block).collect())
        assert got == expected
    assert sum(n for (_, _, hits, _), n in got.items() if hits) >= 4


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "start " + " ".join(f"t{i}" for i in range(3, 30)) + " end")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(f"t{i}" for i in range(40)))], "item_id long, text string")
    match = decontamination.find_passages(docs, bench).first().matches[0]
    assert tuple(match) == ("7", 27, 1, 3)


def test_contaminated_documents_go(spark, odd):
    bench = spark.createDataFrame([(1, "a b c d e f g h i j k l")], "item_id long, text string")
    left = decontamination.remove_contaminated(odd, bench)
    assert left.columns == odd.columns
    assert left.count() == odd.count() - 4
    assert decontamination.remove_contaminated(odd, empty(bench)).count() == odd.count()
    assert decontamination.remove_contaminated(empty(odd), bench).count() == 0


def test_quality_measures_equal_plain_counts(stored, odd):
    for docs in (stored, odd, empty(odd)):
        expected = Counter()
        for r in docs.collect():
            w = words(r.text)
            at = defaultdict(list)
            for k in range(len(w) - 4):
                at[tuple(w[k:k + 5])].append(k)
            repeated = {k + j for ks in at.values() if len(ks) > 1 for k in ks for j in range(5)}
            lines = [x for x in (r.text or "").split("\n") if words(x)]
            expected[r.doc_id, len(w), sum(map(len, w)), sum((r.text or "").count(c) for c in "#*$%&|<>"),
                     len(lines) - len(set(lines)), len(repeated), len(w) < 10 or 100 * len(repeated) > 20 * len(w)] += 1
        got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                      for r in quality.judge(docs).collect())
        assert got == expected


def test_quality_rules_tell_labelled_documents_apart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    judged = jobs.judge_quality(spark, root).join(read_table(spark, root, "labels"), "doc_id").where("not base_failed")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg({"kept": "count_if"}).withColumnRenamed(
        "count_if(kept)", "kept").collect()}
    total = {r.quality: r["count"] for r in judged.groupBy("quality").count().collect()}
    assert share[1] / total[1] > 0.99 and share[0] / total[0] < 0.1


def test_stop_words_are_asked_for_in_known_languages_only(spark):
    # Made-up texts of 30 different words.
    russian = " ".join(f"слово{chr(1072 + i)}" for i in range(30))
    latin = " ".join(f"slowo{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(30))
    docs = spark.createDataFrame([(1, russian, None), (2, latin, "pl"), (3, latin, "en"), (4, latin, None), (5, latin, "en-GB"), (6, russian, "ru")],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.judge(docs).collect()} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True}
    assert {r.doc_id for r in quality.judge(docs.drop("lang")).where("kept").collect()} == {1, 6}


def test_token_counts_equal_the_tokenizer(spark, stored, odd):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=path)
    model = tokens.read_model(spark, path)
    for docs in (stored, odd, empty(odd)):
        for r in tokens.count_tokens(docs, model).collect():
            assert (r.n_bytes, r.n_tokens) == (len((r.text or "").encode()), len(whole.encode(r.text or ""))), r.doc_id
            assert r.over_limit == (r.n_tokens > 4096)


def test_piece_lengths_start_anew_when_full():
    lengths = tokens.PieceLengths({"the": 1}, list, limit=3)
    assert [lengths[w] for w in ("the", "ab", "abc", "abcd", "ab")] == [1, 2, 3, 4, 2]
    assert len(lengths) <= 3 and lengths.count("") == 0


def plain_targets(sizes, weights=(1, 2, 3)):
    """Shares by weight; what exceeds three times a source's size goes to the others, until none does."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        left = total - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3 * sizes[s] for s in over}


def test_mix_meets_targets(spark, stored, odd):
    skewed = spark.createDataFrame([(i, "w " * (1 + i % 7), s) for i in range(6000) for s in ["big"] * (i % 9 > 0) + ["b", "c", None]
                                    if s == "big" or i % 40 == 0], "doc_id long, text string, source string")
    for docs in (stored, odd, skewed, empty(odd)):
        sizes = Counter()
        for r in docs.collect():
            sizes[r.source] += len(words(r.text))
        expected = plain_targets(sizes) if sizes else {}
        rows = mixing.with_copies(docs).collect()
        assert sorted(map(str, rows)) == sorted(map(str, mixing.with_copies(docs).collect()))
        for r in rows:
            assert r["size"] == len(words(r.text)) and r.source_size == sizes[r.source]
            assert r.target == pytest.approx(expected[r.source]) and 0 <= r.copies <= 3
    taken, targets = Counter(), {}
    for r in mixing.with_copies(skewed).collect():
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.1), source
    copies = mixing.with_copies(odd).agg({"copies": "sum"}).first()[0]
    assert mixing.mix(odd).count() == copies and mixing.mix(odd).columns == odd.columns


def plain_fingerprint(text):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over fingerprints at most two bits apart, by looking at all pairs."""
    label = {p: min([i for i in ids if i is not None], default=None) for p, ids in prints.items()}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2 and label[b] is not None and (label[a] is None or label[b] < label[a]):
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_all_pairs(stored, odd):
    for docs in (stored, odd, empty(odd)):
        prints = defaultdict(list)
        rows = docs.select("doc_id", "text").collect()
        for r in rows:
            prints[plain_fingerprint(r.text)].append(r.doc_id)
        label = plain_components(prints)
        expected = Counter((r.doc_id, p := plain_fingerprint(r.text), label[p]) for r in rows)
        got = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect())
        assert got == expected


@pytest.mark.parametrize("most", [5, 2000])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_of_crowded_and_other_anchors(spark, most, distance):
    import random
    draw = random.Random(7)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:12]:
        for _ in range(12):
            for _ in range(draw.randint(1, 3)):
                p ^= 1 << draw.randrange(64)
            prints.add(p)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance, most)
    found = defaultdict(set)
    for a, b in links.collect():
        found[a % 2**64].add(b % 2**64)
        found[b % 2**64].add(a % 2**64)

    def reach(p, near):
        seen, todo = {p}, [p]
        while todo:
            for q in near(todo.pop()) - seen:
                seen.add(q)
                todo.append(q)
        return seen

    for p in prints:
        assert reach(p, lambda x: found[x]) == reach(p, lambda x: {q for q in prints if (x ^ q).bit_count() <= distance})


def test_one_of_each_group_stays(odd):
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 2 and ids.count(0) == 1 and ids.count(3) == 1 and ids.count(6) == 1
    assert not {1, 2, 7} & set(ids)


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = jobs.score_toxicity(spark, root).where("held_out").join(read_table(spark, root, "labels"), "doc_id").collect()
    both = Counter((r.toxic, r.predicted) for r in rows)
    assert both[1, 1] / (both[1, 1] + both[0, 1]) > 0.9, both
    assert both[1, 1] / (both[1, 1] + both[1, 0]) > 0.6, both


def test_toxicity_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(6, 1), (6, 0), (5, 0), (None, 1), (3, None), (99, 1)], "doc_id long, toxic int")
    for given in (labels, empty(labels)):
        weights = toxicity.train(odd, given)
        rows = toxicity.score(odd, weights).collect()
        assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if not r.text}) == 1
    assert toxicity.score(empty(odd), weights).count() == 0
