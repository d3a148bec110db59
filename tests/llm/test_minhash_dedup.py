"""Near copies by shingle sets against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import pytest

from collegeflow.llm import minhash_dedup as minhash
from tests.llm.brute_force import UPPER, WORD


def _shingles(text, n=5):
    words = [w.translate(UPPER) for w in WORD.findall(text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def _expected(rows, percent=85):
    sets, root = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(d, len(s), least.get(find(i)), d == least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def _edited(rng, words, edits):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"changed{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Originals with copies that are only similar to the original, chains of copies, short texts and odd rows."""
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "One", "two words", "Two\tWords", "a b c d e", "a b c d e f"]
    for _ in range(6):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([60, 300]))]
        texts += [" ".join(words)] * 2
        texts += [_edited(rng, words, max(1, len(words) // 75)) for _ in range(25)]
        texts += [_edited(rng, words, len(words) // 12) for _ in range(10)]
        for _ in range(6):
            words = _edited(rng, words, max(1, len(words) // 80)).split()
            texts.append(" ".join(words))
    for n in (6, 7, 8, 11, 14, 20):
        words = [f"s{rng.randrange(500)}" for _ in range(n)]
        texts += [" ".join(words), " ".join(words[:-1]), " ".join([*words, "end"])]
    passage = " ".join(f"p{i}" for i in range(150))
    texts += [passage + " " + " ".join(f"w{rng.randrange(3000)}" for _ in range(60)) for _ in range(30)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def _key(row):
    return tuple(str(x) for x in row)


def test_groups_equal_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, bits string").repartition(5)
    for percent in (85, 80):
        got = [tuple(r) for r in minhash.near_duplicate_groups(docs, percent=percent).collect()]
        assert sorted(got, key=_key) == sorted(_expected(rows, percent), key=_key)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    odd = [(None, text), (None, text), (4, text + " more"), (4, "other words"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    got = sorted((tuple(r) for r in minhash.near_duplicate_groups(docs).collect()), key=_key)
    assert got == sorted([(None, 46, 4, False)] * 2 + [(4, 47, 4, True), (4, 1, 4, True), (None, 1, None, True), (None, 0, None, True)], key=_key)
    assert minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets():
    """Bins of two sets agree at the rate of their similarity, also when most bins are empty."""
    rng = random.Random(2)
    for size in (7, 60, 2000):
        same = 0
        for _ in range(60):
            text = [f"w{rng.random()}" for _ in range(size + 5)]
            a, b = (minhash.shingle_hashes(" ".join(t), minhash._WordHashes()) for t in (text[:-1], text[: int(size * 0.85) + 4]))
            same += (minhash.sketch(a) == minhash.sketch(b)).mean()
            similarity = len(b) / len(a)
        assert abs(same / 60 - similarity) < 0.03
