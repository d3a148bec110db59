"""Corpus operators against plain-Python statements of their results, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from collegeflow.llm import decontamination, importance_sampling, line_dedup, personal_data, quality_rules
from collegeflow.llm import simhash_dedup, substring_dedup
from tests.llm import brute_force as brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "stone river Lamp, of the and green walk 42 über naïve x-ray end.".split()


def _text(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t "]) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, near copies, shared passages and lines, and odd rows."""
    rng = random.Random(3)
    passage, line = _text(rng, 40), " ".join(rng.choices(WORDS, k=14))
    texts = [None, "", " \n\t", "one", "ab" * 400, "ab" * 500, passage, "\n".join([line] * 3)]
    for i in range(40):
        text = _text(rng, rng.choice([3, 9, 30, 120]))
        texts += [text, text] if i % 7 == 0 else [text + passage + _text(rng, 5)] if i % 5 == 0 else [text + "\n" + line]
    long = _text(rng, 3000)
    texts += [long, long.replace("river", "River", 3), long[:9000] + "!" + long[9000:]]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, t) for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, None) for i, t in rows], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings(docs, rows, empty):
    for length in (50, 33):
        left = substring_dedup.remove_repeated_strings(docs, length)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in left.collect()}
        assert got == brute.string_removal(rows, length)
    assert substring_dedup.remove_repeated_strings(empty).count() == 0
    nameless = docs.limit(9).withColumn("doc_id", F.lit(None).cast("long"))
    assert {r.n_removed for r in substring_dedup.remove_repeated_strings(docs.union(nameless)).where("doc_id is null").collect()} == {0}


def test_later_lines(docs, rows, empty):
    short = [(i, t) for i, t in rows if not t or len(t) < 5000]
    out = line_dedup.dedup_lines(docs.where("text is null or length(text) < 5000").withColumn("n_lines", F.lit("clash")))
    assert out.columns == [*docs.columns, "n_lines", "n_removed"]
    later = brute.later_lines(short, line_dedup.MIN_WORDS, line_dedup.MIN_DOCS)
    for r in out.collect():
        text = dict(short)[r.doc_id]
        want = None if text is None else "\n".join(s for k, s in enumerate(text.split("\n")) if k not in later[r.doc_id])
        assert (r.text, r.n_removed) == (want, len(later[r.doc_id]))
    assert line_dedup.dedup_lines(empty).count() == 0


def test_common_short_lines(spark):
    # Made-up boilerplate in every fourth document, and a word that ends a few texts by chance.
    rows = [(i, f"walk {i} home" + "\nAll rights reserved." * (i % 4 == 0) + "\nYes." * (i % 220 == 0)) for i in range(2400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for min_docs in (line_dedup.MIN_DOCS, 700):
        later = brute.later_lines(rows, line_dedup.MIN_WORDS, min_docs)
        got = {r.doc_id: r.n_removed for r in line_dedup.dedup_lines(table, min_docs=min_docs).collect()}
        assert got == {i: len(gone) for i, gone in later.items()}
        assert (got[0], got[4], got[220]) == (0, min_docs < 700, min_docs < 700)


def test_near_duplicate_groups(docs, rows, empty):
    prints = {i: brute.fingerprint(t) for i, t in rows}
    for bits in (4, 12):
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.near_duplicate_groups(docs, max_bits=bits).collect()}
        groups = brute.components(prints, bits)
        assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    kept = simhash_dedup.drop_near_duplicates(docs)
    groups = brute.components(prints, 4)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    rng = random.Random(9)
    a, b, c, d = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (None, c), (7, d), (7, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash_dedup.drop_near_duplicates(table).collect()
    assert sorted(str(tuple(r)) for r in kept) == sorted(map(str, [(7, a), (None, b), (5, c), (7, d)]))
    benchmark = spark.createDataFrame([(1, b), (2, d)], "item_id long, text string")
    clean = decontamination.drop_contaminated(table, benchmark).collect()
    assert sorted(str(tuple(r)) for r in clean) == sorted(str(r) for r in rows if r[1] not in (b, d))
    cut = decontamination.cut_contaminated(table, benchmark)
    assert cut.count() == len(rows) and cut.where("text = ''").count() == 3


def test_components_of_a_chain_and_a_star(spark):
    from collegeflow.llm.common import connected_components

    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(400, 480)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(61)} | {i: 400 for i in [*range(400, 480), 500]}
    assert {n: got.get(n, n) for n in want} == want and set(got) <= set(want)


def test_benchmark_passages(spark, docs, rows, empty):
    texts = dict(rows)
    items = [(1, texts[next(i for i, t in rows if t and len(t) > 5000)][50:400]), (2, "Stone, RIVER lamp"), (2, "Stone, RIVER lamp"),
             (3, None), (4, " ... "), (10, "über"), (11, "never said anywhere at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = decontamination.scan_documents(docs, benchmark)
    got = {}
    for r in hits.collect():
        digest = hashlib.sha256(",".join(r.item_ids).encode()).hexdigest()
        got[r.doc_id] = (r.n_words, sum(s.end - s.start for s in r.spans), len(r.item_ids), digest)
    want = brute.benchmark_hits(rows, items)
    assert got == want
    clean = {i for i, w in want.items() if not w[1]}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == clean
    cut = decontamination.cut_contaminated(docs, benchmark)
    assert cut.columns == docs.columns
    for r in cut.collect():
        assert r.text == texts[r.doc_id] if r.doc_id in clean else want[r.doc_id][0] - want[r.doc_id][1] == brute.benchmark_hits([(0, r.text)], [])[0][0]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_share_of_documents_that_makes_a_short_line_common(spark):
    texts = [f"share this\nown line {i}" if i < 3 else f"own line {i}" for i in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for share, removed in ((0.0, {1, 2}), (0.2, {1, 2}), (0.4, set())):  # two words: half the share of 20 documents
        left = line_dedup.dedup_lines(table, min_docs=3, common_share=share)
        assert {r.doc_id for r in left.where("n_removed > 0").collect()} == removed


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_large_benchmark(spark, broadcast):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=600))) for i in range(200)] + [(900, "just three words")]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(60)]
    for i, (item, text) in enumerate(items[:20]):  # passages of 8 to 27 words, and their near misses
        passage = text.split()[i : 2 * i + 8]
        rows.append((100 + i, f"{rows[i][1]} {' '.join(passage)} {rows[i + 20][1]} just three words"))
        rows.append((200 + i, " ".join([*passage[:9], "other", *passage[9:18]])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        hits = decontamination.scan_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    got = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), len(r.item_ids)) for r in hits}
    assert got == {i: w[:3] for i, w in brute.benchmark_hits(rows, items).items()}
    assert sum(hit > 3 for _, hit, _ in got.values()) == 18


def test_benchmark_passage_in_greek_capitals(spark):
    # A capital sigma has two small forms, and what follows it decides.
    table = spark.createDataFrame([(1, "ΟΣ.Α ΒΓ"), (2, "ΟΣ.Β ΑΓ")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "ΟΣ Α ΒΓ")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.drop_contaminated(table, benchmark).collect()] == [2]


# Made-up personal data, most of it malformed on purpose.
PERSONAL = [
    "a@b.c%d@e.f, @x.y a@b a..b@c-d.e.f. x@@y.z",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 01.002.3.4 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 0000000000000000 79927398713",
    "+1 (017) 555-7713 ++49.30.123456 +1 2 +123456789012345678",
    "é" * 50 + "ü@b.co +49 30 1234567",
    "7" * 3000 + " " + "q" * 3000 + "@",
    None,
]


def test_personal_data_patterns(spark, empty):
    rng = random.Random(8)
    noise = ["".join(rng.choices("19.@+-( )ab%é", k=60)) for _ in range(400)]
    for text in PERSONAL + noise:
        assert personal_data.pattern_spans(text or "") == brute.personal(text)
    assert personal_data.find_personal_data(empty).count() == 0


def test_secrets_are_learned_from_votes(spark):
    # Made-up keys next to made-up checksums.
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    rows = [(i, f'walk the token = "{key()}" home', "s") for i in range(30)]
    rows += [(100 + i, f"see the page at river/{'stone-' * 3}{i}-walk today", "p") for i in range(30)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string"))
    got = {r.doc_id: len(r.added) for r in found.collect()}
    assert all(got[i] == 1 for i in range(30)) and not any(got[100 + i] for i in range(30))


def test_short_secrets_and_contacts_are_voted_on(spark):
    # Made-up people, numbers and passwords; the last texts hold nothing personal.
    texts = {
        "the password: Summer2024! works": "secret Summer2024!", "pwd=hunter2, then": "secret hunter2",
        "call 030 555 0199 today": "phone 030 555 0199", "ask Dr. Ada Example about it": "name Ada Example",
        "she lives at 42 Stone River Road now": "address 42 Stone River Road",
        "password: required": None, "see id 123456789 there": None, "on 2024-01-02 we walk": None,
    }
    rng = random.Random(4)
    rows = [*enumerate(texts), *((100 + i, f'token = "{rng.randbytes(20).hex()}"') for i in range(30))]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r.doc_id: [f"{s.kind} {dict(rows)[r.doc_id][s.start:s.end]}" for s in r.added] for r in found}
    assert {t: got[i] for i, t in enumerate(texts)} == {t: [w] if w else [] for t, w in texts.items()}
    assert all(len(got[100 + i]) == 1 for i in range(30))


def test_quality_statistics_and_classifier(spark, docs, rows, empty):
    for _, text in rows:
        assert quality_rules.text_statistics(text) == brute.statistics(text)
    rng = random.Random(6)
    good = [(i, " ".join(rng.choices(WORDS, k=40))) for i in range(150)]
    bad = [(1000 + i, " ".join(w + "###" for w in rng.choices(WORDS, k=40))) for i in range(150)]
    corpus = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = corpus.where("doc_id % 3 > 0").selectExpr("doc_id", "if(doc_id < 1000, 1, 0) as quality", "0 as toxic")
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge_quality(corpus, labels).collect()}
    held_out = [i for i in verdicts if i % 3 == 0]
    right = sum(verdicts[i] == (i < 1000) for i in held_out)
    assert right >= 0.95 * len(held_out)
    kept = quality_rules.drop_low_quality(corpus, labels)
    assert {r.doc_id for r in kept.collect()} == {i for i, k in verdicts.items() if k}
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed and r.probability is None for r in unlabelled)
    assert quality_rules.judge_quality(empty, labels).count() == 0


@pytest.mark.parametrize("good, bad", [(300, 30), (30, 300), (60, 15)])
def test_quality_probability_follows_the_class_shares(spark, good, bad):
    # Equal texts tell nothing, so only the shares are left; the sample takes up to 100 of a class.
    corpus = spark.range(good + bad).selectExpr("id as doc_id", "'stone river lamp' as text")
    labels = corpus.selectExpr("doc_id", f"if(doc_id < {good}, 1, 0) as quality")
    model = quality_rules.train_quality_model(corpus, labels, train_rows=50)
    assert model.probability("stone river lamp") == pytest.approx(good / (good + bad), abs=0.005)


def test_importance_sampling_prefers_the_target(spark, empty):
    rng = random.Random(7)
    make = lambda words, n, at: [(at + i, " ".join(rng.choices(words, k=60))) for i in range(n)]
    rows = make(WORDS, 200, 0) + make(["buy", "now", "cheap", "pills"], 200, 1000) + [(5000, None), (5001, "")]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    target = corpus.where("doc_id < 50").select("doc_id")
    out = importance_sampling.resample(corpus, target, 0.5).collect()
    assert sum(r.kept for r in out) == 201
    assert sum(r.kept for r in out if r.doc_id < 1000) >= 195
    assert {r.log_weight for r in out if r.doc_id >= 5000} == {0.0}
    assert importance_sampling.resample(empty, target, 0.5).count() == 0


def test_every_target_document_counts(spark):
    corpus = spark.range(60_000).selectExpr("id as doc_id", "concat('w', id % 50) as text")
    weights = importance_sampling.importance_weights(corpus, corpus.select("doc_id"))
    assert weights.where("log_weight <> 0").count() == 0


def test_top_k_is_exact_with_ties(spark):
    table = spark.range(20000).selectExpr("id as doc_id", "cast(id % 7 as double) as score").cache()
    ranked = sorted((-(i % 7), i) for i in range(20000))
    for k in (0, 1, 2857, 9999, 20000):
        top = table.where(importance_sampling.is_in_top(table, k)).collect()
        assert {r.doc_id for r in top} == {i for _, i in ranked[:k]}


def test_importance_weights_equal_plain_python(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 30)))) for i in range(80)] + [(500, None)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    buckets = lambda t: importance_sampling.ngram_buckets(t, 50).tolist()
    count = lambda texts: [1 + sum(buckets(t).count(b) for t in texts) for b in range(50)]
    target, every = count([t for i, t in rows if i < 20]), count([t for _, t in rows])
    ratio = [math.log(a / sum(target)) - math.log(b / sum(every)) for a, b in zip(target, every)]
    got = dict(map(tuple, importance_sampling.importance_weights(corpus, corpus.where("doc_id < 20"), 50).collect()))
    assert got == pytest.approx({i: sum(ratio[b] for b in buckets(t)) for i, t in rows})


def test_spans_are_listed_by_kind_then_start(spark, tmp_path):
    """Made-up keys and numbers; the spans that votes add take their kind's place among the others."""
    rng = random.Random(5)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    text = lambda: f'token = "{key()}" call 555-0142-{rng.randint(100, 999)} or +44 20 7946 0{rng.randint(100, 999)} a{rng.randint(1, 9)}@b.org token = "{key()}"'
    rows = [(i, text()) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.personal_data_spans(spark, str(tmp_path)).collect():
        spans = [s.split(":") for s in row.spans.split(",")]
        order = ["email", "ip", "card", "phone", "secret", "name", "address"]
        assert spans == sorted(spans, key=lambda s: (order.index(s[0]), int(s[1])))
        assert {"email", "phone", "secret"} <= {s[0] for s in spans}
