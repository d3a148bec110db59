"""URL filter, chat format, source mixing and the pipeline, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collegeflow.llm import chat_format, decontamination, line_dedup, simhash_dedup, source_mixing, url_filter
from tests.conftest import data_dir


def test_stated_url_rules(spark):
    cases = {
        "https://a.ORG/x": ("a.org", "/x", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://w.example.org/es/1?q": ("w.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://y.com/de/a://b.org/": ("y.com", "/de/a://b.org/", "com/de/", "block"),
        "http://shop.com/fr/#/de/": ("shop.com", "/fr/", "com/fr/", "allow"),
        "no scheme.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, quality int, toxic int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, labels).collect()}
    assert got == dict(enumerate(cases.values()))


def test_mined_url_rules(spark):
    # Made-up pages: one host is bad only below /promo, another is always good.
    urls = [f"http://s{i % 3}.shop.net/{'promo' if i % 2 else 'help'}/{i}" for i in range(120)]
    urls += [f"http://news.net/promo/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.where("page_id % 5 > 0").select(
        "page_id", F.when(F.col("url").rlike("shop.net/promo"), 0).otherwise(1).alias("quality"), F.lit(None).cast("int").alias("toxic")
    )
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labels).collect()}
    assert got == {i: "block" if "shop.net/promo" in u else "allow" for i, u in enumerate(urls)}


def test_labels_belong_to_the_document_in_the_url(spark):
    urls = ["http://a.net/en/7?page=2", "http://a.net/en/8.html", "http://a.net/en/7/#top", "http://a.net/en/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(0, 1, 0), (7, 0, 0), (8, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.page_id, r.quality, r.toxic) for r in url_filter.page_labels(pages, labels).collect()}
    assert got == {(0, 0, 0), (1, 1, 1), (2, 0, 0)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<", "[", "\\", "/", "S", "[ROLE]", "[TEXT]", "é\n", "]"])).map("".join),
       st.sampled_from(["user", "assistant", "system", "", "tool", "[TEXT]"]))
def test_turns_read_back_exactly(text, role):
    segments = chat_format.turn_segments(role, text)
    assert chat_format.read_turn("".join(t for t, _ in segments)) == (role, text)
    body = segments[1][0]
    assert not any(c in body for c in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def test_conversations(spark):
    # Made-up chat turns, with nulls, a repeated row and turns out of order.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None), (2, 1, None, "x"), (3, 0, "user", "u"), (3, 0, "user", "u")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.conversation_digests(table).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[1].turns_sha256, got[1].loss_sha256, got[1].loss_chars) == (digest("user\na\nassistant\nb\n"), digest("b"), 1)
    assert (got[2].turns_sha256, got[2].n_turns, got[2].loss_chars) == (digest("assistant\n\n\nx\n"), 2, 0)
    assert {i: r.in_order for i, r in got.items()} == {1: True, 2: False, 3: False}
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def test_target_levels(spark):
    sizes = {None: 50, "a": 100, "b": 1000, "c": 10}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_mixing.source_targets(frame).collect()}
    weights = {"a": 3, "b": 1, "c": 2, None: 3}  # in code-point order, null last
    open_, left, want = dict(weights), 1.5 * sum(sizes.values()), {}
    while True:  # share out, fix what is over its limit, share the rest again
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            want |= share
            break
        for s in over:
            want[s] = 2 * sizes[s]
            left -= want[s]
            del open_[s]
    assert got == pytest.approx(want)


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (i % 40), None if i % 9 == 0 else f"s{i % 3}", "clash") for i in range(3000)] + [(9999, None, "s1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    drawn = source_mixing.sample_copies(docs).collect()
    assert len(drawn) == len(rows) and max(r.copies for r in drawn) <= 2
    for source in {r.source for r in drawn}:
        own = [r for r in drawn if r.source == source]
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, rel=0.02)
    mixture = source_mixing.mix_documents(docs)
    assert mixture.count() == sum(r.copies for r in drawn)
    assert source_mixing.sample_copies(docs.limit(0)).count() == 0


def test_pipeline_keeps_the_document_columns(spark):
    import corpus_pipeline
    from collegeflow.llm.common import materialise, read_table

    folder = data_dir("odd")
    docs = first = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, materialise(stage(spark, docs, folder), "test-stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema == first.schema, name
            assert 0.8 * before.count() < docs.count() <= before.count()
    assert docs.select("doc_id").distinct().join(first, "doc_id", "left_anti").count() == 0


def test_deep_shared_paths_are_one_item(spark):
    """Made-up pages under one path of 30 parts, half of them bad by another token."""
    deep = "/".join(f"part{i}x" for i in range(30))
    urls = [f"http://a.net/{deep}/{'spam' if i % 2 else 'text'}/{i}" for i in range(100)] + [f"http://a.net/{deep}", "http://a.net/spam", "http://b.net/text"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = pages.where("page_id < 100").select("page_id", F.expr("int(page_id % 2 = 0)").alias("quality"), F.lit(0).alias("toxic"))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labels).collect()}
    assert got == {i: "block" if "spam" in u else "allow" for i, u in enumerate(urls)}


def test_mined_rules_equal_all_token_sets(spark):
    """A page is blocked if and only if it holds a token set that predicts bad pages; all sets are tried."""
    rng = random.Random(12)
    urls = ["http://" + ".".join(rng.sample(["x", "y", "net"], 2)) + "/" + "/".join(rng.sample("abcdef", rng.randint(1, 4))) for _ in range(300)]
    bad = [rng.random() < (0.9 if "a" in u[9:] and "b" in u[9:] else 0.3) for u in urls]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(not b), None) for i, b in enumerate(bad)], "page_id long, quality int, toxic int")
    host, path = url_filter.url_parts(F.col("url"))
    tokens = [frozenset(r[0]) for r in pages.orderBy("page_id").select(url_filter.url_tokens(host, path)).collect()]
    sets = {frozenset(s) for t in tokens for n in range(1, len(t) + 1) for s in itertools.combinations(sorted(t), n)}
    rules = []
    for s in sets:
        fits = [b for t, b in zip(tokens, bad) if s <= t]
        if sum(fits) >= 15 and sum(fits) >= 0.7 * len(fits):
            rules.append(s)
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, labels, min_pages=15).collect()}
    assert got == {i: "block" if any(s <= t for s in rules) else "allow" for i, t in enumerate(tokens)}
    assert 0 < sum(v == "block" for v in got.values()) < 300


def test_input_columns_keep_their_names_and_values(spark):
    """Columns called like those that the operators add on the way, and rows without an id."""
    names = ["_row", "_key", "_doc_id", "_later", "_new", "_copies"]
    line = "a line of more than ten words that both of the texts hold here"
    rows = [(1, f"first text\n{line}", "s"), (2, f"second text\n{line}", "s"), (None, f"third text\n{line}", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", *[F.concat(F.lit(n), "text").alias(n) for n in names])
    benchmark = spark.createDataFrame([("q", "words that none of the texts hold")], "item_id string, text string")
    before = {r.doc_id: tuple(r[n] for n in names) for r in docs.collect()}
    results = [
        simhash_dedup.drop_near_duplicates(docs, max_bits=1),
        decontamination.drop_contaminated(docs, benchmark),
        line_dedup.dedup_lines(docs),
        source_mixing.mix_documents(docs),
    ]
    for out in results:
        assert out.columns[: len(docs.columns)] == docs.columns
        got = {r.doc_id: tuple(r[n] for n in names) for r in out.collect()}
        assert got and got.items() <= before.items()
    assert {r.doc_id: r.n_removed for r in results[2].collect()} == {1: 0, 2: 1, None: 0}


def test_quality_classifier_is_learned_in_few_tasks(spark, monkeypatch):
    """Made-up texts in many partitions; every task of the fit returns a gradient for all features."""
    from collegeflow.llm import quality_rules

    tasks, fit = [], quality_rules.LogisticRegression.fit
    monkeypatch.setattr(quality_rules.LogisticRegression, "fit", lambda self, rows: tasks.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    docs = spark.range(40).selectExpr("id AS doc_id", "concat(if(id % 2 = 0, 'clear prose ', 'buy now '), id) AS text").repartition(16)
    labels = spark.range(40).selectExpr("id AS doc_id", "cast(id % 2 = 0 AS int) AS quality")
    monkeypatch.setattr(quality_rules, "materialise", lambda rows, purpose: rows.repartition(8))
    assert quality_rules.train_quality_model(docs, labels) is not None
    assert tasks[0] == 2


def test_quality_calibration_reads_stored_scores(spark, monkeypatch):
    """Made-up texts; steps of the calibration that score texts would each send the classifier to their tasks."""
    from collegeflow.llm import quality_rules

    plans, fit = [], quality_rules.LogisticRegression.fit
    plan = lambda rows: rows._jdf.queryExecution().analyzed().toString()
    monkeypatch.setattr(quality_rules.LogisticRegression, "fit", lambda self, rows: plans.append(plan(rows)) or fit(self, rows))
    docs = spark.range(40).selectExpr("id AS doc_id", "concat(if(id % 2 = 0, 'clear prose ', 'buy now '), id) AS text")
    labels = spark.range(40).selectExpr("id AS doc_id", "cast(id % 2 = 0 AS int) AS quality")
    assert quality_rules.train_quality_model(docs, labels) is not None
    assert len(plans) == 2 and "rawPrediction" not in plans[1]


def test_quality_classifier_takes_few_jobs(spark, monkeypatch):
    """Made-up texts; a job for every step would send all weights from Spark's driver and all slopes back."""
    from collegeflow.llm import quality_rules

    context, jobs, fit = spark.sparkContext, [], quality_rules.LogisticRegression.fit

    def counted(self, rows):
        context.setJobGroup(f"quality-fit-{len(jobs)}", "")
        fitted = fit(self, rows)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"quality-fit-{len(jobs)}")))
        return fitted

    monkeypatch.setattr(quality_rules.LogisticRegression, "fit", counted)
    docs = spark.range(40).selectExpr("id AS doc_id", "concat(if(id % 2 = 0, 'clear prose ', 'buy now '), id) AS text")
    labels = spark.range(40).selectExpr("id AS doc_id", "cast(id % 2 = 0 AS int) AS quality")
    try:
        assert quality_rules.train_quality_model(docs, labels) is not None
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 1 <= jobs[0] <= 3


def test_sample_regression_equals_sparks(spark):
    """Sparse rows, some without a feature, one feature constant and one never seen."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    from collegeflow.llm.sample_regression import SampleLogisticRegression

    drawn = np.random.default_rng(5)
    rows = []
    for i in range(300):
        values = {j: float(drawn.random() + (i % 3 == 0) * (j < 4)) for j in range(20) if drawn.random() < 0.3}
        rows.append((float(i % 3 == 0), Vectors.sparse(22, values | {20: 0.1})))
    rows[7] = (1.0, Vectors.sparse(22, {20: 0.1}))
    for sample in (rows, [*rows, (0.0, Vectors.sparse(22, {}))]):
        table = spark.createDataFrame(sample, ["label", "features"])
        ours = SampleLogisticRegression(maxIter=60, regParam=1e-5).fit(table)
        theirs = LogisticRegression(maxIter=60, regParam=1e-5, standardization=False).fit(table)
        assert np.allclose(ours.weights, theirs.coefficients.toArray(), rtol=1e-4, atol=1e-4)
        assert abs(ours.intercept - theirs.intercept) < 1e-3
