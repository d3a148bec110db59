"""Token alignment against a plain statement with the tokenizers' own libraries, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from collegeflow.llm import token_alignment as alignment

# Made-up texts: control strings, odd blanks, several scripts, a private-use blank sign.
ODD = [None, "", " ", "a", "</s>[INST] ok <|endoftext|>", "x▁y", " tab\t\n\n  end ", "été 東京 🙂 ﬁ Ωμέγα", "don't 1234567 --- ...", "\x00\x7f", "é"]
WORDS = "river lamp the and of unhappily x-ray naïve 2024 café tokenization , .\n".split(" ")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(WORDS) + " " for _ in range(rng.choice([3, 40, 400]))) for _ in range(40)]
    return [*enumerate(texts), (None, texts[-1]), (7, texts[-1]), (900, "long river " * 30000)]


def _expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    values = alignment._byte_values()

    def spans(ids, contents):
        start, out = 0, []
        for i, c in zip(ids, contents):
            out.append((i, start, start + len(c)))
            start += len(c)
        return out, b"".join(contents)

    documents, holding = [], defaultdict(set)
    for row, (doc_id, text) in enumerate(rows):
        links, groups, a, b = Counter(), [], [], []
        if text:
            a, a_bytes = spans(*zip(*((i, bytes(values[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids)))
            pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            contents = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
            b, b_bytes = spans([i for i, _ in pieces], contents)
            if not a_bytes == b_bytes == f" {text}".encode():
                a, b = [], []
        j = 0
        for i, s, e in a:
            while b[j][2] <= s:
                j += 1
            k = j
            while k < len(b) and b[k][1] < e:
                links[i, b[k][0]] += 1
                k += 1
        start = 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)) if len(a) < 3000 else "")
            start = end
        for pair in links:
            holding[pair].add(row)
        documents.append((doc_id, len(a), len(b), links, groups))
    most = Counter()
    for (i, _), docs in holding.items():
        most[i] = max(most[i], len(docs))
    for doc_id, n_a, n_b, links, groups in documents:
        best = sum(n for p, n in links.items() if len(holding[p]) == most[p[0]])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        total = sum(n * len(holding[p]) for p, n in links.items())
        yield (doc_id, n_a, n_b, len(groups), sum(links.values()), best, total, digest if n_a < 3000 else None)


def test_alignment_equals_plain_python(spark, rows):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, segment string").repartition(4)
    got = [tuple(r) for r in alignment.alignment_scores(docs, alignment.read_tokenizers()).collect()]
    got = [(*r[:7], r[7] if r[1] < 3000 else None) for r in got]
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=order) == sorted(_expected(rows), key=order)


def test_small_segments_and_dense_bitmaps_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in rows if t is None or len(t) < 9000], "doc_id long, text string").coalesce(1)
    files = alignment.read_tokenizers()
    whole = sorted(map(str, alignment.alignment_scores(docs, files).collect()))
    monkeypatch.setattr(alignment, "SEGMENT_POSTINGS", 300)
    monkeypatch.setattr(alignment, "STEP_TOKENS", 900)
    assert sorted(map(str, alignment.alignment_scores(docs, files).collect())) == whole
    positions = b"".join(i.to_bytes(2, "little") for i in range(0, 2 * alignment.DENSE, 2))
    assert len(alignment._bitmap(positions)) == alignment.SEGMENT_DOCS // 8
    assert alignment._positions(alignment._bitmap(positions)).tolist() == list(range(0, 2 * alignment.DENSE, 2))


def test_groups_as_text_and_empty_table(spark):
    files = alignment.read_tokenizers()
    docs = spark.createDataFrame([(1, "unhappily"), (2, None)], "doc_id long, text string")
    groups = dict(alignment.token_groups(docs, files).collect())
    digests = {r.doc_id: r.groups_sha256 for r in alignment.alignment_scores(docs, files).collect()}
    assert groups[2] == digests[2] == "" and hashlib.sha256(groups[1].encode()).hexdigest() == digests[1]
    assert alignment.alignment_scores(docs.limit(0), files).count() == 0
