"""Which tokens of two tokenizers cover the same text, and how common each pairing is in a corpus.

Both tokenizers cut the same bytes. Wherever both end a token, a *group* ends; wherever at least one
does, a stretch of bytes ends that belongs to exactly one token of each, which is a *link* of the two.
A pair of token ids is as common as the number of documents that hold it linked.

Pairs are counted with an inverted index. Documents are numbered within segments, and a segment
has one row for each pair: bitmaps of its documents, one for every binary digit of how often the
document holds the pair. All of them OR-ed are the documents with the pair, and the bits set in
that are counted. A bitmap with few bits is stored as their positions. So a pair that every document
holds is one row for each segment, and the scores of a pair travel back along the same bitmaps.

Defined cases: null and empty texts, and texts that a tokenizer doesn't give back byte for byte, have
no tokens. Rows count one by one, also where they repeat a ``doc_id`` or have none. Extra columns are
ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A segment ends at this many documents, which 16-bit positions can number, or postings.
SEGMENT_DOCS, SEGMENT_POSTINGS = 1 << 16, 1 << 22
#: Tokens aligned in one vectorised step; a longer text is in a step of its own.
STEP_TOKENS = 1 << 21
#: From this many bits on, a bitmap is stored as such (8 KB) and not as 16-bit positions.
DENSE = SEGMENT_DOCS // 16

INDEX_SCHEMA = pa.schema(
    {
        **dict(segment=pa.int64(), place=pa.int32(), doc_id=pa.int64()),
        **dict(n_a=pa.int64(), n_b=pa.int64(), n_groups=pa.int64(), n_links=pa.int64(), groups_sha256=pa.string()),
        **dict(pair=pa.int64(), n_docs=pa.int64(), planes=pa.list_(pa.binary())),
    }
)


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others are numbered from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, built from the contents of their files."""

    def __init__(self, byte_vocabulary: bytes, piece_model: bytes) -> None:
        stored, values = json.loads(byte_vocabulary), _byte_values()
        special = {t["content"] for t in stored["added_tokens"]}
        ranks = {bytes(values[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.pieces = [self._piece(i) for i in range(self.second.get_piece_size())]
        self.first_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_size[list(ranks.values())] = [len(t) for t in ranks]
        self.second_size = np.array([len(p) for p in self.pieces])
        n = len(self.first_size)
        self.marks = [f"{i}{end}" for i in range(n) for end in ",|"] + [f"{i}{end}" for i in range(len(self.pieces)) for end in ",;"]

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str | None) -> tuple[np.ndarray, list[int]] | None:
        """Token ids of the text behind a blank, or None if it has no tokens."""
        if not text:
            return None
        second = self.second.encode(text)
        if b"".join(map(self.pieces.__getitem__, second)) != b" " + text.encode():
            return None
        return np.asarray(self.first.encode_ordinary(" " + text), np.int64), second


def align(tokenizers: TokenizerPair, encoded: list) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Align documents that have tokens.

    Returns for each its numbers of tokens, groups and links and the text of its groups; and for
    every link the document's index and the pair ``first id * size of the second vocabulary + second id``.
    """
    a = np.concatenate([e[0] for e in encoded])
    b = np.concatenate([np.asarray(e[1], np.int64) for e in encoded])
    a_end, b_end = np.cumsum(tokenizers.first_size[a]) - 1, np.cumsum(tokenizers.second_size[b]) - 1
    ends = np.zeros((2, a_end[-1] + 1), bool)
    ends[0, a_end], ends[1, b_end] = True, True
    a_upto, b_upto = np.cumsum(ends[0], dtype=np.int64), np.cumsum(ends[1], dtype=np.int64)
    link_end, group_end = np.flatnonzero(ends[0] | ends[1]), np.flatnonzero(ends[0] & ends[1])
    a_link, b_link = a_upto[link_end] - ends[0, link_end], b_upto[link_end] - ends[1, link_end]

    counts = np.array([(len(e[0]), len(e[1])) for e in encoded])
    last = a_end[np.cumsum(counts[:, 0]) - 1]  # a document's last byte
    doc_of_link = np.searchsorted(last, link_end)
    groups = np.diff(np.searchsorted(group_end, last, "right"), prepend=0)
    links = np.diff(np.searchsorted(link_end, last, "right"), prepend=0)

    # Groups as text: the group's tokens of the first kind, then those of the second.
    b_before = np.concatenate(([0], b_upto[group_end]))[np.searchsorted(group_end, a_end)]
    a_before = a_upto[group_end][np.searchsorted(group_end, b_end)]
    marks = np.empty(len(a) + len(b), np.int64)
    marks[np.arange(len(a)) + b_before] = 2 * a + ends[1, a_end]
    marks[np.arange(len(b)) + a_before] = 2 * (len(tokenizers.first_size) + b) + ends[0, b_end]
    stops = np.cumsum(counts.sum(axis=1)).tolist()
    texts = ["".join(map(tokenizers.marks.__getitem__, marks[i:j].tolist()))[:-1] for i, j in zip([0, *stops], stops)]
    rows = list(zip(counts[:, 0].tolist(), counts[:, 1].tolist(), groups.tolist(), links.tolist(), texts))
    return rows, doc_of_link, a[a_link] * len(tokenizers.pieces) + b[b_link]


def _steps(tokenizers: TokenizerPair, texts: pa.Array) -> Iterator[list]:
    """The texts' tokens (None: no tokens), cut into lists of bounded size."""
    step, size = [], 0
    for text in texts:
        step.append(tokenizers.encode(text.as_py()))
        size += 0 if step[-1] is None else len(step[-1][0]) + len(step[-1][1])
        if size >= STEP_TOKENS or len(step) == SEGMENT_DOCS:
            yield step
            step, size = [], 0
    if step:
        yield step


def _bitmap(positions: bytes) -> bytes:
    """16-bit positions as they are if there are few, otherwise as a bitmap."""
    if len(positions) < 2 * DENSE:
        return positions
    bits = np.zeros(SEGMENT_DOCS, np.uint8)
    bits[np.frombuffer(positions, np.uint16)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _positions(bitmap: bytes) -> np.ndarray:
    """The bits set in a stored bitmap."""
    if len(bitmap) < 2 * DENSE:
        return np.frombuffer(bitmap, np.uint16)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))


class _Segment:
    """Links of up to ``SEGMENT_DOCS`` documents, turned into one row for each pair."""

    def __init__(self, number: int) -> None:
        self.number, self.docs, self.postings, self.held = number, 0, 0, []

    def add(self, places: np.ndarray, pairs: np.ndarray) -> None:
        keys, times = np.unique(pairs * SEGMENT_DOCS + places, return_counts=True)
        self.held.append((keys, times))
        self.postings += len(keys)

    def rows(self) -> dict[str, list]:
        keys, times = (np.concatenate(x) for x in zip(*self.held))  # a document's links are in one part
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        pairs, places = keys // SEGMENT_DOCS, (keys % SEGMENT_DOCS).astype(np.uint16)
        starts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
        cuts = np.append(starts, len(pairs))
        planes = []
        for digit in range(int(times.max()).bit_length()):
            there = (times >> digit) & 1 == 1
            at = (2 * np.concatenate(([0], np.cumsum(there)))[cuts]).tolist()
            stored = places[there].tobytes()
            planes.append([_bitmap(stored[i:j]) for i, j in zip(at, at[1:])])
        digits = np.frexp(np.maximum.reduceat(times, starts))[1].tolist()
        # The OR of a pair's planes has one bit for each of its postings here.
        return {
            "pair": pairs[starts].tolist(),
            "n_docs": np.diff(cuts).tolist(),
            "planes": [p[:n] for p, n in zip(zip(*planes), digits)],
        }


def _batch(columns: dict[str, list], segment: int) -> pa.RecordBatch:
    """Rows of the index; columns that are not given are null."""
    n = len(next(iter(columns.values())))
    columns = columns | {"segment": [segment] * n}
    arrays = [pa.array(columns.get(f.name, [None] * n), f.type) for f in INDEX_SCHEMA]
    return pa.RecordBatch.from_arrays(arrays, schema=INDEX_SCHEMA)


def _index(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """One row per document (``place`` set) and one per segment and pair (``pair`` set)."""
    sent = docs.sparkSession.sparkContext.broadcast(files)  # a few MB: the size of the vocabularies

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*sent.value)
        segment = _Segment(TaskContext.get().partitionId() << 32)
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for part in _steps(tokenizers, batch.column(1)):
                if segment.docs + len(part) > SEGMENT_DOCS or segment.postings >= SEGMENT_POSTINGS:
                    if segment.held:
                        yield _batch(segment.rows(), segment.number)
                    segment = _Segment(segment.number + 1)
                rows, with_tokens = [(0, 0, 0, 0, "")] * len(part), [i for i, e in enumerate(part) if e is not None]
                if with_tokens:
                    found, doc, pairs = align(tokenizers, [part[i] for i in with_tokens])
                    segment.add(np.array(with_tokens)[doc] + segment.docs, pairs)
                    for i, (*numbers, groups) in zip(with_tokens, found):
                        rows[i] = (*numbers, hashlib.sha256(groups.encode()).hexdigest())
                columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), map(list, zip(*rows))))
                columns["place"] = list(range(segment.docs, segment.docs + len(part)))
                columns["doc_id"] = ids[done : done + len(part)]
                yield _batch(columns, segment.number)
                segment.docs, done = segment.docs + len(part), done + len(part)
        if segment.held:
            yield _batch(segment.rows(), segment.number)

    schema = "segment long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(index, f"{schema}, pair long, n_docs long, planes array<binary>")


def _sum_by_document(postings: DataFrame) -> DataFrame:
    """Send each pair's scores to its documents: ``n_best`` and ``count_sum`` per segment and place.

    ``postings``: ``segment``, ``planes``, ``count`` and ``is_best``. A segment has a bounded number of postings.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, best, total = None, None, None

        def result() -> pa.RecordBatch:
            places = np.flatnonzero(total)
            columns = [np.full(len(places), number), places.astype(np.int32), best[places], total[places]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["segment", "place", "n_best", "count_sum"])

        for batch in rows:
            for segment, planes, count, is_best in zip(*(c.to_pylist() for c in batch.columns)):
                if segment != number:
                    if number is not None:
                        yield result()
                    number, best, total = segment, np.zeros(SEGMENT_DOCS, np.int64), np.zeros(SEGMENT_DOCS, np.int64)
                for digit, bitmap in enumerate(planes):
                    at = _positions(bitmap)
                    total[at] += count << digit
                    if is_best:
                        best[at] += 1 << digit
        if number is not None:
            yield result()

    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = postings.select("segment", "planes", "count", "is_best").repartition(parts, "segment").sortWithinPartitions("segment")
    return dealt.mapInArrow(batches, "segment long, place int, n_best long, count_sum long")


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """Contents of the byte-level vocabulary and the piece model in ``folder`` (default: ``TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (BYTE_VOCABULARY, PIECE_MODEL):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def token_groups(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """``doc_id`` and ``groups`` of every document: ids like ``a1,a2|b1;a3|b2,b3``, empty without tokens."""
    sent = docs.sparkSession.sparkContext.broadcast(files)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = TokenizerPair(*sent.value)
        for batch in rows:
            encoded = (tokenizers.encode(t.as_py()) for t in batch.column(1))
            groups = ["" if e is None else align(tokenizers, [e])[0][0][4] for e in encoded]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(groups, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batches, "doc_id long, groups string")


def pair_counts(postings: DataFrame, second_size: int) -> DataFrame:
    """Per ``pair``, the ``count`` of documents with it, and whether none of its first id has more (``is_best``)."""
    counts = postings.groupBy("pair").agg(F.sum("n_docs").alias("count")).withColumn("first", F.expr(f"pair div {second_size}"))
    best = counts.groupBy("first").agg(F.max("count").alias("most"))  # at most one row per entry of the first vocabulary
    return counts.join(F.broadcast(best), "first").select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))


def alignment_scores(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """How the tokens of every document align, and how common its links are in all ``docs``.

    ``n_best``: links whose count is the highest of their first id, ties included; ``count_sum``: the
    counts of all links; ``groups_sha256``: the digest of the text that :func:`token_groups` returns,
    empty without tokens.
    """
    index = materialise(_index(docs, files), "token-pairs")
    postings = index.where("pair is not null")
    second_size = sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    sums = _sum_by_document(postings.join(pair_counts(postings, second_size), "pair"))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    rows = index.where("place is not null").select("segment", "place", "doc_id", *counts, "groups_sha256")
    scores = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.join(sums, ["segment", "place"], "left").select("doc_id", *counts, *scores, "groups_sha256")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of two public tokenizers over all ``documents``."""
    return alignment_scores(read_table(spark, data_dir, "documents"), read_tokenizers())
