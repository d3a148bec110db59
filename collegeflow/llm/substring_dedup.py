"""Remove long byte strings that a document with a smaller ``doc_id`` already has.

A full suffix array holds every position of the corpus. This one is sparse: it holds only suffixes
that can start a comparison. Of the 16-byte tokens inside a ``length``-byte window, the one with the
smallest hash is the window's anchor, so equal windows in different documents have equal anchors.
Neighbouring windows mostly share their anchor; they form a segment, one entry for about 18 bytes.

1. Entries are range-partitioned by their leading token with sampled splitters, and each
   bucket is sorted by token, then by what surrounds it, then by document. Equal neighbours are repeated segments.
   Buckets are read as a stream that carries two entries, so a token that many documents share
   needs no memory.
2. Entries with equal tokens in different surroundings may still share single windows. Only for
   these is text fetched, sorted by token, and compared window by window.

Defined cases: null and empty texts have no bytes; strings are judged on the input, never on what
other removals leave; a text that repeats itself loses nothing; rows that repeat a ``doc_id`` lose
the same strings; a row without ``doc_id`` is neither earlier nor later than others, so it stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table

LENGTH = 50
TOKEN = 16
_ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)]


def segments(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor token (hash), hash of the segment's bytes, first window and number of windows, per segment."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    word = np.ndarray(len(text) - 7, "<u8", text, 0, (1,))  # the eight bytes from every position on
    token = word[:-8] * _ODD[0] + word[8:] * _ODD[1]
    token ^= token >> np.uint64(32)
    token *= _ODD[2]
    least, span, width = token, 1, length - TOKEN + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(np.append(start, len(least)))
    if count.max() > width:  # a repeating text keeps its anchor token; cut its long segments
        parts = -(-count // width)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, count = np.repeat(start, parts) + part * width, np.minimum(np.repeat(count, parts) - part * width, width)
    end = start + count + length - 9  # of the last eight bytes
    inside = count.astype(np.uint64)
    for step in range(0, (length + width) // 2 + 8, 8):  # from both ends, so that every byte counts
        for at in (np.minimum(start + step, end), np.maximum(end - step, start)):
            inside = (inside ^ word[at]) * _ODD[0]
            inside ^= inside >> np.uint64(29)
    return least[start].view(np.int64), (inside * _ODD[2]).view(np.int64), start, count


def _entries(docs: DataFrame, length: int) -> DataFrame:
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [segments(t.as_py(), length)[:2] for t in batch.column(1)]
            ids = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            columns = [pa.array(np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)])) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(0).take(ids)], ["token", "segment", "doc_id"])

    return docs.mapInArrow(read, "token long, segment long, doc_id long")


def _neighbours(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted entries: segments an earlier document has (``repeated``), and those to look into."""
    held = np.zeros((3, 0), np.int64)
    for batch in rows:
        if not batch.num_rows:
            continue
        token, segment, doc = all_ = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
        new_token = np.concatenate(([True], token[1:] != token[:-1]))
        new_segment = new_token | np.concatenate(([True], segment[1:] != segment[:-1]))
        group, own = np.cumsum(new_token) - 1, np.flatnonzero(new_segment)
        repeated = doc > doc[own][np.cumsum(new_segment) - 1]
        mixed = new_segment & (np.bincount(group[own])[group] > 1)
        told = np.flatnonzero(repeated | mixed)
        # The first entries of the last token and of its last segment decide on what follows.
        held = all_[:, np.unique([np.flatnonzero(new_token)[-1], own[-1]])]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[told]), pa.array(segment[told]), pa.array(repeated[told])], ["doc_id", "segment", "repeated"]
        )


def _mixed_segments(length: int):
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc, text, mixed in zip(batch.column(0), batch.column(1), batch.column(3)):
                if mixed.as_py():
                    text = text.as_py()
                    token, segment, start, count = segments(text, length)
                    for i in np.flatnonzero(np.isin(segment, mixed.values.to_numpy())).tolist():
                        a = int(start[i])
                        out.append((int(token[i]), doc.as_py(), a, text[a : a + int(count[i]) + length - 1]))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["token", "doc_id", "start", "bytes"])

    return read


def _shared_windows(length: int):
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first = None, {}
        for batch in rows:
            docs, starts = [], []
            for token, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if token != current:
                    current, first = token, {}
                for i in range(len(text) - length + 1):
                    if first.setdefault(text[i : i + length], doc) < doc:
                        docs.append(doc)
                        starts.append(start + i)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int64())], ["doc_id", "start"])

    return read


def _cut(length: int):
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, repeated, windows in zip(batch.column(1), batch.column(2), batch.column(4)):
                text = text.as_py()
                change = np.zeros(len(text) + 1, np.int64)
                if repeated.as_py():
                    _, segment, start, count = segments(text, length)
                    gone = np.isin(segment, repeated.values.to_numpy())
                    np.add.at(change, start[gone], 1)
                    np.add.at(change, start[gone] + count[gone] + length - 1, -1)
                if windows.as_py():
                    starts = windows.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                removed = np.cumsum(change[:-1]) > 0
                left = np.frombuffer(text, np.uint8)[~removed].tobytes() if removed.any() else text
                spans = int((np.diff(removed.astype(np.int8), prepend=0) == 1).sum())
                out.append((len(text), len(text) - len(left), spans, left))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (*[pa.int64()] * 3, pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return read


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the bytes left)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    order = ["token", "segment", "doc_id"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = _entries(docs.where("doc_id is not null"), length).repartitionByRange(parts, "token").sortWithinPartitions(*order)
    told = buckets.mapInArrow(_neighbours, "doc_id long, segment long, repeated boolean").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("repeated"), F.col("segment"))).alias("repeated"),
        F.collect_set(F.when(~F.col("repeated"), F.col("segment"))).alias("mixed"),
    )
    told = materialise(told, "repeated-segments")
    both = docs.join(told.hint("shuffle_hash"), "doc_id", "left")
    mixed = both.mapInArrow(_mixed_segments(length), "token long, doc_id long, start long, bytes binary")
    windows = (
        mixed.repartition(parts, "token").sortWithinPartitions("token", "doc_id")
        .mapInArrow(_shared_windows(length), "doc_id long, start long")
        .groupBy("doc_id").agg(F.collect_set("start").alias("windows"))
    )
    return both.join(windows.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from each of the ``documents``, and the digest of what is left."""
    left = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
