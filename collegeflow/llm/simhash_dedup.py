"""Near copies by SimHash: 64-bit fingerprints of word shingles, linked at a small Hamming distance.

Two fingerprints that differ in at most ``max_bits`` bits agree in all bits of at least one of
``max_bits + 1`` blocks. For each block the fingerprints are rotated so that it comes first; the
fingerprints that share it are the leaves below one node of a binary trie, and each such node is
joined with itself by walking down pairs of nodes together. A pair whose paths differ in more
than ``max_bits`` bits is dropped with everything below it.

Defined cases: null and empty texts have no shingle and get fingerprint zero; they link like any
other. One row of each group is kept, also where rows repeat a ``doc_id`` or have none. Extra columns are ignored by the operator.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import connected_components, materialise, read_table, reserves

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Pairs of trie nodes with at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 1024
#: Fingerprint pairs compared in one vectorised step, and shingles hashed in one.
STEP = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit integer.

    A-Z are lower-cased; each run of ``shingle_words`` words, joined by blanks, is hashed (a
    shorter text is one shingle). A bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span], ends[span:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for i in range(0, len(starts), STEP):
        pairs = zip(starts[i : i + STEP].tolist(), ends[i : i + STEP].tolist())
        hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in pairs]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(batches, "doc_id long, fingerprint long")


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of ``i`` and ``j`` in a forest that maps each entry to its smallest member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up


def trie_links(node: np.ndarray, keys: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Join every trie node with itself; return for each key the smallest index it is linked to.

    ``keys`` (uint64) are sorted within runs of equal ``node``, whose members share their first
    ``depth`` bits. All runs walk down together, one bit at a time.
    """
    n = len(keys)
    root = np.arange(n)
    cuts = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1], [True])))
    a0, a1 = cuts[:-1], cuts[1:]
    b0, b1, errors = a0, a1, np.zeros(len(a0), np.int64)
    for bit in range(depth, 65):
        size = (a1 - a0) * (b1 - b0)
        small = (size <= LEAF_PAIRS) | (bit == 64)
        root = _compare(keys, root, a0[small], a1[small], b0[small], b1[small], max_bits)
        a0, a1, b0, b1, errors = (x[~small] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            break
        ones = np.concatenate(([0], np.cumsum((keys >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # a node paired with itself has one mixed pair of children, not two
        children = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, errors + 1)]
        children.append(tuple(x[other] for x in (am, a1, b0, bm, errors + 1)))
        a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*children))
        alive = (a1 > a0) & (b1 > b0) & (errors <= max_bits)
        a0, a1, b0, b1, errors = (x[alive] for x in (a0, a1, b0, b1, errors))
    return root


def _compare(keys, root, a0, a1, b0, b1, max_bits) -> np.ndarray:
    """Compare all keys of the paired ranges and merge those at most ``max_bits`` apart."""
    width = b1 - b0
    pairs = (a1 - a0) * width
    total = np.cumsum(pairs)
    start = 0
    while start < len(pairs):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + STEP, "right")))
        count = pairs[start:stop]
        which = np.repeat(np.arange(start, stop), count)
        at = np.arange(count.sum()) - np.repeat(total[start:stop] - count - done, count)
        i, j = a0[which] + at // width[which], b0[which] + at % width[which]
        near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= max_bits)
        root = _merge(root, i[near], j[near])
        start = stop
    return root


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    ``prints``: ``node`` (long) and distinct ``fingerprint``. Each trie node yields a spanning
    forest of its links, never all pairs of a group.
    """
    edges = np.linspace(0, 64, max_bits + 2).round().astype(int)
    blocks = [(int(lo), int(hi - lo)) for lo, hi in zip(edges[:-1], edges[1:])]
    depth = min(width for _, width in blocks)
    turned = [
        F.col("fingerprint")
        if lo == 0
        else F.shiftleft("fingerprint", lo).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - lo))
        for lo, _ in blocks
    ]
    nodes = prints.select("node", F.posexplode(F.array(*turned)).alias("block", "key")).withColumn(
        "trie_node", F.shiftrightunsigned("key", 64 - depth) * len(blocks) + F.col("block")
    )

    def join(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in rows if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        ids, trie, keys = (table.column(c).to_numpy() for c in ("node", "trie_node", "key"))
        keys = keys.view(np.uint64)
        order = np.lexsort((keys, trie))
        ids, root = ids[order], trie_links(trie[order], keys[order], depth, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return nodes.repartition(parts, "trie_node").mapInArrow(join, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    The component is the set of documents reachable over links; its id is its smallest ``doc_id``.
    """
    prints = materialise(with_fingerprints(docs, shingle_words), "fingerprints")
    groups = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-groups")
    components = connected_components(fingerprint_links(groups.where("node is not null"), max_bits))
    groups = groups.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


@reserves("_row")
def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one with the smallest ``doc_id``, null only if all are.

    Rows are numbered and written first, since only stored numbers stay the same when read again.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
