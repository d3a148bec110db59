"""Near copies by MinHash: documents whose sets of word shingles overlap by a given share.

*Sketch.* One hash of each shingle serves all bins of a document (one-permutation hashing): the
hash range is cut into ``BINS`` bins, and each keeps its smallest hash. An empty bin copies that
of another, found by trying bins in an order of its own that is the same for all documents (optimal
densification). Two documents agree in a bin with a chance equal to the similarity of their sets.

*Candidates.* ``BAND`` bins together are a band; documents with an equal band share a bucket. At a
similarity of 0.85, two documents share none of the 42 buckets with a chance of about 2 in 10^9.

*Links.* A bucket's members are not paired with each other but with one of them, as a star. Full sets
decide. The centre of a bucket is the member whose sketch is closest to the others', typically the text
that they were copied from; each document is compared with the centre that it meets most often. Buckets
that still hold several groups then get the member with most links as their centre. What is apart after
that is paired by rare shingles, or within its bucket if it has few, so no link between groups is lost.

Documents with equal sets are one node throughout, so exact copies are never compared.

Defined cases: a text with fewer words than a shingle has one shingle; null texts and texts without
words have none and are linked with nothing. Rows that repeat a ``doc_id`` or have none count
one by one; a group's id is its smallest ``doc_id`` that is not null. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collegeflow.llm.common import connected_components, materialise, read_table

SHINGLE_WORDS = 5
#: Smallest similarity of linked documents, in percent.
SIMILAR_PERCENT = 85
BAND, BANDS = 6, 42
BINS = BAND * BANDS
#: Sketches keep one bit for each bin. Half of the bins that differ show it there: 19 of 252 bits on average at a
#: similarity of 0.85, with a standard deviation of at most 5.5. Pairs above this limit are not looked at.
MOST_BITS_APART = 60
#: Shingles in at most this many of the sets that are still apart are looked up one by one.
RARE = 16

_numbers = np.random.Generator(np.random.PCG64(20)).integers
#: Odd factors that mix word hashes by place and bin values by bin.
WORD_FACTORS = _numbers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BAND_FACTORS = _numbers(0, 1 << 63, BINS, np.uint64) * np.uint64(2) + np.uint64(1)
BIT_FACTORS = _numbers(0, 1 << 63, BINS, np.uint64) * np.uint64(2) + np.uint64(1)
#: For each bin, the order in which it tries other bins while it is empty.
DONORS = np.random.Generator(np.random.PCG64(21)).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


class _WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1 << 20:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, hashes: dict[bytes, int], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; A-Z count as lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed += (values[k : k + n] ^ (values[k : k + n] >> np.uint64(31))) * WORD_FACTORS[k % len(WORD_FACTORS)]
        if k >= len(WORD_FACTORS):
            mixed ^= mixed >> np.uint64(29)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a non-empty, sorted set."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.searchsorted(bins, np.arange(BINS + 1, dtype=np.uint64))
    filled = first[1:] > first[:-1]
    values = hashes[np.minimum(first[:-1], len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    donors = DONORS[empty]
    values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return values


def _set_key(hashes: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None


def with_sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and ``bits``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in rows:
            sets = [shingle_hashes(t.as_py(), words, shingle_words) for t in batch.column(1)]
            values = np.stack([sketch(s) if len(s) else np.zeros(BINS, np.uint64) for s in sets])
            bands = (values * BAND_FACTORS).reshape(len(sets), BANDS, BAND).sum(axis=2, dtype=np.uint64)
            bands ^= bands >> np.uint64(32)
            bits = np.packbits(np.pad((values * BIT_FACTORS) >> np.uint64(63), ((0, 0), (0, 256 - BINS))).astype(bool), axis=1)
            as_lists = lambda a: pa.FixedSizeListArray.from_arrays(pa.array(a.view(np.int64).ravel()), a.view(np.int64).shape[1])
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) for s in sets], pa.binary()),
                as_lists(bands).cast(pa.list_(pa.int64())),
                as_lists(bits).cast(pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "bits"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(batches, "doc_id long, n_shingles long, set_key binary, bands array<long>, bits array<long>")


def _shingle_sets(docs: DataFrame, nodes: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``shingles`` (hashes) of ``nodes``, from the text of one of their documents.

    The texts are dealt by ``doc_id`` at every size. Where rows repeat an id, the set's key tells them apart.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in rows:
            nodes, keys, texts = batch.columns
            sets = [shingle_hashes(t.as_py(), words, shingle_words) for t in texts]
            same = [i for i, (s, k) in enumerate(zip(sets, keys)) if _set_key(s) == k.as_py()]
            shingles = pa.array([sets[i].view(np.int64) for i in same], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(same, pa.int64())), shingles], ["node", "shingles"])

    wanted = nodes.select("node", "set_key", F.col("doc_id").alias("id")).hint("merge")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "set_key", "text")
    return found.mapInArrow(batches, "node long, shingles array<long>").dropDuplicates(["node"])


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.select("a", "b", F.size(F.array_intersect("a_set", "b_set")).alias("shared"), (F.size("a_set") + F.size("b_set")).alias("sizes"))
    return both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * percent).select("a", "b")


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs that sizes and sketches don't rule out."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_n"), F.col("bits").alias(f"{name}_bits"))
    return pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(_alike(percent)).select("a", "b")


def _bits_apart() -> Column:
    return reduce(Column.__add__, [F.bit_count(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i])) for i in range(4)])


def _alike(percent: int) -> Column:
    return (F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent) & (_bits_apart() <= MOST_BITS_APART)


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of buckets that still hold several groups, with their ``component`` and number of ``links``."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    members = members.select("bucket", "node").join(ends, "node", "left").join(connected_components(links), "node", "left")
    members = members.select(
        "bucket", "node", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links")
    )
    mixed = members.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    return members.join(mixed.select("bucket"), "bucket")


def _central(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per bucket, the ``hub``: the member closest to what its documents have in common.

    Every member's sketch is compared with that of one random member of each of its buckets. The text that
    others were copied from is closer to them, on average, than they are to each other.
    """
    sketched = members.join(nodes.select("node", F.col("bits").alias("a_bits")), "node")
    drawn = sketched.groupBy("bucket").agg(F.min_by("a_bits", F.xxhash64("node", "bucket")).alias("b_bits"))
    distance = sketched.join(drawn, "bucket").groupBy("node").agg(F.avg(_bits_apart()).alias("distance"))
    return members.join(distance, "node").groupBy("bucket").agg(F.min_by("node", F.struct("distance", "node")).alias("hub"))


def set_links(docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar ``nodes`` (distinct sets) as all pairs of them would."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    members = materialise(members.join(shared.select("bucket"), "bucket"), "shared-buckets")
    nodes = materialise(nodes.drop("bands").join(members.select("node").distinct(), "node"), "candidate-documents")
    sets = materialise(_shingle_sets(docs, nodes, shingle_words), "shingle-sets")

    met = members.join(_central(members, nodes), "bucket").where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("times"))
    stars = met.groupBy("node").agg(F.max_by("hub", F.struct("times", "hub")).alias("b")).withColumnRenamed("node", "a")
    links = materialise(_confirm(_plausible(stars, nodes, percent), sets, percent), "links")

    apart = materialise(_grouped(members, links), "mixed-buckets")
    hubs = apart.groupBy("bucket").agg(F.max_by(F.struct("node", "component"), F.struct("links", -F.col("node"))).alias("hub"))
    stars = apart.join(hubs, "bucket").where("component <> hub.component").select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
    links = materialise(links.union(_confirm(_plausible(stars, nodes, percent), sets, percent)), "links")

    apart = materialise(_grouped(apart, links), "mixed-buckets")
    rest = _remaining_pairs(apart, nodes, sets, percent)
    return links.union(_confirm(_plausible(rest, nodes, percent), sets, percent))


def _remaining_pairs(apart: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that may be similar, without forming all pairs of a bucket.

    Shingles in at most ``RARE`` of the sets are rare. Two similar sets either share one, which is then among
    the rarest of both, at a place that the share of a set that may differ allows; or all that they share is common,
    so both have few rare shingles. Texts edited in different places are neither.
    """
    held = apart.select("node", "component").distinct().join(sets, "node").select("*", F.size("shingles").alias("n"))
    held = held.select("node", "component", "n", F.explode("shingles").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    own = Window.partitionBy("node")
    rare = held.join(holders, "shingle").withColumn("n_rare", F.count("*").over(own))
    rare = rare.withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
    rare = materialise(rare.where(F.expr(f"place <= n * {100 - percent} div 100 + 1")).drop("n", "place"), "rare-shingles")

    meeting = rare.where("holders > 1").groupBy("shingle").agg(F.collect_list(F.struct("node", "component")).alias("met"))
    met = meeting.select(F.explode("met").alias("x"), "met").select("x", F.explode("met").alias("y"))
    met = met.where("x.node < y.node and x.component <> y.component").select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))

    common = rare.groupBy("node").agg(F.first("n_rare").alias("n_rare"))
    common = nodes.join(common, "node", "left").select("node", "n_shingles", F.expr("n_shingles - coalesce(n_rare, 0)").alias("n_common"))
    common = common.where(F.expr(f"100 * n_common >= {percent} * n_shingles"))
    placed = apart.select("bucket", "node", "component").join(common, "node").select("bucket", "node", "component", "n_shingles", "n_common")
    side = lambda x: placed.toDF("bucket", x, f"{x}_component", f"{x}_n", f"{x}_common")
    most = F.least("a_common", "b_common")  # shingles that both can share
    alike = most * 100 >= (F.col("a_n") + F.col("b_n") - most) * percent
    pairs = side("a").join(side("b"), "bucket").where("a < b and a_component <> b_component").where(alike).select("a", "b")
    return met.union(pairs)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (the component's first document) of every document."""
    rows = materialise(with_sketches(docs, shingle_words).withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = rows.where("set_key is not null")
    ids = filled.groupBy("set_key").agg(F.min("row").alias("node"), F.min("doc_id").alias("least_id"))
    firsts = filled.select(F.col("row").alias("node"), "doc_id", "set_key", "n_shingles", "bands", "bits")
    links = set_links(docs, firsts.join(ids.select("node"), "node"), shingle_words, percent)
    components = connected_components(links)
    components = components.union(components.select("component", "component").distinct())  # their first nodes
    least = components.join(ids, "node").groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = components.join(least, "component").select("node", "component_id")
    groups = ids.join(linked, "node", "left").select("set_key", F.coalesce("component_id", "least_id").alias("component_id"))
    found = filled.select("doc_id", "n_shingles", "set_key").join(groups, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = rows.where("set_key is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shingle_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` by the overlap of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
