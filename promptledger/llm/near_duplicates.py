"""Near-duplicate documents by HyperMinHash signatures and exact verification.

A document is the set of its word shingles. Its signature has one 16-bit register per bucket of the hash
range: the leading zeros of the bucket's smallest hash and the ten bits after them. Bands of registers find
candidates, the share of equal registers (less chance collisions) estimates their similarity, and every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.components import connected_components
from promptledger.llm.staging import prepare, set_aside, staged
from promptledger.llm.text_arrays import Texts, mix, prefix_sums, range_hashes, text_slices, words_of

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 36
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Two different minima share their leading zeros one time in three, and then all mantissa bits.
CHANCE_MATCH = 1 / 3 / (1 << MANTISSA_BITS)
BLOCK_SHINGLES = 1_000_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, sorted, and where each document's begin.

    A document with fewer words than a shingle has its whole word sequence as one; one without words, none.
    """
    words = words_of(texts, lower=True)
    counts = np.diff(words.offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(shingles)])
    document = np.repeat(np.arange(len(counts)), shingles)
    starts = np.arange(firsts[-1]) - firsts[document] + words.offsets[document]
    ends = np.minimum(starts + size, words.offsets[document + 1])
    hashes = range_hashes(prefix_sums(words.hashes), starts, ends)
    order = np.lexsort((hashes, document))
    hashes, document = hashes[order], document[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])
    hashes, document = hashes[fresh], document[fresh]
    return hashes, np.searchsorted(document, np.arange(len(counts) + 1))


def registers_of(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of registers per document; documents without shingles have a row of zeros.

    An empty bucket copies a bucket that isn't, found by a fixed probe sequence, so that small sets agree
    in as many registers as large ones of the same similarity.
    """
    counts = np.diff(offsets)
    lowest = np.full(len(counts) * REGISTERS, EMPTY, np.uint64)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(lowest, np.repeat(np.arange(len(counts)) * REGISTERS, counts) + bucket, mix(~hashes))
    lowest = lowest.reshape(len(counts), REGISTERS)
    lowest[counts == 0] = 0
    filled = lowest.copy()
    row, column = np.nonzero(lowest == EMPTY)
    step = 0
    while len(row):
        step += 1
        probe = (mix(column.astype(np.uint64) * np.uint64(1 << 32) + np.uint64(step)) % np.uint64(REGISTERS)).astype(int)
        found = lowest[row, probe]
        filled[row, column] = found
        open_ = found == EMPTY
        row, column = row[open_], column[open_]
    bits = filled.astype(np.float64).view(np.uint64)
    zeros = np.minimum(np.uint64(1087) - np.minimum(bits >> np.uint64(52), np.uint64(1087)), np.uint64(63))
    mantissa = bits >> np.uint64(52 - MANTISSA_BITS) & np.uint64((1 << MANTISSA_BITS) - 1)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers; keys of different bands differ."""
    bands = registers.reshape(len(registers), BANDS, BAND_REGISTERS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for register in range(BAND_REGISTERS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, register])
    return key


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit hash of the set, and its band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                hashes, offsets = shingle_sets(texts, shingle_words)
                counts = np.diff(offsets)
                keys = band_keys(registers_of(hashes, offsets)).view(np.int64)
                sums = np.zeros((2, len(hashes) + 1), np.uint64)
                np.cumsum(mix(hashes), out=sums[0, 1:])
                np.cumsum(mix(hashes ^ EMPTY), out=sums[1, 1:])
                ids = batch.column("doc_id").slice(texts.first, len(counts))
                set_hash = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts, pa.int64()), *map(pa.array, set_hash), bands],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if len(a) > len(b):
        a, b = b, a
    place = np.searchsorted(b, a)
    place[place == len(b)] = 0
    common = int(np.count_nonzero(b[place] == a))
    return 100 * common >= percent * (len(a) + len(b) - common)


def similar_sets(sets: list, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function of a set's number and those of others: the others that it shares ``percent`` of their union with.

    It counts common members of all the others at once, which takes a small part of the time of single comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    members = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.zeros(len(members), bool)

    def similar_to(i: int, others: np.ndarray) -> np.ndarray:
        mine, size = members[starts[i] : starts[i] + sizes[i]], sizes[others]
        ends = np.cumsum(size)
        place = np.arange(size.sum()) + np.repeat(starts[others] - ends + size, size)
        own[mine] = True
        found = np.concatenate([[0], np.cumsum(own[members[place]])])
        own[mine] = False
        common = found[ends] - found[ends - size]
        return others[100 * common >= percent * (size + sizes[i] - common)]

    return similar_to


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of sets by their registers, row by row, less chance collisions."""
    return ((a == b).mean(axis=1) - CHANCE_MATCH) / (1 - CHANCE_MATCH)


def links_within(ids: list, sides: list, sets: list, registers: np.ndarray, percent: int) -> Iterator[tuple]:
    """Confirmed links that join up every pair of similar documents of one group.

    Neighbours in the order of each band are joined first, which takes time in proportion to the group and joins
    most of a group of edited copies. Then only documents that are still apart are compared, each with all others.
    ``sides`` tells the two blocks of a large group apart: with both present, pairs within one are left to its own task.
    """
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(i: int, j: int) -> bool:
        a, b = root(i), root(j)
        if a == b or not similar(sets[i], sets[j], percent):
            return False
        parent[a] = b
        return True

    share = percent / 100
    least = share - 5 * np.sqrt(share * (1 - share) / REGISTERS)
    for keys in band_keys(registers).T:
        order = np.argsort(keys, kind="stable")
        a, b = order[:-1], order[1:]
        met = keys[a] == keys[b]
        a, b = a[met], b[met]
        near = estimates(registers[a], registers[b]) >= least
        for i, j in zip(a[near].tolist(), b[near].tolist()):
            if join(i, j):
                yield ids[i], ids[j]

    roots = np.array([root(i) for i in range(len(ids))])
    sizes = np.bincount(roots, minlength=len(ids))[roots]
    order = np.lexsort((roots, -sizes))
    groups = np.split(order, np.flatnonzero(np.diff(roots[order])) + 1)
    side, across = np.array(sides), len(set(sides)) > 1
    first = 0
    similar_to = similar_sets(sets, percent) if len(groups) > 1 else None
    for group in groups:
        earlier = order[:first]
        first += len(group)
        for i in group.tolist() if len(earlier) else ():
            others = earlier[side[earlier] != side[i]] if across else earlier
            near = others[estimates(registers[others], registers[i]) >= least]
            for j in similar_to(i, near).tolist():
                a, b = root(i), root(j)
                if a != b:
                    parent[a] = b
                    yield ids[i], ids[j]


def to_smallest(links: Iterable[tuple]) -> list[tuple]:
    """Links of each id to the smallest one that it is joined to by ``links``."""
    parent: dict = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [(x, root(x)) for x in parent if root(x) != x]


def confirmed_links(candidates: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Documents of the same ``task`` (sorted together) that are joined by links confirmed on their full sets.

    Each is linked to the smallest id that it is joined to, so that no long chains are left to follow.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(links: list) -> pa.RecordBatch:
            columns = list(zip(*links)) or [[], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

        task, ids, sides, sets, registers = None, [], [], [], []
        for batch in batches:
            tasks = batch.column("task").to_pylist()
            doc_ids, blocks = batch.column("doc_id").to_pylist(), batch.column("block").to_pylist()
            links = []
            for texts in text_slices(batch.column("text")):
                hashes, offsets = shingle_sets(texts, shingle_words)
                rows = registers_of(hashes, offsets)
                for k in range(len(offsets) - 1):
                    row = texts.first + k
                    if tasks[row] != task:
                        if len(ids) > 1:
                            links += to_smallest(links_within(ids, sides, sets, np.array(registers), percent))
                        task, ids, sides, sets, registers = tasks[row], [], [], [], []
                    ids.append(doc_ids[row])
                    sides.append(blocks[row])
                    sets.append(hashes[offsets[k] : offsets[k + 1]].copy())
                    registers.append(rows[k])
            yield table(links)
        if len(ids) > 1:
            yield table(to_smallest(links_within(ids, sides, sets, np.array(registers), percent)))

    by_task = candidates.repartition("task").sortWithinPartitions("task", "doc_id")
    return by_task.select("task", "doc_id", "block", "text").mapInArrow(confirm, "a bigint, b bigint")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or by a chain.

    Returns one row per row of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of its group). A-Z count as a-z. Null, empty and blank texts are alone;
    rows that share an id are in one group and rows without an id are alone; other columns are ignored.

    Equal sets are grouped by hash first and go on as one document. Documents that share a band of their
    signatures form clusters; a cluster is compared in blocks of bounded size, each pair of blocks a task, so
    no pair in it is left out and no task holds more than two blocks. At exactly 80 percent a link escapes the
    bands once in a million times, and less often above.
    """
    signed = staged(signatures(documents, shingle_words), "signatures")
    linked = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    one_per_set = staged(
        linked.groupBy("set_a", "set_b")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("one"))
        .select("set_a", "set_b", "one.*"),
        "distinct-sets",
    )
    same_set = (
        linked.select("set_a", "set_b", F.col("doc_id").alias("a"))
        .join(one_per_set.select("set_a", "set_b", F.col("doc_id").alias("b")), ["set_a", "set_b"])
        .select("a", "b")
    )
    in_band = one_per_set.select("doc_id", F.explode("bands").alias("band"))
    leaders = in_band.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    met = in_band.join(leaders.where("leader < last"), "band").select(F.col("doc_id").alias("a"), F.col("leader").alias("b"))
    clusters = staged(
        connected_components(met)
        .join(one_per_set.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_shingles"),
        "clusters",
    )
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (
        clusters.join(blocks, "cluster")
        .withColumn("block", block)
        .select("doc_id", "cluster", "block", other)
        .select("doc_id", "block", F.struct("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("pair"))
        .select("doc_id", "block", F.to_json("pair").alias("task"))
    )
    links = confirmed_links(documents.select("doc_id", "text").join(placed.hint("merge"), "doc_id"), shingle_words, percent)
    groups = connected_components(links.union(same_set))
    return signed.join(groups, signed["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` without near duplicates: of each group the smallest id stays, and repeated rows once."""
    groups = near_duplicate_groups(documents)
    extra = groups.where("doc_id != component_id").select("doc_id").distinct()
    documents, as_given = set_aside(documents, ["doc_id", "text"])
    single = documents.join(extra, "doc_id", "left_anti").withColumn("same_text", F.xxhash64("text"))
    return single.dropDuplicates(["doc_id", "same_text"]).select(*as_given)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents grouped by near duplicates on two-word shingles, and the one of each group to keep."""
    prepare(spark)
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
