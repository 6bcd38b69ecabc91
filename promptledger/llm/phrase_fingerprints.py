"""Fingerprints of texts from the phrases of a Lempel-Ziv parse.

A text is cut into phrases, each the shortest piece not seen as a phrase before. Texts that would compress well
together share phrases. The smallest hashes of the phrase set are the fingerprint, and the overlap of two
fingerprints estimates the overlap of the phrase sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, staged
from promptledger.llm.text_arrays import prefix_sums, range_hashes

FINGERPRINT_HASHES = 64
RESULT = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
    "near_edited double, near_next double"
)


def phrase_ends(text: str) -> list[int]:
    """Where each phrase ends; the last may repeat an earlier one."""
    root: dict = {}
    node, ends, place = root, [], 0
    for character in text:
        place += 1
        known = node.get(character)
        if known is None:
            node[character] = {}
            node = root
            ends.append(place)
        else:
            node = known
    if node is not root:
        ends.append(place)
    return ends


def fingerprint(text: str) -> np.ndarray:
    """The smallest 32-bit hashes of the text's phrases, in order; an empty text has none."""
    ends = np.array(phrase_ends(text), np.int64)
    if not len(ends):
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    hashes = range_hashes(prefix_sums(codes), np.concatenate([[0], ends[:-1]]), ends)
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:FINGERPRINT_HASHES]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases in common: of the smallest hashes of both, those in each. Two empties: 1."""
    if not len(a) and not len(b):
        return 1.0
    hashes, times = np.unique(np.concatenate([a, b]), return_counts=True)
    return float(np.mean(times[:FINGERPRINT_HASHES] == 2))


def splice(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare(doc_id: int, text: str, other: str, own: np.ndarray, others: np.ndarray) -> tuple:
    edited = splice(text, other)
    changed = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    near = likeness(own, changed), likeness(own, others)
    return doc_id, len(text), digest, own.astype(">u4").tobytes(), changed.astype(">u4").tobytes(), *near


def table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]
    kinds += [pa.string(), pa.int32(), pa.int32()][: len(names) - 7]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text, its edited text, and how near both and the next document are.

    The edited text has its last half replaced by the start of the next document by ``doc_id`` (after the last
    comes the first). Returns ``RESULT``, one row per row of ``documents``; fingerprints are big-endian 32-bit
    numbers. Null texts are empty. Rows of one id follow each other in the order of their texts; other columns
    are ignored; no documents give no rows.

    Texts are range-partitioned and sorted once. Only the last text of a partition needs one from elsewhere;
    those, two texts per partition at most, are finished in a second small step.
    """
    result_names = [part.split()[0] for part in RESULT.split(", ")]
    names = [*result_names, "edge_text", "worker", "edge"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        worker, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = fingerprint(text)
                if last is None:
                    rows.append((doc_id, *[None] * 6, text, worker, 0))
                else:
                    rows.append((*compare(*last[:2], text, last[2], own), None, worker, None))
                last = doc_id, text, own
            yield table(rows, names)
        if last:
            yield table([(last[0], *[None] * 6, last[1], worker, 1)], names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            yield table([compare(i, a, b, fingerprint(a), fingerprint(b)) for i, a, b in rows], result_names)

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = texts.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
    found = staged(in_order.mapInArrow(scan, f"{RESULT}, edge_text string, worker int, edge int"), "fingerprints")
    edges = Window.orderBy("worker", "edge")
    following = F.coalesce(
        F.lead("edge_text").over(edges),
        F.first("edge_text").over(edges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    )
    open_ends = found.where("edge IS NOT NULL").select("doc_id", "edge_text", following.alias("following"), "edge")
    closed = open_ends.where("edge = 1").select("doc_id", "edge_text", "following").mapInArrow(finish, RESULT)
    return found.where("edge IS NULL").select(*result_names).union(closed)


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrase fingerprints of all documents, with the likeness of each to its edited text and to the next."""
    prepare(spark)
    found = fingerprint_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    as_text = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint")}
    return found.withColumns(as_text)
