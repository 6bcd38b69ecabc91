"""Removal of long byte strings that occur more than once, by enhanced suffix arrays.

Texts that share content meet in one task. There the suffixes are sorted and the common prefixes of neighbours
measured. A scan with a stack walks the tree of intervals that these prefixes span; an interval whose suffixes follow
different bytes is a maximal repeat, and holds all of its occurrences. Bytes in a maximal repeat of the minimum length
are what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, SparkSession

from promptledger.llm.repeated_windows import Symbols, covered_symbols, repeated_ranges
from promptledger.llm.staging import prepare
from promptledger.llm.text_arrays import Texts, text_slices

REPEAT_BYTES = 400
ANCHOR_BYTES = 64


class SuffixArray(NamedTuple):
    """Suffixes of several blocks in order: block and start of each, the length of the prefix it shares with the
    suffix before it, and the byte it follows (-1 at the start of a block)."""

    block: np.ndarray
    start: np.ndarray
    shared: np.ndarray
    before: np.ndarray


class Repeat(NamedTuple):
    """A string that can't be extended to either side without losing an occurrence, and where it occurs."""

    size: int
    blocks: np.ndarray
    starts: np.ndarray


#: Suffixes whose common prefixes are measured at once.
SUFFIX_ROWS = 1 << 14


def suffix_array(blocks: list, length: int) -> SuffixArray:
    """The suffixes of ``length`` bytes or more. Blocks are UTF-8, which has no byte 0xFF."""
    sizes = np.array([len(b) for b in blocks])
    longest = int(sizes.max())
    # Zeros end a block, so bytes count from 1.
    data = np.zeros((len(blocks), 2 * longest), np.uint8)
    for row, block in zip(data, blocks):
        row[: len(block)] = block + np.uint8(1)
    counts = np.maximum(sizes - length + 1, 0)
    block = np.repeat(np.arange(len(blocks)), counts)
    start = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = as_strided(data, (len(blocks), longest, longest), (2 * longest, 1, 1))
    order = np.argsort(suffixes[block, start].view(f"S{longest}").ravel(), kind="stable")
    block, start = block[order], start[order]
    left = sizes[block] - start
    shared = np.zeros(len(order), np.int64)
    for low in range(1, len(order), SUFFIX_ROWS):
        rows = slice(low - 1, low + SUFFIX_ROWS)
        texts = suffixes[block[rows], start[rows]]
        differ = texts[1:] != texts[:-1]
        until = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
        shared[low : low + SUFFIX_ROWS] = np.minimum(until, left[rows][1:])
    before = np.where(start > 0, data[block, start - 1].astype(np.int64), -1)
    return SuffixArray(block, start, shared, before)


def maximal_repeats(blocks: list, length: int) -> Iterator[Repeat]:
    """Every maximal repeat of ``length`` bytes or more in ``blocks``, longer ones before those they contain."""
    suffixes = suffix_array(blocks, length)
    shared = np.append(np.where(suffixes.shared >= length, suffixes.shared, 0), 0).tolist()
    before = suffixes.before.tolist()
    # Open intervals: size of the common prefix, first suffix, and the byte before all of them (-1 if they differ).
    tree: list[list[int]] = []
    for i in range(1, len(shared)):
        first, byte = i - 1, before[i - 1]
        while tree and tree[-1][0] > shared[i]:
            size, first, known = tree.pop()
            byte = known if known == byte else -1
            if byte < 0:
                yield Repeat(size, suffixes.block[first:i], suffixes.start[first:i])
        if tree and tree[-1][0] == shared[i]:
            tree[-1][2] = byte if byte == tree[-1][2] else -1
        elif shared[i]:
            tree.append([shared[i], first, byte])


def repeats_anywhere(length: int):
    """Compare the blocks of one anchor: the windows that lie in a maximal repeat."""

    def compare(_: np.ndarray, blocks: list) -> Iterator[np.ndarray]:
        reach = np.zeros((len(blocks), max(map(len, blocks)) + 1), np.int64)
        for repeat in maximal_repeats(blocks, length):
            known = reach[repeat.blocks, repeat.starts]
            reach[repeat.blocks, repeat.starts] = np.maximum(known, repeat.size - length + 1)
        ends = np.where(reach > 0, np.arange(reach.shape[1]) + reach, 0)
        for end in np.maximum.accumulate(ends, axis=1):
            yield np.flatnonzero(end > np.arange(len(end)))

    return compare


def byte_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


def remove_repeated_bytes(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Take every byte out that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts are UTF-8 and strings never cross documents. Returns one row per row of ``documents``: ``doc_id``,
    ``n_bytes``, ``spans`` (removed ranges, merged) and ``kept`` (the remaining bytes, which may cut a
    character). Every copy of a string goes, also when all are in one document. Null texts are empty; repeated
    rows are copies of each other; other columns are ignored.
    """
    symbols = Symbols(byte_codes, 1, length, min(ANCHOR_BYTES, length))
    marked = repeated_ranges(documents.select("doc_id", "text"), symbols, repeats_anywhere(length), everywhere=True)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_slices(batch.column("text")):
                for k in range(len(texts.offsets) - 1):
                    data = texts.data[texts.offsets[k] : texts.offsets[k + 1]]
                    gone = covered_symbols(batch.column("repeated")[texts.first + k].as_py(), len(data), length)
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
                    rows.append((len(data), spans, data[~gone].tobytes()))
            sizes, spans, kept = list(zip(*rows)) or [[]] * 3
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return marked.select("doc_id", "text", "repeated").mapInArrow(clean, schema)


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document in strings of 400 bytes found elsewhere too, and a digest of the rest."""
    prepare(spark)
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (n, s) -> n + s.end - s.start) AS n_removed",
        "cast(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
