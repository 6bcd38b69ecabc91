"""Fixed-length windows that occur more than once in a corpus, found without comparing documents.

A document is a sequence of symbols (bytes or words) and a window is ``length`` consecutive ones. The anchor
of a window is its k-gram with the smallest hash, the leftmost of equals, so equal windows have equal anchors
at equal places. Consecutive windows with one anchor form a run. Equal runs settle all of their windows at
once; only different runs around the same anchor are compared window by window. A run that a document holds many
times, as in periodic text, is one row with all of its places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptledger.llm.staging import staged
from promptledger.llm.text_arrays import Texts, mix, prefix_sums, range_hashes, text_slices

#: A text has less than two billion bytes, so that every place fits.
INDEX_BITS = 31
#: Places of windows are 32-bit numbers in the byte order of Spark's ``hex``.
PLACES = np.dtype(">i4")


class Runs(NamedTuple):
    """Runs of windows: document number, first window, number of windows, and hashes of anchor and content."""

    document: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs_of(codes: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> Runs:
    """The runs of all windows of ``length`` symbols that lie within one document.

    ``codes`` holds the documents' symbols end to end as 64-bit codes; ``offsets`` where each begins.
    """
    none = np.zeros(0, np.int64)
    if len(codes) < length:
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64))
    sums = prefix_sums(codes)
    places = np.arange(len(codes) - gram + 1)
    grams = range_hashes(sums, places, places + gram)
    index = np.uint64((1 << INDEX_BITS) - 1)
    lowest = sliding_minimum(grams & ~index | places.astype(np.uint64), length - gram + 1)
    anchor = (lowest & index).astype(np.int64)
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    valid = np.arange(len(anchor)) + length <= offsets[document + 1]
    first = valid.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1] | (document[1:] != document[:-1])
    last = valid.copy()
    last[:-1] &= first[1:] | ~valid[1:]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    place = anchor[start]
    content = mix(range_hashes(sums, start, stop + length - 1) + (place - start).astype(np.uint64))
    return Runs(document[start], start - offsets[document[start]], stop - start, grams[place], content)


#: Blocks around one anchor that a task compares by content; windows of more are counted by Spark.
GROUP_BLOCKS = 512


class Symbols(NamedTuple):
    """How a text is read: its symbols as 64-bit codes, and the bytes that stand for a range of them."""

    codes: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    width: int
    length: int
    gram: int


def equal_runs(runs: Runs) -> tuple[np.ndarray, list[bytes | None]]:
    """The first of each document's equal runs, and where the others start, as 32-bit numbers (null if none do)."""
    order = np.lexsort((runs.start, runs.content, runs.anchor, runs.document))
    fresh = np.ones(len(order), bool)
    fresh[1:] = False
    for values in (runs.document, runs.anchor, runs.content):
        fresh[1:] |= values[order][1:] != values[order][:-1]
    firsts = np.flatnonzero(fresh)
    starts = runs.start[order].astype(np.int32)
    more = [starts[a + 1 : b].tobytes() or None for a, b in zip(firsts, np.append(firsts[1:], len(order)))]
    return order[firsts], more


def find_runs(documents: DataFrame, symbols: Symbols) -> DataFrame:
    """The different runs of every document, one row each: the first ``start`` and ``more``, the other ones."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                codes, offsets = symbols.codes(texts)
                runs = runs_of(codes.astype(np.uint64), offsets, symbols.length, symbols.gram)
                firsts, more = equal_runs(runs)
                runs = Runs(*(values[firsts] for values in runs))
                rows = pa.array(runs.document + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row_id").take(rows),
                        batch.column("doc_id").take(rows),
                        pa.array(runs.start, pa.int32()),
                        pa.array(more, pa.binary()),
                        pa.array(runs.count, pa.int32()),
                        pa.array(runs.anchor.view(np.int64)),
                        pa.array(runs.content.view(np.int64)),
                    ],
                    ["row_id", "doc_id", "start", "more", "count", "anchor", "content"],
                )

    schema = "row_id bigint, doc_id bigint, start int, more binary, count int, anchor bigint, content bigint"
    return documents.mapInArrow(scan, schema)


#: Neighbouring windows of a crowded anchor that are first looked up by what they have in common.
SPAN_WINDOWS = 16


def window_spans(sums: np.ndarray, first: int, run: dict, symbols: Symbols) -> list[dict]:
    """The windows of a run from ``first``, in spans that lie alike around the anchor.

    ``core`` is the hash of the symbols that all windows of a span have in common, also those that another run has
    there and this one hasn't. A window can only repeat where its core does.
    """
    step = min(SPAN_WINDOWS, symbols.length // 2)
    starts = np.arange(first, first + run["count"])
    windows = range_hashes(sums, starts, starts + symbols.length).view(np.int64)
    grams = np.arange(first, first + symbols.length - symbols.gram + 1)
    found = range_hashes(sums, grams, grams + symbols.gram).view(np.int64) == run["anchor"]
    anchor = int(grams[found.argmax()])
    span = (anchor - starts) // step
    edges = np.concatenate([[0], np.flatnonzero(np.diff(span)) + 1, [len(span)]])
    latest = anchor - span[edges[:-1]] * step
    cores = range_hashes(sums, latest, latest - step + 1 + symbols.length).view(np.int64)
    return [
        {"core": core, "start": a, "windows": windows[a:b]}
        for core, a, b in zip(cores.tolist(), edges[:-1].tolist(), edges[1:].tolist())
    ]


def cut_blocks(documents: DataFrame, symbols: Symbols) -> DataFrame:
    """The symbols of every requested run (``wanted``), or its window hashes where the anchor is ``crowded``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, ids = batch.column("wanted"), batch.column("doc_id").to_pylist()
            for texts in text_slices(batch.column("text")):
                codes, offsets = symbols.codes(texts)
                sums = None
                rows = []
                for k in range(len(offsets) - 1):
                    for run in wanted[texts.first + k].as_py():
                        first = offsets[k] + run["start"]
                        key = (run["anchor"], run["content"], ids[texts.first + k])
                        if not run["crowded"]:
                            rows.append((*key, codes[first : first + run["count"] + symbols.length - 1].tobytes(), None))
                            continue
                        sums = prefix_sums(codes.astype(np.uint64)) if sums is None else sums
                        rows.append((*key, None, window_spans(sums, first, run, symbols)))
                columns = list(zip(*rows)) or [[]] * 5
                span = pa.struct([("core", pa.int64()), ("start", pa.int32()), ("windows", pa.list_(pa.int64()))])
                types = [pa.int64()] * 3 + [pa.binary(), pa.list_(span)]
                names = ["anchor", "content", "doc_id", "symbols", "spans"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    spans = "array<struct<core: bigint, start: int, windows: array<bigint>>>"
    return documents.mapInArrow(cut, f"anchor bigint, content bigint, doc_id bigint, symbols binary, spans {spans}")


def compare_blocks(blocks: DataFrame, symbols: Symbols, compare: Callable) -> DataFrame:
    """The windows of each block that its anchor's other blocks repeat: ``places`` in the block.

    ``compare(doc_ids, blocks)`` yields the repeated places of each block of one anchor, given in the order of
    ``doc_id``.
    """
    dtype = np.uint8 if symbols.width == 1 else np.uint64

    def settle(rows: list) -> Iterator[tuple]:
        ids = np.array([r[2] for r in rows], np.int64)
        for row, places in zip(rows, compare(ids, [np.frombuffer(r[3], dtype) for r in rows])):
            if len(places):
                yield row[0], row[1], np.asarray(places, PLACES).tobytes()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * 3
            types = [pa.int64(), pa.int64(), pa.binary()]
            names = ["anchor", "content", "places"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        rows = []
        for batch in batches:
            found = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[0] != rows[0][0]:
                    found += settle(rows) if len(rows) > 1 else []
                    rows = []
                rows.append(row)
            yield table(found)
        yield table(list(settle(rows)) if len(rows) > 1 else [])

    by_anchor = blocks.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "content")
    return by_anchor.select("anchor", "content", "doc_id", "symbols").mapInArrow(
        scan, "anchor bigint, content bigint, places binary"
    )


def with_repeats(rows: DataFrame, key: str, everywhere: bool) -> DataFrame:
    """The rows whose (``anchor``, ``key``) another row has too, or one of a smaller document.

    Rows are counted before they are shuffled, so that no task gathers those of a common key.
    """
    first, last = F.min("doc_id"), F.max("doc_id")
    repeated = (
        rows.groupBy("anchor", key)
        .agg(first.alias("first_doc"), (F.count("*") > 1 if everywhere else first < last).alias("again"))
        .where("again")
        .select("anchor", key, "first_doc")
    )
    # Written first, as only a join of two plain exchanges can split the rows of one key.
    found = rows.join(staged(repeated, f"repeated-{key}"), ["anchor", key])
    return (found if everywhere else found.where("first_doc < doc_id")).drop("first_doc")


def count_windows(blocks: DataFrame, everywhere: bool) -> DataFrame:
    """What ``compare_blocks`` finds, for anchors with any number of blocks, from the hashes of their windows."""
    spans = blocks.select("anchor", "content", "doc_id", F.inline("spans"))
    # The first document of a repeat is needed to find the others, so spans are kept wherever they repeat.
    shared = with_repeats(spans, "core", everywhere=True)
    windows = shared.select("anchor", "content", "doc_id", "start", F.posexplode("windows").alias("pos", "window"))
    found = with_repeats(windows, "window", everywhere)
    place = F.lpad(F.hex(F.col("start") + F.col("pos")), 8, "0")
    return found.groupBy("anchor", "content").agg(F.unhex(F.array_join(F.collect_list(place), "")).alias("places"))


def repeated_ranges(documents: DataFrame, symbols: Symbols, compare: Callable, everywhere: bool) -> DataFrame:
    """``documents`` with ``repeated``: for each row, the windows that repeat, as (start, more, count, places) structs.

    A window repeats if its symbols also start in a document with a smaller ``doc_id`` or, with
    ``everywhere``, at any other place of the corpus. ``places`` is null where all ``count`` windows from
    ``start`` repeat, and else lists those that do as 32-bit numbers. The same holds from each start in ``more``.
    Rows without any have null. A null ``doc_id`` counts as smaller than all others.

    What is found about documents grows with them, so it always meets their texts by a merge join.
    """
    rows = documents.withColumn("row_id", F.xxhash64("doc_id", "text"))
    numbered = rows.select("row_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    runs = staged(find_runs(numbered, symbols), "runs")
    times = F.sum(1 + F.coalesce(F.octet_length("more") / 4, F.lit(0)))
    anchors = (
        runs.groupBy("anchor")
        .agg(
            (times > 1 if everywhere else F.min("doc_id") < F.max("doc_id")).alias("shared"),
            (F.min("content") < F.max("content")).alias("mixed"),
        )
        .where("shared")
        .select("anchor", "mixed")
    )
    # Written first: only a join of two plain exchanges can split the runs of a very common passage.
    anchors = staged(anchors, "anchors")
    shared = staged(runs.join(anchors, "anchor"), "shared-runs")
    first = F.min(F.struct("doc_id", "row_id", "start", "count")).alias("first")
    blocks = staged(
        shared.groupBy("anchor", "content", "mixed").agg(times.alias("n"), first), "blocks"
    )
    mixed = blocks.where("mixed")
    crowds = mixed.groupBy("anchor").agg((F.count("*") > GROUP_BLOCKS).alias("crowded"))
    wanted = (
        mixed.join(crowds, "anchor")
        .groupBy(F.col("first.row_id").alias("row_id"))
        .agg(F.collect_list(F.struct("first.start", "first.count", "anchor", "content", "crowded")).alias("wanted"))
    )
    texts = numbered.join(wanted.hint("merge"), "row_id").dropDuplicates(["row_id"]).select("doc_id", "text", "wanted")
    pieces = staged(cut_blocks(texts, symbols), "cut-blocks")
    compared = compare_blocks(pieces.where("symbols IS NOT NULL"), symbols, compare)
    counted = count_windows(pieces.where("spans IS NOT NULL"), everywhere)
    settled = blocks.select("anchor", "content", "n", F.col("first.doc_id").alias("first_doc")).join(
        compared.union(counted), ["anchor", "content"], "left"
    )
    whole = F.col("n") > 1 if everywhere else F.col("first_doc") < F.col("doc_id")
    settled = staged(settled, "settled-blocks")
    marks = (
        shared.join(settled, ["anchor", "content"])
        .where(whole | F.col("places").isNotNull())
        .select("row_id", F.struct("start", "more", "count", F.when(~whole, F.col("places")).alias("places")).alias("mark"))
        .groupBy("row_id")
        .agg(F.collect_set("mark").alias("repeated"))
    )
    return rows.join(marks.hint("merge"), "row_id", "left").drop("row_id")


def covered_symbols(marks: list | None, count: int, length: int) -> np.ndarray:
    """Which of a document's ``count`` symbols lie in a repeated window."""
    change = np.zeros(count + 1, np.int64)
    for mark in marks or ():
        starts = np.append(np.frombuffer(mark["more"] or b"", np.int32), mark["start"])
        if mark["places"] is None:
            np.add.at(change, starts, 1)
            np.add.at(change, starts + mark["count"] + length - 1, -1)
        else:
            windows = np.add.outer(starts, np.frombuffer(mark["places"], PLACES)).ravel()
            np.add.at(change, windows, 1)
            np.add.at(change, windows + length, -1)
    return np.cumsum(change[:-1]) > 0
