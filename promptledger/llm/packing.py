"""Harmonic packing of tokenised documents into fixed-length training sequences.

Lengths fall into classes that are reciprocal fractions of a sequence: 1, 1/2, 1/4, ... of its capacity.
A sequence of class 1/m holds exactly m pieces, so a piece's place follows from its number within its
class alone, and workers fill sequences without talking to each other. Documents are cut so that every
piece has exactly its class's length: whole sequences first, then the binary digits of the rest. No
sequence needs padding; the pieces left over in a class are closed into sequences whose lengths are
powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, staged
from promptledger.llm.tokens import read_vocabulary, token_encoder

CAPACITY = 1024
END_OF_DOCUMENT = 0
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, worker int, number bigint"


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths for ``n`` tokens: full sequences, then falling powers of two."""
    whole, rest = divmod(n, capacity)
    digits = [1 << k for k in range(capacity.bit_length() - 1, -1, -1) if rest >> k & 1]
    return [capacity] * whole + digits


def cut_documents(batches: Iterator[pa.RecordBatch], vocabulary: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    """Tokenise each text, end it with the end-of-document id and cut it into numbered pieces."""
    from pyspark import TaskContext

    worker = TaskContext.get().partitionId()
    token_ids = token_encoder(vocabulary)
    seen: dict[int, int] = {}
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.array([*token_ids(text.as_py()), END_OF_DOCUMENT], "<u4").tobytes()
            total, start = len(ids) // 4, 0
            for length in cut_lengths(total, capacity):
                number = seen.get(length, 0)
                seen[length] = number + 1
                crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                rows.append((doc_id, start, length, crc, total, worker, number))
                start += length
        columns = list(zip(*rows)) or [[]] * 7
        types = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "worker", "number"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    ``capacity`` is a power of two. One row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. A null or empty text is one end-of-document id;
    repeated rows are packed each; other columns are ignored; no documents give no rows.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    vocabulary = read_vocabulary(vocabulary_path)
    pieces = staged(
        documents.select("doc_id", "text").mapInArrow(lambda b: cut_documents(b, vocabulary, capacity), PIECES),
        "pieces",
    )
    counts = pieces.groupBy("length", "worker").agg(F.count("*").alias("n"))
    by_length = Window.partitionBy("length")
    offsets = counts.select(
        "length",
        "worker",
        (F.sum("n").over(by_length.orderBy("worker")) - F.col("n")).alias("before"),
        F.sum("n").over(by_length).alias("total"),
    )
    place = F.col("before") + F.col("number")
    share = F.lit(capacity) / F.col("length")
    numbered = (
        pieces.join(offsets, ["length", "worker"])
        .withColumn("per_sequence", share.cast("long"))
        .withColumn("row", F.floor(place / F.col("per_sequence")))
        .withColumn("slot", place % F.col("per_sequence"))
        .withColumn("left", F.col("total") - F.col("row") * F.col("per_sequence"))
    )
    # A last row of fewer pieces than fit is closed as sequences of 2^k pieces, one for each binary digit of
    # their number; a slot belongs to the highest digit in which it differs from that number.
    digit = F.floor(F.log2(F.col("slot").bitwiseXOR(F.col("left")).cast("double")))
    full = F.col("left") >= F.col("per_sequence")
    group = F.when(full, 63).otherwise(digit)
    within = F.when(full, F.col("slot")).otherwise(F.col("slot") % F.pow(F.lit(2.0), digit).cast("long"))
    length_class = F.round(F.log2(F.col("length").cast("double"))).cast("long")
    return numbered.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        ((F.col("row") * 64 + length_class) * 64 + group).cast("long").alias("sequence_id"),
        (within * F.col("length")).cast("long").alias("offset"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 1024 tokens, one row per piece."""
    prepare(spark)
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
