"""Global positions and running values over a total order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. Here the rows are
range-partitioned on the order instead (Spark samples the keys, so a hot key value is split across
partitions as long as the order is total), sorted within each partition, and numbered locally. The
per-partition counts form a table with one row per partition, whose running sum gives each
partition's offset; that table is broadcast back. Balanced tasks, and the only single-task step
runs over ``partitions`` rows.

The range boundaries come from a sample that Spark may draw again for every branch of a plan, so
the range-partitioned rows are checkpointed once (to the cluster's shared checkpoint folder) and
every branch reads those same partitions. The checkpoint also cuts the lineage, so a lost executor
recomputes from the written partitions rather than from a fresh sample.

Running values (maxima, counts, the latest flagged value, gap sessions) are computed inside the
sorted partitions with ``mapInPandas``: a window partitioned by the partition number would need a
hash exchange that puts several partitions into some tasks. What a partition needs from the ones
before it comes from a summary with one row per partition.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptledger.session import shared_dir

_LOCAL_INDEX_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_partitioned(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, written once, with its partition index ``_part``."""
    n = _partitions(df, partitions)
    shared_dir(df.sparkSession)
    fixed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    return fixed.withColumn("_part", F.spark_partition_id())


def with_positions(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``, the 1-based place of each row in ``order``, which must be a total order.

    Positions are exactly 1..N whatever the input partitioning.
    """
    ranged = range_partitioned(df, order, partitions).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_INDEX_BITS) - 1))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per shuffle partition: the size of this table is bounded by ``n``.
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def _carry_forward(values: dict[int, object], combine) -> dict[int, object]:
    """For each partition number, ``combine`` of the values of all earlier partitions (None if none)."""
    carried, acc = {}, None
    for part in sorted(values):
        carried[part] = acc
        value = values[part]
        if value is not None:
            acc = value if acc is None else combine(acc, value)
    return carried


def with_prior_max(
    df: DataFrame, order: list[Column], value: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order. The checkpointed range partitions are already sorted, so each
    partition computes its running maximum in place (``mapInPandas``, no exchange) starting from the
    maximum of all earlier partitions, taken from a one-row-per-partition aggregate.
    """
    ranged = range_partitioned(df, order, partitions)
    maxima = {r["_part"]: r["_m"] for r in ranged.groupBy("_part").agg(F.max(value).alias("_m")).collect()}
    carried = _carry_forward(maxima, max)
    value_type = ranged.schema[value].dataType
    out_schema = T.StructType([f for f in ranged.schema.fields if f.name != "_part"] + [T.StructField(name, value_type, True)])
    columns = [f.name for f in out_schema.fields]

    def run(batches):
        current = None
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                current = carried.get(int(pdf["_part"].iloc[0]))
                current = None if current is None else pd.Series([current]).astype(pdf[value].dtype).iloc[0]
                started = True
            running = pdf[value].cummax().ffill()
            prior = running.shift(1)
            if current is not None:
                prior = prior.where(prior.notna() & (prior > current), current)
            last = running.iloc[-1]
            if pd.notna(last) and (current is None or last > current):
                current = last
            yield pdf.assign(**{name: prior})[columns]

    return ranged.mapInPandas(run, out_schema)


def _same_keys(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
    same = pd.Series(True, index=left.index)
    for column in left.columns:
        a, b = left[column], right[column]
        same &= (a == b).fillna(False) | (a.isna() & b.isna())
    return same


def _as_us(values: pd.Series) -> pd.Series:
    """Microseconds since the epoch; exact in a float64 column, which pandas uses once nulls appear."""
    return pd.to_datetime(values).astype("datetime64[us]").astype("int64")


def with_gap_sessions(
    df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_seconds: float, name: str = "session_start"
) -> DataFrame:
    """Add ``name``: the start time of each row's gap session within its ``keys``.

    Rows of one key, ordered by ``ts`` then ``tiebreak``, form a session while each follows the
    previous one by less than ``gap_seconds``. A window partitioned by the key would put a hot key in
    one task, so the rows are range-partitioned on (keys, ts, tiebreak) instead. A first pass
    summarises each sorted partition (its first and last row and its latest internal session
    start); the summaries, one per partition, are chained in order on the driver; a second pass
    labels every row, seeded with the last row and the open session of the partitions before it.
    ``ts`` must not be null.
    """
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(ts).asc(), F.col(tiebreak).asc_nulls_first()]
    ranged = range_partitioned(df, order)
    gap_us = int(gap_seconds * 1_000_000)

    def flags(frame: pd.DataFrame, prev_keys: pd.DataFrame | None, prev_ts: int | None) -> pd.Series:
        stamps = _as_us(frame[ts])
        shifted_keys = frame[keys].shift(1)
        shifted_ts = stamps.shift(1)
        if prev_keys is not None:
            for column in keys:
                shifted_keys.loc[shifted_keys.index[0], column] = prev_keys[column]
            shifted_ts.iloc[0] = prev_ts
        new = ~_same_keys(frame[keys], shifted_keys) | shifted_ts.isna() | ((stamps - shifted_ts) >= gap_us)
        if prev_keys is None:
            new.iloc[0] = True
        return new

    summary_fields = [T.StructField("_part", T.IntegerType())]
    summary_fields += [T.StructField(f"_first_{k}", ranged.schema[k].dataType) for k in keys]
    summary_fields += [T.StructField(f"_last_{k}", ranged.schema[k].dataType) for k in keys]
    summary_fields += [
        T.StructField("_first_ts", T.LongType()),
        T.StructField("_last_ts", T.LongType()),
        T.StructField("_inner_start", T.LongType()),
    ]

    def summarise(batches):
        first, last, inner = None, None, None
        for pdf in batches:
            if pdf.empty:
                continue
            if first is None:
                first = pdf.iloc[0]
                new = flags(pdf, None, None)
                new.iloc[0] = False
            else:
                new = flags(pdf, last[keys], int(_as_us(pd.Series([last[ts]])).iloc[0]))
            starts = _as_us(pdf[ts])[new]
            if len(starts):
                inner = int(starts.iloc[-1])
            last = pdf.iloc[-1]
        if first is None:
            return
        row = {"_part": int(first["_part"])}
        row.update({f"_first_{k}": first[k] for k in keys})
        row.update({f"_last_{k}": last[k] for k in keys})
        row["_first_ts"] = int(_as_us(pd.Series([first[ts]])).iloc[0])
        row["_last_ts"] = int(_as_us(pd.Series([last[ts]])).iloc[0])
        row["_inner_start"] = inner
        yield pd.DataFrame([row])

    summaries = sorted(
        ranged.select("_part", *keys, ts).mapInPandas(summarise, T.StructType(summary_fields)).collect(),
        key=lambda r: r["_part"],
    )
    carried: dict[int, tuple] = {}
    prev_last, prev_start = None, None
    for r in summaries:
        carried[r["_part"]] = (prev_last, prev_start)
        first_keys = tuple(r[f"_first_{k}"] for k in keys)
        opens = prev_last is None or prev_last[0] != first_keys or r["_first_ts"] - prev_last[1] >= gap_us
        if r["_inner_start"] is not None:
            prev_start = r["_inner_start"]
        elif opens:
            prev_start = r["_first_ts"]
        prev_last = (tuple(r[f"_last_{k}"] for k in keys), r["_last_ts"])

    out_schema = T.StructType(
        [f for f in ranged.schema.fields if f.name != "_part"] + [T.StructField(name, T.TimestampNTZType(), True)]
    )
    columns = [f.name for f in out_schema.fields]

    def label(batches):
        prev_keys, prev_ts, start = None, None, None
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                last, open_start = carried.get(int(pdf["_part"].iloc[0]), (None, None))
                if last is not None:
                    prev_keys, prev_ts = pd.Series(dict(zip(keys, last[0]))), last[1]
                start = open_start
                started = True
            new = flags(pdf, prev_keys, prev_ts)
            stamps = _as_us(pdf[ts])
            starts = stamps.where(new).ffill()
            if start is not None:
                starts = starts.fillna(start)
            start = int(starts.iloc[-1])
            prev_keys, prev_ts = pdf[keys].iloc[-1], int(stamps.iloc[-1])
            yield pdf.assign(**{name: pd.to_datetime(starts.astype("int64"), unit="us")})[columns]

    return ranged.mapInPandas(label, out_schema)


def with_prior_count_and_last(
    df: DataFrame, order: list[str], flag: str, value: str, count_name: str, last_name: str, keep: list[str]
) -> DataFrame:
    """For every row: how many earlier rows have ``flag`` true, and ``value`` of the latest such row.

    ``order`` names the columns of a total order, each ascending with nulls first (the order in
    which Spark also compares structs of them). As in :func:`with_prior_max`, each checkpointed
    range partition computes its running count and latest value in place, starting from the
    totals of all earlier partitions; only the ``keep`` columns are passed through. Values travel as
    text, since pandas would round whole numbers beside missing ones.
    """
    value_type = df.schema[value].dataType
    ranged = range_partitioned(df.withColumn("_value", F.col(value).cast("string")), [F.col(c).asc_nulls_first() for c in order])
    flagged = F.col(flag)
    counts = {r["_part"]: r["_n"] for r in ranged.groupBy("_part").agg(F.count_if(flagged).alias("_n")).collect()}
    lasts = {
        r["_part"]: r["_v"]
        for r in ranged.where(flagged)
        .groupBy("_part")
        .agg(F.max_by(F.col("_value"), F.struct(*[F.col(c) for c in order])).alias("_v"))
        .collect()
    }
    carried_n = _carry_forward(counts, lambda a, b: a + b)
    carried_v = _carry_forward({part: lasts.get(part) for part in counts}, lambda a, b: b)
    out_schema = T.StructType(
        [ranged.schema[c] for c in keep]
        + [T.StructField(count_name, T.LongType(), True), T.StructField(last_name, T.StringType(), True)]
    )
    columns = [f.name for f in out_schema.fields]

    def run(batches):
        count, last = 0, None
        started = False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                part = int(pdf["_part"].iloc[0])
                count = int(carried_n.get(part) or 0)
                last = carried_v.get(part)
                started = True
            hits = pdf[flag].astype(bool)
            before = hits.astype("int64").cumsum().shift(1, fill_value=0) + count
            seen = pdf["_value"].where(hits).ffill().shift(1)
            if last is not None:
                seen = seen.fillna(last)
            if hits.any():
                last = pdf["_value"][hits].iloc[-1]
            count += int(hits.sum())
            yield pdf.assign(**{count_name: before.astype("int64"), last_name: seen})[columns]

    return ranged.mapInPandas(run, out_schema).withColumn(last_name, F.col(last_name).cast(value_type))
