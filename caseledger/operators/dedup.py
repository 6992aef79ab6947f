"""Keep one record per key: the latest fetch, ties by the smallest hash.

Written as a grouped ``min`` over an ordering struct rather than a window, so
the work is combined map-side before the shuffle: a case number that holds a
third of all rows still reaches the reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

_LONG_MAX = 9_223_372_036_854_775_807


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, T.MapType):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def latest_first_key(df: DataFrame, ts: str = "fetched_at", tiebreak: str = "hash") -> Column:
    """Ordering struct whose minimum is the latest ``ts``, then the smallest
    ``tiebreak`` (nulls last), then the remaining columns (so equal keys are
    resolved deterministically)."""
    rest = [c for c in df.columns if c not in (ts, tiebreak) and _orderable(df.schema[c].dataType)]
    return F.struct(
        F.coalesce(-F.unix_micros(F.col(ts)), F.lit(_LONG_MAX)).alias("neg_ts"),
        F.col(tiebreak).isNull().alias("tb_null"),
        F.col(tiebreak).alias("tb"),
        F.struct(*[F.col(c) for c in rest]).alias("rest"),
    )


def keep_latest(df: DataFrame, key: str | list[str] = "case_number", ts: str = "fetched_at",
                tiebreak: str = "hash") -> DataFrame:
    """One row per ``key``: latest ``ts``, ties by smallest ``tiebreak``.
    All columns of the kept row are returned, in input order.

    When every column is orderable the row travels once, as the tail of the
    ordering struct itself (``min`` over one struct); otherwise the ordering
    struct selects the row with ``min_by``.
    """
    cols = df.columns
    rest = [c for c in cols if c not in (ts, tiebreak)]
    if all(_orderable(df.schema[c].dataType) for c in rest):
        # Field order after tb_null: the tiebreak first, then the rest in input order.
        order = [tiebreak] + rest
        packed = F.struct(
            F.coalesce(-F.unix_micros(F.col(ts)), F.lit(_LONG_MAX)).alias("neg_ts"),
            F.col(tiebreak).isNull().alias("tb_null"),
            *[F.col(c).alias(f"v{i}") for i, c in enumerate(order)],
            F.col(ts).alias("ts"))
        best = df.groupBy(key).agg(F.min(packed).alias("r"))
        names = {c: f"v{i}" for i, c in enumerate(order)}
        names[ts] = "ts"
        return best.select(*[F.col("r")[names[c]].alias(c) for c in cols])
    ordering = latest_first_key(df, ts, tiebreak)
    best = (df.groupBy(key)
            .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("r")))
    return best.select(*[F.col("r")[c].alias(c) for c in cols])


def stale_records(feed: DataFrame, key: str = "case_number") -> DataFrame:
    """Rows older than the latest fetch of their key, with that latest time and
    whether the row's hash equals the kept record's hash. Exact repeats repeat.

    The per-key summary is an aggregate joined back, not a window, so a hot
    key is combined before the shuffle and the join can be split by AQE.
    """
    kept = keep_latest(feed.select(key, "fetched_at", "hash"), key)
    summary = kept.select(F.col(key), F.col("fetched_at").alias("newest"),
                          F.col("hash").alias("kept_hash"))
    return (feed.join(summary, key, "inner")
            .filter(F.col("fetched_at") < F.col("newest"))
            .select(key, "fetched_at", "newest",
                    F.col("hash").eqNullSafe(F.col("kept_hash")).alias("same_hash")))
