"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

D0 = dt.date(2023, 3, 1)


def day(i: int) -> dt.date:
    """Day ``i`` of a test calendar (d1 is 2023-03-01)."""
    return D0 + dt.timedelta(days=i - 1)


def ts(d: dt.date, hours: int = 24) -> dt.datetime:
    return dt.datetime.combine(d, dt.time()) + dt.timedelta(hours=hours)


FEED_SCHEMA = ("record_id bigint, store_id bigint, product_id bigint, sale_date date, revenue double, "
               "cogs double, ingested_at timestamp_ntz")


def feed(spark: SparkSession, rows) -> DataFrame:
    """Feed rows given as (record_id, store, product, day index or None, revenue, cogs[, hours late])."""
    out = []
    for r in rows:
        rid, s, p, i, rev, cogs = r[:6]
        late = r[6] if len(r) > 6 else 24
        d = day(i) if i is not None else None
        out.append((rid, s, p, d, rev, cogs, ts(d or D0, late + rid)))
    return spark.createDataFrame(out, FEED_SCHEMA)


def history(spark: SparkSession, values, store: int = 1, product: int = 1, start: int = 1,
            cogs=None) -> DataFrame:
    """One series on consecutive days with the given revenue (and cogs) values."""
    cogs = cogs if cogs is not None else [None if v is None else v / 2 for v in values]
    rows = [(store, product, day(start + k), v, c) for k, (v, c) in enumerate(zip(values, cogs))]
    return spark.createDataFrame(rows, "store_id bigint, product_id bigint, sale_date date, revenue double, cogs double")
