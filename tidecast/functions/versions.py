"""Version ordering of delivered records.

The latest version of a (store, product, day) is the record with the greatest
``ingested_at``, ties broken by the greatest ``record_id``.  Packing both into
one exact DECIMAL(38,0) key keeps every "pick the latest" step a plain hash
aggregate (``max`` / ``max_by``) with map-side combining, instead of a sort of
each key's rows: a key with very many versions never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_SPAN = "100000000000000000000"  # 10^20 > 2^64: room for any bigint id
_ID_OFFSET = "9223372036854775808"  # 2^63 makes every bigint id non-negative


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp.

    Built from calendar parts, so no session time zone is involved: a cast to
    a zoned timestamp would fold the repeated hour of a daylight-saving change.
    """
    dec = "decimal(38,6)"
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast(dec)
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast(dec) + F.date_part(F.lit("SECOND"), ts).cast(dec)
    return (days * F.lit(86400).cast(dec) + seconds) * F.lit(1_000_000).cast(dec)


def version_key(ingested_at: str = "ingested_at", record_id: str = "record_id") -> Column:
    """Exact, totally ordered key: micros since epoch * 10^20 + (record_id + 2^63)."""
    dec = "decimal(38,0)"
    micros = wall_clock_micros(F.col(ingested_at)).cast(dec)
    return (
        micros * F.lit(_RECORD_SPAN).cast(dec)
        + (F.col(record_id).cast(dec) + F.lit(_ID_OFFSET).cast(dec))
    ).cast(dec)
