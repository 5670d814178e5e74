"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_event_instant(text: Column | str) -> Column:
    """Instant from ``yyyy-MM-ddTHH:mm:ssZ``, ``...+00:00`` or ``yyyy-MM-dd HH:mm:ss UTC`` text.

    The third form is rewritten to the first, so every accepted form carries an explicit offset and
    the result never depends on the session time zone. Other text gives null.
    """
    col = F.col(text) if isinstance(text, str) else text
    iso = F.regexp_replace(col, r"^(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2}) UTC$", "$1T$2Z")
    shaped = iso.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$")
    return F.when(shaped, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
