"""Stable surrogate keys.

A warehouse key must be the same every time a plan runs, so reruns and
restarts give the same ids and facts of separate runs point at the same
dimension rows.  A key is the MD5 of a JSON array that holds the table name
and the natural key parts, laid out as a lower-case 8-4-4-4-12 UUID string.
JSON keeps NULL apart from the text 'null' and never lets two part lists
collide the way a separator-joined string can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def uuid_from_hex(hex32: Column) -> Column:
    """Format 32 hexadecimal characters as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def stable_key(table: str, *parts: Column | str) -> Column:
    """Deterministic UUID-shaped key of ``table`` and its natural key parts.

    Parts are rendered as text inside a JSON array, so types do not matter
    and a NULL part is kept distinct from any text.
    """
    cols = [F.lit(table)] + [
        (F.col(p) if isinstance(p, str) else p).cast("string") for p in parts
    ]
    return uuid_from_hex(F.md5(F.to_json(F.array(*cols))))
