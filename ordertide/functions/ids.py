"""Deterministic identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(namespace: str, *keys) -> Column:
    """UUID text derived from an MD5 of ``namespace`` and the key columns.

    Shaped like an RFC 4122 name-based (version 3) UUID, so a rerun over the
    same rows gives the same ids while distinct keys give distinct ids.
    """
    parts = [F.lit(namespace)] + [F.coalesce(F.col(k).cast("string") if isinstance(k, str) else k.cast("string"), F.lit("\u0000")) for k in keys]
    h = F.md5(F.concat_ws("\u001f", *parts))
    variant = F.lower(F.conv((F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3) + 8).cast("string"), 10, 16))
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )
