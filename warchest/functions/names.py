"""File names, partial-download names and destination keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from warchest.functions.text import col_of

# Suffix of a download still in progress.
PARTIAL_SUFFIX = ".part"


def is_safe_local_name(name: Column | str) -> Column:
    """True when the name can be written as one plain file inside a directory.

    Split on '/', drop empty pieces and '.' pieces after the first; exactly one
    piece must remain and it must be neither '.' nor '..'. Names starting with
    '/' are absolute and never safe.
    """
    name = col_of(name)
    pieces = F.filter(F.split(name, "/"), lambda p, i: (p != "") & ~((p == ".") & (i > 0)))
    only = F.get(pieces, 0)
    return F.coalesce(
        (name != "")
        & ~name.startswith("/")
        & (F.size(pieces) == 1)
        & ~only.isin(".", ".."),
        F.lit(False),
    )


def partial_name(name: Column | str) -> Column:
    """Name of the partial download of a file."""
    return F.concat(col_of(name), F.lit(PARTIAL_SUFFIX))


def destination_key(name: Column | str, key_prefix: str | None) -> Column:
    """Object key: the prefix (none when null or '') directly followed by the name."""
    return F.concat(F.lit(key_prefix or ""), col_of(name))


def bucket_location(bucket: str, key: Column | str) -> Column:
    """Location text of an object key in a bucket."""
    return F.concat(F.lit(f"s3://{bucket}/"), col_of(key))
