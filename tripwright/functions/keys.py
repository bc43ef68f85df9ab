"""Hash keys and text renderings of key values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a hashed key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 of the parts' text joined by ``-``; NULL parts are a fixed token.

    Timestamps render as ``YYYY-MM-DD HH:MM:SS`` with the fraction only when
    non-zero and without trailing zeros; decimals keep their scale.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def key_text(col: Column) -> Column:
    """A key value as text: integers in decimal, dates as ``YYYY-MM-DD``, text unchanged."""
    return col.cast("string")
