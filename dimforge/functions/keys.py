"""Deterministic keys derived from business values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_key(business_key: Column | str) -> Column:
    """Stable entity id: lower-case hex MD5 of the key's UTF-8 bytes. NULL in, NULL out."""
    c = F.col(business_key) if isinstance(business_key, str) else business_key
    return F.md5(c)


def version_key(business_key: Column | str, valid_from: Column | str) -> Column:
    """Version id: MD5 of the key directly followed by the ISO date (YYYY-MM-DD).

    NULL when either part is NULL.
    """
    k = F.col(business_key) if isinstance(business_key, str) else business_key
    d = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return F.md5(F.concat(k, F.date_format(d, "yyyy-MM-dd")))


def required(c: Column, message: str) -> Column:
    """Return ``c``, failing the query when a row holds NULL.

    The check runs inside the same stage as the projection, so no extra pass
    over the data is needed.
    """
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)
