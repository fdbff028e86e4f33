"""Digests and identity-number check characters."""

from __future__ import annotations

import hashlib
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weights of the first 17 digits of an 18-character identity number, and the
# check characters indexed by the weighted sum modulo 11.
CHECK_WEIGHTS = (7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2)
CHECK_CHARS = "10X98765432"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def md5_hex(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes; NULL stays NULL."""
    return F.md5(_c(col))


def _sm3_series(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return hashlib.new("sm3", v.encode("utf-8")).hexdigest().upper()
    return values.map(one)


_sm3_udf = None


def sm3_hex(col: Column | str) -> Column:
    """Upper-case hex SM3 (GB/T 32905-2016) of the UTF-8 bytes.

    Spark has no SM3 expression, so this is an Arrow-batched pandas UDF over the
    OpenSSL implementation in ``hashlib``.
    """
    global _sm3_udf
    if "sm3" not in hashlib.algorithms_available:
        raise RuntimeError("this Python's OpenSSL has no SM3")
    if _sm3_udf is None:
        _sm3_udf = F.pandas_udf(_sm3_series, T.StringType())
    return _sm3_udf(_c(col))


def digest_hex(col: Column | str, algorithm: str) -> Column:
    """Hex digest by algorithm name: md5, sha1, sha256, sha512 (lower case) or
    sm3 (upper case)."""
    algo = algorithm.lower().replace("-", "")
    c = _c(col)
    if algo == "md5":
        return F.md5(c)
    if algo == "sha1":
        return F.sha1(c)
    if algo in ("sha256", "sha512", "sha384", "sha224"):
        return F.sha2(c, int(algo[3:]))
    if algo == "sm3":
        return sm3_hex(c)
    raise ValueError(f"unknown digest algorithm {algorithm!r}")


def check_char(col: Column | str) -> Column:
    """Expected check character of an identity number.

    When the first 17 characters exist and are ASCII digits, the character of
    ``10X98765432`` at the weighted digit sum modulo 11; otherwise a space.
    """
    c = _c(col)
    first17 = F.substring(c, 1, 17)
    total = None
    for i, w in enumerate(CHECK_WEIGHTS):
        term = (F.ascii(F.substring(c, i + 1, 1)) - 48) * w
        total = term if total is None else total + term
    chars = F.array(*[F.lit(ch) for ch in CHECK_CHARS])
    return F.when(first17.rlike("^[0-9]{17}$"), F.element_at(chars, total % 11 + 1)) \
        .otherwise(F.lit(" "))


# The SM3 function runs in Python workers; ship its code with the task so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
