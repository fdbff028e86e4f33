"""Extraction and decoding helpers for HTTP log fields.

They mirror what Java-based log tooling does (``URLDecoder``, ``java.net.URI``,
``String.trim``) with Spark SQL built-ins, so results match records produced by
such tooling and the work stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX2 = "[0-9a-fA-F]{2}"
_REPLACEMENT = "\ufffd"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def java_trim(col: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(_c(col), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def url_decode_strict(col: Column | str) -> Column:
    """Percent-decode as UTF-8 with '+' as space; NULL when decoding fails.

    Failure is a '%' not followed by two hex digits, or escaped bytes that are not
    valid UTF-8.  ``try_url_decode`` returns NULL for the first and U+FFFD for
    each malformed byte run, so a decode is rejected when it holds more U+FFFD
    than the input carried literally or as the escaped sequence EF BF BD.
    The input is referenced once, so the expression stays small when filters
    are pushed through it.
    """
    c = _c(col)
    decoded = F.try_url_decode(c)
    in_output = F.regexp_count(decoded, F.lit(_REPLACEMENT))
    in_input = F.regexp_count(c, F.lit(_REPLACEMENT + "|%[eE][fF]%[bB][fF]%[bB][dD]"))
    return F.when(in_output <= in_input, decoded)


def base64_text(col: Column | str) -> Column:
    """Decode lenient Base64 into UTF-8 text; NULL when undecodable.

    '-' and '_' count as '+' and '/' (URL-safe alphabet); other characters
    outside the alphabet, padding included, are ignored.  A remaining length of
    1 modulo 4 cannot be decoded; 2 or 3 yield their whole bytes (the decoder
    treats a short final unit as padded).  Bytes that are not valid UTF-8 give
    NULL.
    """
    cleaned = F.regexp_replace(F.translate(_c(col), "-_", "+/"), "[^A-Za-z0-9+/]", "")
    return F.when(F.length(cleaned) % 4 != 1,
                  F.try_validate_utf8(F.unbase64(cleaned).cast("string")))


def uin_param(col: Column | str, name: str = "uin") -> Column:
    """Value of the first ``name=`` parameter (also inside ``xname=``) up to '&'.

    NULL when the text lacks ``name=``, contains ``name=&`` anywhere, or the
    value is empty.  One regex pass: a negative look-ahead rejects ``name=&``,
    then the lazy prefix stops at the first ``name=``.
    """
    key = re.escape(name) + "="
    pattern = f"(?s)^(?!.*{key}&).*?{key}([^&]*)"
    return F.nullif(F.regexp_extract(_c(col), pattern, 1), F.lit(""))


def contains_any(col: Column | str, needles) -> Column:
    """True when the text contains any of the needles (case-sensitive)."""
    return _c(col).rlike("|".join(re.escape(n) for n in needles))


def last_mac(col: Column | str, separators: str = ":-") -> Column:
    """The MAC-shaped substring starting at the largest position other than 0.

    A MAC is six pairs of hex digits joined by any of ``separators``.  The
    greedy prefix makes the regex engine settle on the last such start.
    NULL when there is none.
    """
    pattern = f"(?s)^.+((?:{_HEX2}[{separators}]){{5}}{_HEX2})"
    return F.nullif(F.regexp_extract(_c(col), pattern, 1), F.lit(""))


def has_mac(col: Column | str, separators: str = ":,-") -> Column:
    """True when a MAC-shaped substring starts after the first character."""
    return _c(col).rlike(f"(?s).(?:{_HEX2}[{separators}]){{5}}{_HEX2}")


def normalise_mac(col: Column | str) -> Column:
    """Lower-case hex digits without separators (12 characters)."""
    return F.lower(F.regexp_replace(_c(col), "[:,-]", ""))


def embeds_mobile(col: Column | str) -> Column:
    """True when the text holds '1' and ten digits between two non-digits, after
    at least one leading character."""
    return _c(col).rlike("(?s).[^0-9]1[0-9]{10}[^0-9]")


def uri_host(col: Column | str) -> Column:
    """Host of a URL as ``java.net.URI`` sees it, without port.

    ``http://`` is prepended when the text has no http(s) scheme.  Empty when the
    URI does not parse, has no host, or the host ends in .htm/.html.
    """
    c = _c(col)
    low = F.lower(c)
    with_scheme = F.when(low.startswith("http://") | low.startswith("https://"), c) \
        .otherwise(F.concat(F.lit("http://"), c))
    host = F.try_parse_url(with_scheme, F.lit("HOST"))
    low_host = F.lower(host)
    bad = host.isNull() | low_host.endswith(".htm") | low_host.endswith(".html")
    return F.when(bad, F.lit("")).otherwise(host)


def slash_host(col: Column | str) -> Column:
    """Third '/'-separated piece (host and port of ``scheme://host:port/...``);
    NULL when there are fewer than three pieces."""
    return F.get(F.split(_c(col), "/"), 2)
