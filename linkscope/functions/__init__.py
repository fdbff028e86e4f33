"""Column -> Column helpers: normalisation, extraction, decoding and digests.

All of them are built-in Spark SQL expressions (JVM side, whole-stage codegen),
except ``sm3_hex``, which is an Arrow-batched pandas UDF because Spark has no SM3.
"""

from linkscope.functions.phones import (ALLOWED_PREFIXES, has_allowed_prefix, normalise_phone)
from linkscope.functions.web import (base64_text, contains_any, embeds_mobile, has_mac, java_trim,
                                     last_mac, normalise_mac, slash_host, uin_param,
                                     uri_host, url_decode_strict)
from linkscope.functions.digests import check_char, digest_hex, md5_hex, sm3_hex

__all__ = [
    "ALLOWED_PREFIXES", "has_allowed_prefix", "normalise_phone",
    "base64_text", "contains_any", "embeds_mobile", "has_mac", "java_trim", "last_mac", "normalise_mac",
    "slash_host", "uin_param", "uri_host", "url_decode_strict",
    "check_char", "digest_hex", "md5_hex", "sm3_hex",
]
