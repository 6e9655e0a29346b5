"""IPv4 and URL parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = "^[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+\\z"


def ipv4_number(col: Column) -> Column:
    """Big-endian number of a dotted IPv4 address ``a.b.c.d``, as a bigint.

    Valid only when the text is exactly four dot-separated runs of ASCII digits, each 0 to 255,
    with nothing around them; anything else (null, malformed, padded) gives null.
    """
    parts = F.split(col, "\\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("bigint") for i in range(1, 5)]
    in_range = octets[0].between(0, 255)
    for octet in octets[1:]:
        in_range = in_range & octet.between(0, 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(col.rlike(_DOTTED) & in_range, number)


def url_host(col: Column) -> Column:
    """Host of a URL: the text after the first '://' up to the next '/', ':', '?' or '#'.

    Case is kept; underscores and spaces are accepted. Null when the URL is null or has no
    '://'.
    """
    return F.when(
        F.instr(col, "://") > 0,
        F.regexp_extract(col, "(?s)^.*?://([^/:?#]*)", 1),
    )
