"""Address handling: private-range test, IPv4 to number, address extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient private-range test: after trailing dots are stripped the address must
# split into exactly four dot-separated parts whose first two are ASCII digits.
# Parts three and four are not checked.
_LENIENT_FOUR_PARTS = r"^([0-9]+)\.([0-9]+)\.[^.]*\.[^.]*$"

# One decimal octet 0-255 without signs, blanks or leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_STRICT_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"

# Leftmost run of four 1-3 digit groups joined by dots, no word boundary.
_IPV4_LIKE = r"(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})"


def is_internal_ip(ip: Column) -> Column:
    """True when ``ip`` lies in 10/8, 172.16/12 or 192.168/16 by the lenient rule.

    Null, empty and malformed addresses are false; ``10.0.x.y`` and
    ``010.0.0.1`` are true because only the first two parts are read.
    """
    trimmed = F.regexp_replace(ip, r"\.+$", "")
    matches = trimmed.rlike(_LENIENT_FOUR_PARTS)
    a = F.regexp_extract(trimmed, _LENIENT_FOUR_PARTS, 1).try_cast("bigint")
    b = F.regexp_extract(trimmed, _LENIENT_FOUR_PARTS, 2).try_cast("bigint")
    private = (a == 10) | ((a == 172) & b.between(16, 31)) | ((a == 192) & (b == 168))
    return F.coalesce(matches & private, F.lit(False))


def ipv4_number(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a strict dotted quad, else null."""
    parts = [F.regexp_extract(ip, _STRICT_IPV4, i).cast("bigint") for i in range(1, 5)]
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ip.rlike(_STRICT_IPV4), number)


def first_ipv4(text: Column) -> Column:
    """First IPv4-looking substring of ``text``, or ``'unknown'``."""
    return F.coalesce(F.regexp_substr(text, F.lit(_IPV4_LIKE)), F.lit("unknown"))
