"""Column expressions for IPv4 addresses and their four-level area ids (country, province, city, ISP)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    shiftright,
    split,
    substring_index,
    when,
)

from netloft.functions.text import matches

# Headers that proxies use to forward the client IP, most trusted first.
PROXY_HEADERS = ("x-forwarded-for", "Proxy-Client-IP", "WL-Proxy-Client-IP")
PEER_HEADER = "peer"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def is_ipv4(address: Column) -> Column:
    """Check for four octets (0-255) with no leading zeros or padding and a nonzero first octet. False for null."""
    return coalesce(matches(address, rf"(?!0){_OCTET}(?:\.{_OCTET}){{3}}"), lit(False))


def ip_to_long(address: Column) -> Column:
    """Convert a dotted-decimal address to its 32-bit value, or null if it is invalid."""
    number = lit(0)
    for position in (1, 2, 3, 4):
        octet = substring_index(substring_index(address, ".", position), ".", -1)
        number = number * 256 + octet.try_cast("bigint")
    return when(is_ipv4(address), number)


def long_to_ip(number: Column) -> Column:
    octets = (
        shiftright(number, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    )
    return when(number.isNotNull(), concat_ws(".", *octets))


def ip_network(number: Column, prefix_bits: int = 24) -> Column:
    """Return the dotted-decimal network address for a numeric IP address and prefix length."""
    return long_to_ip(number - number % (1 << (32 - prefix_bits)))


def client_ip_header(headers: Column) -> Column:
    """Return the name of the client IP header: the first usable proxy header, falling back to the peer header."""
    candidates = (
        when(~lower(headers[name]).isin("", "unknown"), name) for name in PROXY_HEADERS
    )
    return coalesce(*candidates, when(headers[PEER_HEADER].isNotNull(), PEER_HEADER))


def _format_area_id(*codes: Column) -> Column:
    return concat_ws("-", *(code.cast("string") for code in codes))


def area_codes(area_id: Column) -> list[Column]:
    """Split an area id into country, province, city and ISP codes. Missing codes default to 0."""
    codes = split(area_id, "-")
    return [coalesce(get(codes, index).try_cast("int"), lit(0)) for index in range(4)]


def canonical_area_id(text: Column) -> Column:
    """Normalize an area id, e.g. ``077-0010`` to ``77-10-0-0``. Null unless it has 1-4 codes of 1-4 digits each."""
    return when(
        matches(text, "[0-9]{1,4}(?:-[0-9]{1,4}){0,3}"),
        _format_area_id(*area_codes(text)),
    )


def area_hierarchy(area_id: Column) -> Column:
    """Return the distinct ids of an area, its province and its country, all with the same ISP code."""
    country, province, _, isp = area_codes(area_id)
    zero = lit(0)
    return array_distinct(
        array(
            area_id,
            _format_area_id(country, province, zero, isp),
            _format_area_id(country, zero, zero, isp),
        )
    )


def area_level(area_id: Column) -> Column:
    _, province, city, _ = area_codes(area_id)
    return when(city != 0, "city").when(province != 0, "province").otherwise("country")
