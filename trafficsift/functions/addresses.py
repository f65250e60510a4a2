"""Client IP address parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def ipv4_number(address: Column) -> Column:
    """Convert dotted IPv4 to an unsigned integer; return null for IPv6, ports, lists and invalid input."""
    octet1, octet2, octet3, octet4 = (
        F.substring_index(F.substring_index(address, ".", position), ".", -1).try_cast(
            "bigint"
        )
        for position in range(1, 5)
    )
    return F.when(
        address.rlike(_IPV4), ((octet1 * 256 + octet2) * 256 + octet3) * 256 + octet4
    )
