"""Address parsing and classification as column expressions.

IPv4 work (validation, integer form, CIDR arithmetic, special-use ranges)
stays in JVM expressions.  IPv6 validation and its special-purpose registry
go through a vectorised pandas UDF over the standard library's parser,
applied only to text that contains a ':'.
"""

from __future__ import annotations

import ipaddress

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"

# IPv4 blocks that are not globally routable, as (network, prefix length).
IPV4_SPECIAL_BLOCKS = [
    ("0.0.0.0", 8), ("10.0.0.0", 8), ("100.64.0.0", 10), ("127.0.0.0", 8), ("169.254.0.0", 16),
    ("172.16.0.0", 12), ("192.0.0.0", 24), ("192.0.2.0", 24), ("192.168.0.0", 16), ("198.18.0.0", 15),
    ("198.51.100.0", 24), ("203.0.113.0", 24), ("240.0.0.0", 4),
]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_ipv4(c) -> Column:
    """Four decimal parts 0-255 without leading zeros."""
    return F.coalesce(_col(c).rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(c) -> Column:
    """Integer form of a valid IPv4 address, null otherwise."""
    c = _col(c)
    parts = F.split(c, r"\.")
    value = (parts[0].cast("long") * 16777216 + parts[1].cast("long") * 65536
             + parts[2].cast("long") * 256 + parts[3].cast("long"))
    return F.when(is_ipv4(c), value)


def long_to_ipv4(n) -> Column:
    n = _col(n)
    return F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)])


def _ipv4_special(n: Column) -> Column:
    cond = F.lit(False)
    for net, plen in IPV4_SPECIAL_BLOCKS:
        a, b, c_, d = (int(x) for x in net.split("."))
        lo = (a << 24) | (b << 16) | (c_ << 8) | d
        hi = lo + (1 << (32 - plen)) - 1
        cond = cond | n.between(lo, hi)
    return cond


@pandas_udf(BooleanType())
def _ipv6_valid(s: pd.Series) -> pd.Series:
    def ok(x):
        try:
            ipaddress.IPv6Address(x)
            return True
        except (ValueError, TypeError):
            return False
    return s.map(ok).astype(bool)


@pandas_udf(BooleanType())
def _ipv6_global(s: pd.Series) -> pd.Series:
    def glob(x):
        try:
            return bool(ipaddress.IPv6Address(x).is_global)
        except (ValueError, TypeError):
            return False
    return s.map(glob).astype(bool)


def is_ipv6(c) -> Column:
    c = _col(c)
    return F.when(c.contains(":"), _ipv6_valid(c)).otherwise(F.lit(False))


def is_ip(c) -> Column:
    return is_ipv4(c) | is_ipv6(c)


def is_public(c) -> Column:
    """Globally routable: IPv4 outside the special blocks; IPv6 by the IANA registry.

    Prefer :func:`with_public` on DataFrames: it parses the address once.
    """
    c = _col(c)
    n = ipv4_to_long(c)
    v4 = n.isNotNull() & ~_ipv4_special(n)
    v6 = F.when(c.contains(":"), _ipv6_global(c)).otherwise(F.lit(False))
    return F.when(n.isNotNull(), v4).otherwise(v6)


def with_public(df, addr_col: str, out_col: str = "is_public"):
    """Add ``out_col``; the IPv4 integer is computed once in its own column so the
    range tests below reference it instead of repeating the parse."""
    c = F.col(addr_col)
    step = df.withColumn("_ip4", ipv4_to_long(c))
    n = F.col("_ip4")
    v6 = F.when(c.contains(":"), _ipv6_global(c)).otherwise(F.lit(False))
    return step.withColumn(out_col, F.when(n.isNotNull(), ~_ipv4_special(n)).otherwise(v6)).drop("_ip4")
