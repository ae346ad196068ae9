"""Text helpers: Unicode-aware trimming, truncation and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping text: the Unicode White_Space
# set plus the ASCII separators U+001C..U+001F, as Python's str.strip removes them.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_OUTER_WS = "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _OUTER_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of white space into one blank and strip the ends."""
    c = F.col(c) if isinstance(c, str) else c
    return strip_ws(F.regexp_replace(c, WHITE_SPACE_CLASS + "+", " "))


def shorten(c: Column | str, limit: int, keep: int) -> Column:
    """Text longer than ``limit`` becomes its first ``keep`` characters and '...'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, keep), F.lit("..."))).otherwise(c)


def percent_text(fraction: Column, decimals: int = 2) -> Column:
    """A share as percent text with fixed decimals, e.g. 0.9753 -> '97.53%' (null stays null).

    Rounding follows the exact binary value of share x 100 (so 74.725, stored
    just below the half, gives '74.72'), as printf-style formatting does.
    Shares here are at most 1, so no thousands separator can appear.
    """
    return F.when(fraction.isNotNull(),
                  F.concat(F.format_number(fraction * F.lit(100.0), decimals), F.lit("%")))
