"""The class of a flow: its label without outer white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_ws

# Text that stands for a missing label once labels are turned into classes
# for training (a missing label becomes a class of its own).
MISSING_CLASS = "nan"


def class_of(label: Column | str = "label") -> Column:
    """Stripped label; null labels stay null (they belong to no class)."""
    return strip_ws(label)


def training_class_of(label: Column | str = "label") -> Column:
    """Stripped label, with a null label turned into the class 'nan'."""
    return F.coalesce(strip_ws(label), F.lit(MISSING_CLASS))
