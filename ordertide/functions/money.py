"""Money display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(value: Column) -> Column:
    """Two-decimal text of a double, half up on its shortest decimal form; null stays null.

    Java's formatter rounds the shortest decimal form half up, so 0.125 gives 0.13
    and 2.675 gives 2.68; there is no thousands separator.
    """
    return F.when(value.isNotNull(), F.format_string("%.2f", value))
