"""A fact table stored so that the rows of a few orders or users are found without reading most of it.

Rows are laid along a space-filling curve through the ranks of several columns, so every
small part of a file spans a narrow range of each.  Readers skip the parts whose ranges or
Bloom filters rule a value out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import FACT_COLUMNS, FACT_DDL

_BITS = 6
# Up to this many values of one list are tested against ranges and Bloom filters one by one.
_PUSHED_VALUES = 10


def _rank(value: Column, bounds: Column) -> Column:
    """How many of the ``bounds`` a value has reached."""
    return F.size(F.filter(bounds, lambda x: x <= value)).cast("long")


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """Where a row lies on a Z-order curve through the ranks of ``columns``; null ranks first.

    Ranks are counted in quantiles of the data (2**6 per column, read in one pass), so skewed
    columns are cut evenly too.
    """
    steps = [i / 2**_BITS for i in range(1, 2**_BITS)]
    cuts = df.agg(*[F.percentile_approx(c, steps, 1000).alias(c) for c in columns]).first()
    position = F.lit(0).cast("long")
    for place, column in enumerate(columns):
        bounds = F.array(*[F.lit(x) for x in sorted(set(cuts[column] or []))]).cast("array<bigint>")
        rank = _rank(F.col(column), bounds)
        for bit in range(_BITS):
            own = F.shiftright(rank, bit).bitwiseAND(1)
            position = position.bitwiseOR(F.shiftleft(own, bit * len(columns) + place))
    return position


def write_clustered(fact: DataFrame, folder: str, columns: tuple[str, ...] = ("order_id", "user_id"), files: int | None = None,
                    part_bytes: int = 16 * 2**20) -> None:
    """Store fact rows in a new ``folder``, clustered by ``columns`` and with Bloom filters on them.

    One range shuffle; a value with very many rows is spread over files by the other columns.
    ``part_bytes`` is the size of the parts that a reader can skip.
    """
    placed = fact.select(*FACT_COLUMNS).withColumn("_position", curve_position(fact, list(columns)))
    keys = ["_position", *columns, "product_id", "created_at"]
    ranged = placed.repartitionByRange(files, *keys) if files else placed.repartitionByRange(*keys)
    writer = ranged.sortWithinPartitions(*keys).drop("_position").write.option("parquet.block.size", part_bytes)
    for column in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(folder)


def order_lines_of(spark: SparkSession, folder: str, order_ids: list[int | None]) -> DataFrame:
    """All fact rows of the given order numbers, repeated rows included; null finds nothing.

    The numbers reach the scan in short lists, each of which can rule out parts of a file.
    """
    wanted, found = sorted({x for x in order_ids if x is not None}), F.lit(False)
    for low in range(0, len(wanted), _PUSHED_VALUES):
        found = found | F.col("order_id").isin(wanted[low:low + _PUSHED_VALUES])
    return spark.read.schema(FACT_DDL).parquet(folder).where(found)
