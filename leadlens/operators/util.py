"""Planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows with one join value that a single task may take.
HEAVY_ROWS = 1_000_000


def join_heavy(many: DataFrame, few: DataFrame, on: list[str], heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Inner equi-join where one value (a shared phone, a blank email) may hold a large part of ``many``.

    Values with more than ``heavy_rows`` rows are found first. Their rows are dealt out over as many
    parts as it takes, and the rows of ``few`` with such a value go to each part; all others
    stay in part 0. The result is that of a plain join.
    """
    heavy = many.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > heavy_rows).select(
        *on, F.ceil(F.col("_n") / heavy_rows).alias("_parts"))
    dealt = (many.withColumn("_row", F.monotonically_increasing_id()).join(heavy, on, "left")
             .withColumn("_part", F.coalesce(F.expr("_row % _parts"), F.lit(0))).drop("_row", "_parts"))
    copied = (few.join(heavy, on, "left")
              .withColumn("_part", F.explode(F.expr("sequence(0, coalesce(_parts, 1) - 1)"))).drop("_parts"))
    return dealt.join(copied, [*on, "_part"]).drop("_part")
