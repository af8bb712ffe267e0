"""Split overfull cells of a similarity join into tiles, so that no task holds a whole hot cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.storage import written


def tiles(rows: DataFrame, cell: str, member: str, limit: int) -> DataFrame:
    """Add ``tile`` (array: two parts of a cell that meet there) and ``part`` (the row's own).

    A cell with up to ``limit`` rows is one tile. A larger one is dealt by ``member`` into
    parts of about ``limit`` rows, and each pair of parts gets a tile: two rows of a cell
    always meet, and a tile holds about twice ``limit`` rows however hot the cell is.
    """
    large = written(rows.groupBy(cell).count().where(F.col("count") > limit)
                    .select(cell, F.ceil(F.col("count") / limit).cast("int").alias("parts")), "large-cells")
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(member), F.col("parts"))).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1),
                        lambda other: F.array(F.least(other, F.col("part")), F.greatest(other, F.col("part"))))
    return (rows.join(large, cell, "left").withColumn("part", part)
            .withColumn("tile", F.explode(meets)).drop("parts"))
