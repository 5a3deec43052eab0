"""Splitting of large groups into pairs of blocks, so that no task holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2048


def pair_blocks(members: DataFrame, sizes: DataFrame, keys: list[str], id_column: str = "id") -> DataFrame:
    """Members of the groups in sizes (keys, members), dealt to cells (keys, x, y).

    Any two members of a group meet in exactly one cell. side is the member's own block, which
    must differ between two members of a cell with x < y; it is -1 in cells with x = y, where all
    pairs count.
    """
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = members.join(sizes, keys).withColumn("own", F.pmod(F.xxhash64(id_column), parts).cast("int"))
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda o: F.struct(F.least("own", o).alias("x"), F.greatest("own", o).alias("y")))
    spread = dealt.withColumn("cell", F.explode(cells)).withColumns({"x": F.col("cell.x"), "y": F.col("cell.y")})
    return spread.withColumn("side", F.when(F.col("x") == F.col("y"), -1).otherwise(F.col("own"))).drop("cell", "own", "members")
