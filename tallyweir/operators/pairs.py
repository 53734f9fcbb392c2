"""Generate all pairs of members within each group, for pairwise results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from tallyweir.operators.skew import group_rows


def generate_group_pairs(
    members: DataFrame, group_col: str, member_col: str, size: str
) -> DataFrame:
    """Return each pair of distinct members of a group once, as ``a`` < ``b``, with the group's other columns.

    ``size`` names the column with the group's member count. A large group is split into tiles, and each pair
    of tiles gets its own join key, which distributes the group's pairs across the cluster.
    """
    num_tiles = ceil(col(size) / group_rows(members.sparkSession) ** 0.5)
    member_tile = pmod(xxhash64(member_col), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = members.select(
        "*", member_tile.alias("tile_a"), all_tiles.alias("tile_b")
    ).withColumnRenamed(member_col, "a")
    right = members.select(
        group_col,
        col(member_col).alias("b"),
        all_tiles.alias("tile_a"),
        member_tile.alias("tile_b"),
    )
    # Force a sort-merge join. A broadcast join would generate all of a group's pairs in the few tasks holding its members.
    joined = left.join(right.hint("merge"), [group_col, "tile_a", "tile_b"])
    return joined.filter("a < b").drop("tile_a", "tile_b")
