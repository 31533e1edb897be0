"""Seeded uniform numbers that do not depend on partitioning.

``rand(seed)`` depends on how rows fall into partitions, so generated data would change with
the cluster. Here a uniform is a pure function of a seed and the row's coordinates: the first
8 hex digits of ``md5("seed:part1:part2:...")`` read as an unsigned 32-bit integer, over 2^32.
The same formula in any SQL engine with ``md5`` gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, *parts: Column | str | int) -> Column:
    """A double in [0, 1) determined by the seed and the given parts."""
    cols = [F.lit(str(seed))] + [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    digits = F.substr(F.md5(F.concat_ws(":", *[c.cast("string") for c in cols])), F.lit(1), F.lit(8))
    return F.conv(digits, 16, 10).cast("long") / F.lit(4294967296.0)
