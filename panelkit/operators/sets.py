"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def stitch_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
