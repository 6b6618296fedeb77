"""Approximate distinct counts and quantiles.

Both are mergeable sketches computed as partial aggregates: each task
summarises its rows, only the small sketches are shuffled, and a key that
holds a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values (HLL sketch).

    With ``lg_k=14`` the relative standard error is about 0.8%, and small
    sets (up to a few hundred values) are counted exactly, because the
    sketch keeps individual hashes until it fills.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_quantiles(col: Column | str, quantiles: Sequence[float],
                     accuracy: int = 10000) -> Column:
    """An array of values of ``col`` at the given quantiles.

    Each returned value is taken from the data; its rank is within
    ``n / accuracy`` of the exact rank.
    """
    return F.percentile_approx(col, list(quantiles), accuracy)
