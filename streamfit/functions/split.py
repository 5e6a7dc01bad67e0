"""Seeded, repeatable hold-out split.

A row is held out when the first 8 hexadecimal digits of ``md5('<seed>:<batch>:<row>')``
compare below ``share * 16^8`` as text. The flag depends only on the seed, the batch id and the
row id, so it is the same on any partitioning, on a replayed batch and for every model.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamfit import presets


def holdout_threshold(share: float) -> str:
    """The 8-digit hexadecimal cut-off for a hold-out ``share`` in [0, 1]."""
    value = min(max(math.floor(share * 16 ** 8), 0), 16 ** 8 - 1)
    return f"{value:08x}"


def holdout_flag(batch: Column, row: Column, seed: int = presets.HOLDOUT_SEED,
                 share: float = presets.HOLDOUT_SHARE) -> Column:
    """True when the row (``batch``, ``row``) falls on the hold-out side."""
    key = F.concat(F.lit(f"{seed}:"), batch.cast("string"), F.lit(":"), row.cast("string"))
    return F.substring(F.md5(key), 1, 8) < F.lit(holdout_threshold(share))
