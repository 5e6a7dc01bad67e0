"""Feature combinations and cluster counts against plain recomputation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from streamfit.operators import cluster_counts
from streamfit.plans import labelled

ROWS_SQL = labelled.VALID_INCIDENTS_CTE + """
SELECT pddis, isodow(dates) AS dow, s0, s1, day(dates) AS day, hour, minute, year, label, holdout FROM split
"""


def test_no_more_clusters_than_distinct_points(spark):
    rows = spark.range(60).select((F.col("id") % 2).alias("a"), F.lit(0.0).alias("b"), (F.col("id") % 3 / 100).alias("c"))
    got = cluster_counts.compare(rows, range(2, 13), ("a",), ("b", "c"))
    assert sorted(got) == [2, 3, 4, 5, 6] and got[6][1] < 1e-20 < got[5][1]
    assert cluster_counts.compare(rows.limit(0), range(2, 13), ("a",), ("b", "c")) == {}
