"""Scoring of arriving incidents, class probabilities, and scoring with models that a stream has just trained."""

from __future__ import annotations

import math
import os

from streamfit.plans import scoring
from streamfit.sources.tables import read_table


def test_probabilities_agree_with_the_predictions(spark, small_dir):
    codes = {r.name: r.code for r in read_table(spark, small_dir, "offense_codes").collect()}
    scored = {r.id: r for r in scoring.batch_score_saved_models(spark, small_dir).collect()}
    got = scoring.class_probabilities(spark, small_dir).collect()
    assert {r.id for r in got} == set(scored)
    for r in got:
        for shares, name in ((r.mnb, scored[r.id].mnb_label), (r.mlp, scored[r.id].mlp_label)):
            assert len(shares) == 39 and math.isclose(sum(shares), 1)
            assert math.isclose(shares[codes[name] - 1], max(shares), rel_tol=1e-9)
