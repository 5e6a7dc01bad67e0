"""Class probabilities from the scores of saved models."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from streamfit.operators.models import NetworkModel
from streamfit.operators.naive_bayes import NaiveBayesModel


def shares(scores: np.ndarray) -> np.ndarray:
    """``exp(score)`` over its sum in each row; minus infinity gives 0, and large scores don't overflow."""
    parts = np.exp(scores - scores.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def add(rows: DataFrame, bayes: NaiveBayesModel, network: NetworkModel, codes: Sequence[int]) -> DataFrame:
    """``id`` of ``rows`` with the lists ``mnb`` and ``mlp``: one probability for each of ``codes``, in their order."""
    place = {c: i for i, c in enumerate(codes)}
    known = [(place[c], prior, w) for c, prior, w in bayes.log_parameters() if c in place]
    inputs = list(dict.fromkeys([*bayes.features, *network.features]))

    def score(batches):
        for batch in batches:
            x = {f: batch[f].to_numpy(float) for f in inputs}
            mnb = np.full((len(batch), len(codes)), -np.inf)
            for i, prior, w in known:
                mnb[:, i] = prior + sum(x[f] * v for f, v in zip(bayes.features, w))
            mlp = np.full((len(batch), len(codes)), -np.inf)
            outputs = network.outputs(np.column_stack([x[f] for f in network.features]))
            for i, c in enumerate(network.labels):
                if c in place:
                    mlp[:, place[c]] = outputs[:, i]
            yield pd.DataFrame({"id": batch["id"], "mnb": shares(mnb).tolist() if known else None, "mlp": shares(mlp).tolist()})
    return rows.select("id", *inputs).mapInPandas(score, "id long, mnb array<double>, mlp array<double>")


# Tasks get this module by value, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
