"""Quality scores equal those of the textbook formula with inverted covariances."""

from __future__ import annotations

import numpy as np
import pytest

from basketflow.llm.quality import SHRINKAGE, STATISTICS, fit_quality, score_quality


def test_scores_follow_from_class_means_and_covariances(spark):
    rng, n = np.random.default_rng(4), len(STATISTICS)
    label = np.arange(300) % 3 == 0
    x = rng.normal(size=(300, n)) * np.where(label, 1.0, 0.6)[:, None] + 0.4 * label[:, None]
    x[:, 1] += 0.5 * x[:, 0]
    statistics = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, statistics array<double>")
    learnt = np.arange(300) < 240
    marks = spark.createDataFrame([(i, int(label[i])) for i in range(240)] * 2 + [(999, 1)], "doc_id long, quality int")
    scored = {r["id"]: r["score"] for r in score_quality(statistics, fit_quality(statistics, marks)).collect()}

    of = {k: x[learnt & (label == k)] for k in (False, True)}
    own = {k: np.cov(rows.T, bias=True) for k, rows in of.items()}
    common = sum(len(of[k]) / 240 * own[k] for k in of)
    density = {}
    for k, rows in of.items():
        spread = (1 - SHRINKAGE) * own[k] + SHRINKAGE * common + 1e-4 * np.eye(n)
        away = x - rows.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        density[k] = len(rows) / 240 * np.exp(-distance / 2) / np.sqrt(np.linalg.det(spread))
    expected = density[True] / (density[True] + density[False])
    assert [scored[i] for i in range(300)] == pytest.approx(expected.tolist(), abs=1e-9)
    assert 0.01 < min(expected.std(), 1)
