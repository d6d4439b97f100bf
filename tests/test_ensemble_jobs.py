"""Score-table and training-log jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from lexiflow.plans import ensemble_jobs as J
from lexiflow.plans import ensemble_sql as S
from tests.oracle import assert_matches_sql

CASES = [
    (J.blend_mean, S.BLEND_MEAN_SQL),
    (J.blend_weighted, S.BLEND_WEIGHTED_SQL),
    (J.blend_rank, S.BLEND_RANK_SQL),
    (J.blend_rank_weighted, S.BLEND_RANK_WEIGHTED_SQL),
    (J.blend_report, S.BLEND_REPORT_SQL),
    (J.model_fold_report, S.MODEL_FOLD_REPORT_SQL),
    (J.average_rank, S.AVERAGE_RANK_SQL),
    (J.binary_log_loss, S.BINARY_LOG_LOSS_SQL),
    (J.best_checkpoints, S.BEST_CHECKPOINTS_SQL),
    (J.early_stop_epochs, S.EARLY_STOP_EPOCHS_SQL),
    (J.block_means, S.BLOCK_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), sql, folder)
