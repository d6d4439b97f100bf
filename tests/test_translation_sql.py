"""Translation preparation jobs against their reference SQL."""

from __future__ import annotations

import pytest
from tests.oracle import assert_matches_sql


def test_padded_sequences_match_sql(spark, sf001):
    from lexiflow.plans import vector_jobs as V
    from lexiflow.plans import vector_sql as VS

    assert_matches_sql(V.padded_review_sequences(spark, sf001), VS.PADDED_REVIEW_SEQUENCES_SQL, sf001)
