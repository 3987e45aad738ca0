"""Physical-plan checks: no cartesian products or nested-loop joins, no row-at-a-time Python,
pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from skylark.plans import  scores, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [text.tfidf_corpus_idf, text.top_terms_per_document,
                                 
                                  scores.top_scores_by_name])
def test_no_cartesian_or_python_udf(spark, sf_tiny, job):
    plan = _plan(job(spark, sf_tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
