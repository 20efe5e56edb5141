"""Test that operators that shuffle return the same rows after repeated shuffle output loss."""

import pytest

import corpus_pipeline
from tallyflow.llm import queries
from tests.comparing import to_multiset
from tests.losses import losing_shuffle_output


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.deduplicated_lines, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_lake, as_if_large, query
):
    expected = to_multiset(query(spark, small_lake))
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = to_multiset(query(spark, small_lake))
    assert affected_job_ids and expected and actual == expected
