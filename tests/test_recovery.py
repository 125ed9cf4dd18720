"""Check that jobs with intermediate results do not depend on executor-local state."""

import pytest

from roadpulse.plans.registry import all_queries, expected_sql
from roadpulse.session import checkpointed
from tests.support import (
    assert_matches_sql,
    simulate_executor_loss,
    require_sample_data_dir,
)


@pytest.mark.parametrize(
    "name", ["track_jams", "critical_locations", "relocate_events_as_of"]
)
def test_query_recovers_from_executor_loss_after_each_checkpoint(
    spark, monkeypatch, name
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    query = all_queries()[name]
    data_dir = require_sample_data_dir("sf0.001")
    assert assert_matches_sql(query(spark, data_dir), expected_sql(query), data_dir) > 0


def test_checkpoint_is_reused_but_derived_dataframe_gets_new_checkpoint(spark):
    checkpointed_df = checkpointed(spark.range(5))
    derived_df = checkpointed_df.filter("id > 1")
    assert checkpointed(checkpointed_df) is checkpointed_df
    assert (
        checkpointed(derived_df) is not derived_df
        and checkpointed(derived_df).count() == 3
    )
