"""Plan shape: filters and projections reach the scan, top-N is a window group limit,
batch jobs stay in the JVM, and the region lookup is an equi-join."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import flows, orders, records, urls, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_topic_filter_and_columns_reach_the_scan(spark, small):
    p = plan(records.prefix_lines_upper(spark, small))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(value), EqualTo(topic,word_lines), StringStartsWith(value,qu)]" in p
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in p


def test_top_teachers_uses_window_group_limit(spark, small):
    assert "WindowGroupLimit" in plan(urls.url_top_teachers(spark, small))


@pytest.mark.parametrize("job", [flows.flow_gap_sessions, orders.revenue_by_province,
                                 records.word_count, users.user_area_names, orders.order_cogroup])
def test_batch_jobs_have_no_python_evaluation(spark, small, job):
    p = plan(job(spark, small))
    assert "PythonEval" not in p and "ArrowEval" not in p and "FlatMapGroupsInPandas" not in p


def test_region_lookup_is_an_equi_join(spark, small):
    p = plan(orders.revenue_by_province(spark, small))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p
