"""Plan checks: filters reach the scan, columns are pruned, no Python in the hot path."""

import pytest

from roadflow.plans import logs, stores


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_and_pruning_reach_the_scan(spark, data_root):
    plan = _plan(stores.fastest_links(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan
    assert "ReadSchema: struct<link:string,time:timestamp,vspeed:double>" in plan


@pytest.mark.parametrize("job", [stores.fastest_links, stores.least_used_links, stores.longest_routes,
                                 logs.trip_table, logs.link_summary, logs.network_hourly_kpis])
def test_no_python_udf(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_visits_shuffle_the_log_once(spark, data_root):
    plan = _plan(logs.link_visits(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_trips_reuse_the_visit_partitioning(spark, data_root):
    plan = _plan(logs.trip_table(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_decoding_parses_each_message_once(spark, data_root):
    from roadflow.plans import topic
    plan = _plan(topic.decode_positions(spark, f"{data_root}/sf0.001"))
    assert plan.count("from_json(") == 1


def test_statistics_of_a_stream_parse_each_message_once(spark, data_root, capsys):
    from roadflow.streaming import consumer, runner
    messages = runner.topic_stream(spark, f"{data_root}/sf0.001", file_name="position_messages.parquet")
    consumer.link_stats(consumer.decoded(messages)).explain()
    assert capsys.readouterr().out.count("from_json(") == 1
