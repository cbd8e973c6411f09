"""Every job runs on tables without rows (a fresh deployment) and keeps its schema."""

import pyarrow.parquet as pq
import pytest

from roadflow import run

TABLES = ("road_links", "trajectory_log", "position_messages", "stored_positions", "stored_link_stats")


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for t in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{t}.parquet")
        pq.write_table(table if t == "road_links" else table.slice(0, 0), str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(run.jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    rows = run.jobs()[name](spark, empty_dir).collect()
    if name == "network_summary":
        assert len(rows) == 1 and rows[0]["total_trips"] == 0 and rows[0]["mean_travel_time"] is None
    elif name in ("link_summary", "link_demand"):
        assert len(rows) > 0 and all(r["traffic_volume"] == 0 for r in rows)
    elif name == "link_closure_impact":
        assert len(rows) > 0 and all(tuple(r)[1:] == (0, 0, 0.0) for r in rows)
    elif name == "free_flow_shortest_paths" or name == "free_flow_isochrones":
        assert len(rows) > 0
    else:
        assert rows == []
