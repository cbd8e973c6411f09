"""Log repairs worked out by hand, and the stored log's layout."""

from roadflow import schemas
from roadflow.operators import repair, trips
from roadflow.sources import bucketed


def _repaired(spark, rows, names=("AB", "BC", "ab2", "AB2")):
    links = spark.createDataFrame([(n, "A", "B", 500.0, 10.0, 1, 0.2, 0, 0.0, 0.0, 1.0, 1.0) for n in names], schemas.ROAD_LINKS)
    log = spark.createDataFrame([(n, dn, "A", "C", float(t), link, 1.0, 1.0, 1.0) for n, dn, t, link in rows], schemas.LOG)
    valid = repair.valid_links(links)
    out = repair.with_usable(repair.repair_log(log, valid), valid)
    return sorted((r["name"], r["t"], r["link"] or "", r["dn"] or 0, r["repaired"], r["usable"]) for r in out.collect())


def test_links_are_respelt(spark):
    rows = [(1, 5, 0, " ab "), (1, 5, 5, "AB"), (1, 5, 10, "Ab2"), (1, 5, 15, "ab2"), (1, 5, 20, "XY"), (1, 5, 25, " Trip_End")]
    assert _repaired(spark, rows) == [
        (1, 0, "AB", 5, True, True), (1, 5, "AB", 5, False, True), (1, 10, "AB2", 5, True, True),
        (1, 15, "ab2", 5, False, True), (1, 20, "XY", 5, False, False), (1, 25, "trip_end", 5, True, True)]


def test_missing_links_need_equal_neighbours(spark):
    rows = [(1, 5, 0, "AB"), (1, 5, 5, None), (1, 5, 10, None), (1, 5, 15, "ab"), (1, 5, 20, None), (1, 5, 25, "BC"),
            (2, 5, 0, "AB"), (2, 5, 0, "BC"), (2, 5, 5, None), (2, 5, 10, "BC"),  # two links at the same time
            (3, 5, 0, None), (3, 5, 5, "AB"), (3, 5, 5, None), (3, 5, 10, "AB"), (3, 5, 10, None)]
    filled = {(r[0], r[1], r[2]) for r in _repaired(spark, rows)}
    assert {(1, 5, "AB"), (1, 10, "AB"), (1, 20, ""), (2, 5, ""), (3, 0, ""), (3, 10, "")} <= filled
    # A link at the row's own time is no neighbour; the ones around it are.
    assert (3, 5, "") in filled


def test_sizes_and_repeated_rows(spark):
    rows = [(1, None, 0, "AB"), (1, 3, 5, "AB"), (1, 4, 10, "AB"), (1, 4, 10, "AB"), (2, None, 0, "AB"), (2, None, -5, "AB")]
    assert _repaired(spark, rows) == [
        (1, 0, "AB", 4, True, True), (1, 5, "AB", 3, False, True), (1, 10, "AB", 4, False, True),
        (2, -5, "AB", 0, False, False), (2, 0, "AB", 0, False, True)]


def test_stored_log_needs_no_shuffle_for_trips(spark, data_root, scratch):
    from roadflow.sources import tables
    log = tables.read_log(spark, f"{data_root}/sf0.001").where("link is not null").distinct()
    stored = bucketed.write_bucketed(log, "log_in_buckets", f"{scratch}/log", "name", "t")
    try:
        plan = trips.link_visits(stored)._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Bucketed: true" in plan
        assert sorted(map(tuple, trips.link_visits(stored).collect()), key=str) == \
            sorted(map(tuple, trips.link_visits(trips.clean_log(log)).collect()), key=str)
    finally:
        spark.sql("DROP TABLE log_in_buckets")
