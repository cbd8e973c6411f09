"""Shortest paths against brute force; chains of congested links on a small made-up network."""

import itertools
import random

from pyspark.sql import functions as F

from roadflow.operators import network
from roadflow.operators.network import dijkstra


def _floyd(nodes, edges):
    inf = float("inf")
    d = {(a, b): (0.0 if a == b else inf) for a in nodes for b in nodes}
    for _, a, b, c in edges:
        d[(a, b)] = min(d[(a, b)], c)
    for k, i, j in itertools.product(nodes, nodes, nodes):
        if d[(i, k)] + d[(k, j)] < d[(i, j)]:
            d[(i, j)] = d[(i, k)] + d[(k, j)]
    return d


def test_dijkstra_matches_floyd_warshall():
    rng = random.Random(7)
    nodes = [f"N{i}" for i in range(12)]
    edges = [(f"{a}{b}", a, b, float(rng.randint(1, 9))) for a in nodes for b in nodes
             if a != b and rng.random() < 0.25]
    adjacency = {}
    for link, a, b, c in edges:
        adjacency.setdefault(a, []).append((link, b, c))
    best = _floyd(nodes, edges)
    for origin in nodes:
        got = dijkstra(adjacency, origin)
        for dest in nodes:
            if best[(origin, dest)] == float("inf"):
                assert dest not in got
            else:
                assert got[dest][0] == best[(origin, dest)]


def test_fewest_hops_among_equal_costs():
    adjacency = {"A": [("AB", "B", 1.0), ("AC", "C", 2.0)], "B": [("BC", "C", 1.0)]}
    assert dijkstra(adjacency, "A")["C"] == (2.0, 1)


def _links(spark, rows):
    return spark.createDataFrame(
        [(s + e, s, e, length, speed) for s, e, length, speed in rows],
        "link string, start_node string, end_node string, length double, free_flow_speed double")


def test_free_flow_paths_and_isochrones(spark):
    links = _links(spark, [("A", "B", 100.0, 10.0), ("B", "C", 100.0, 10.0), ("A", "C", 300.0, 10.0),
                           ("C", "D", 5000.0, 10.0)])
    paths = {(r["origin"], r["destination"]): (r["travel_time"], r["hops"])
             for r in network.free_flow_paths(links).collect()}
    assert paths[("A", "C")] == (20.0, 2)
    assert paths[("A", "D")] == (520.0, 3)
    assert ("D", "A") not in paths
    iso = {r["junction"]: (r["reachable"], r["farthest"])
           for r in network.isochrones(links, network.free_flow_paths(links), 300.0).collect()}
    assert iso == {"A": (2, 20.0), "B": (1, 10.0), "C": (0, None), "D": (0, None)}


def test_congested_chains_join_links_through_junctions(spark):
    links = _links(spark, [("A", "B", 100.0, 10.0), ("B", "C", 100.0, 10.0), ("C", "D", 100.0, 10.0),
                           ("X", "Y", 100.0, 10.0), ("D", "E", 100.0, 10.0)])
    speeds = spark.createDataFrame(
        [(5.0, "AB", 1.0), (5.0, "BC", 1.0), (5.0, "CD", 9.0), (5.0, "XY", 1.0), (5.0, "DE", 1.0),
         (10.0, "CD", 1.0), (10.0, "DE", 2.0)], "t double, link string, mean_speed double")
    got = {(r["t"], r["chain_id"], r["links"], r["total_length"])
           for r in network.congested_chains(speeds, links).collect()}
    assert got == {(5.0, "AB", 2, 200.0), (10.0, "CD", 2, 200.0)}
    assert network.congested_chains(speeds.where(F.col("t") == 99), links).count() == 0


def test_observed_paths_use_the_hour_and_fall_back_to_free_flow(spark):
    # A-B-C takes 20 s at free flow, A-C 30 s. In hour 1 link AB was driven in 25 and 35 s.
    links = _links(spark, [("A", "B", 100.0, 10.0), ("B", "C", 100.0, 10.0), ("A", "C", 300.0, 10.0)])
    visits = spark.createDataFrame(
        [("AB", 3700.0, 3725.0, 25.0), ("AB", 3800.0, 3835.0, 35.0), ("AB", 3900.0, None, None)],
        "link string, entry_t double, exit_t double, travel_time double")
    trips = spark.createDataFrame([("A", "C", 10.0), ("A", "C", 3650.0), ("A", "B", 3650.0), ("C", "A", 3650.0)],
                                  "orig string, dest string, departure_t double")
    got = {tuple(r) for r in network.observed_paths(links, visits, trips).collect()}
    assert got == {(0, "A", "C", 20.0), (1, "A", "C", 30.0), (1, "A", "B", 30.0)}
