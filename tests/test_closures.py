"""Link closures against searching the whole network again without each link."""

import random

import pytest

from roadflow import schemas
from roadflow.operators.closures import closure_impact


def _shortest(edges, nodes):
    far = {(a, b): 0.0 if a == b else float("inf") for a in nodes for b in nodes}
    for _, a, b, cost in edges:
        far[a, b] = min(far[a, b], cost)
    for k in nodes:
        for a in nodes:
            for b in nodes:
                far[a, b] = min(far[a, b], far[a, k] + far[k, b])
    return far


def test_closures_equal_searching_again(spark):
    r = random.Random(4)
    nodes = [f"J{i}" for i in range(9)]
    # A made-up network with parallel links, ties and a junction that only one link reaches.
    edges = [(f"L{i}", *r.sample(nodes[:8], 2), float(r.randint(1, 4))) for i in range(22)]
    edges += [("twin", *edges[0][1:]), ("only", "J0", "J8", 2.0)]
    trips = [(i, *r.sample(nodes, 2), r.choice([None, 1, 5])) for i in range(60)] + [(99, "J1", "J1", 5), (98, "J0", "far", 5)]
    links = spark.createDataFrame([(n, a, b, 10.0 * c, 10.0, 1, 0.2, 0, 0.0, 0.0, 0.0, 0.0) for n, a, b, c in edges], schemas.ROAD_LINKS)
    got = {row["link"]: tuple(row)[1:] for row in
           closure_impact(links, spark.createDataFrame(trips, "name long, orig string, dest string, dn int")).collect()}
    base = _shortest(edges, nodes)
    assert set(got) == {e[0] for e in edges}
    for edge in edges:
        far = _shortest([e for e in edges if e is not edge], nodes)
        affected = cut = added = 0
        for _, a, b, dn in trips:
            if a == b or base.get((a, b), float("inf")) == float("inf"):
                continue
            if far[a, b] == float("inf"):
                cut += dn or 0
            elif far[a, b] > base[a, b]:
                affected, added = affected + (dn or 0), added + (dn or 0) * (far[a, b] - base[a, b])
        assert got[edge[0]] == (affected, cut, pytest.approx(added)), edge
    assert got["only"][1] > 0 and any(v[0] for v in got.values())
