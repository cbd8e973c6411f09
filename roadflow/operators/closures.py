"""What closing a link would cost the day's trips.

For each origin, the shortest paths form a tree.  Closing a link that is not in it changes
nothing.  Closing one that is changes only the junctions below it, so only these are searched
again, starting from the open links that lead to them from the rest of the tree.  That is a
small part of the network for most links, where a search from scratch would visit all of it.

Origins are dealt into groups, each with a copy of the network; what comes back is one row per
link and group.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Seconds by which a path must get longer to count as affected.
LEAST_DELAY = 1e-6

Edges = dict[str, list[tuple[str, str, float]]]  # node -> (link, node at its other end, cost)


def _settle(heap: list[tuple[float, str, str]], ahead: Edges, inside: set[str] | None,
            closed: str) -> dict[str, tuple[float, str]]:
    """Finish a search from ``heap`` (cost, node, link taken) within the nodes ``inside``, all if
    None; cost and last link of each node reached."""
    best: dict[str, tuple[float, str]] = {}
    heapq.heapify(heap)
    while heap:
        cost, node, link = heapq.heappop(heap)
        if node in best:
            continue
        best[node] = (cost, link)
        for way, other, own in ahead.get(node, ()):
            if other not in best and way != closed and (inside is None or other in inside):
                heapq.heappush(heap, (cost + own, other, way))
    return best


def closure_costs(ahead: Edges, behind: Edges, origin: str, demand: dict[str, int]) -> list[tuple[str, int, int, float]]:
    """(link, affected weight, cut off weight, added weighted time) for each link whose closure
    may touch ``demand``, the weight of each destination from ``origin``."""
    best = _settle([(0.0, origin, "")], ahead, None, "")
    starts = {link: node for node in best for link, _, _ in ahead.get(node, ())}
    below: dict[str, list[str]] = {}
    for node, (_, link) in best.items():
        if link:
            below.setdefault(starts[link], []).append(node)
    # From the leaves up: junctions whose subtree holds a destination.
    wanted = {node for node in demand if node in best and node != origin}
    for node in reversed(best):
        if node in wanted and best[node][1]:
            wanted.add(starts[best[node][1]])
    out = []
    for top in wanted - {origin}:
        link = best[top][1]
        part, todo = {top}, [top]
        while todo:
            new = below.get(todo.pop(), [])
            part.update(new)
            todo.extend(new)
        entries = [(best[other][0] + own, node, way) for node in part for way, other, own in behind.get(node, ())
                   if other in best and other not in part and way != link]
        again = _settle(entries, ahead, part, link)
        affected = cut = 0
        added = 0.0
        for node in part & demand.keys():
            if node not in again:
                cut += demand[node]
            elif again[node][0] - best[node][0] > LEAST_DELAY:
                affected += demand[node]
                added += demand[node] * (again[node][0] - best[node][0])
        out.append((link, affected, cut, added))
    return out


def closure_impact(links: DataFrame, trips: DataFrame) -> DataFrame:
    """Per link, what its closure would do to the trips at free flow: vehicles whose shortest
    path gets longer, vehicles left without a path, and the added vehicle-seconds.

    A trip counts from its origin to its destination, whatever route it took."""
    width = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    demand = (trips.where(F.col("orig") != F.col("dest")).groupBy("orig", "dest")
              .agg(F.sum(F.coalesce("dn", F.lit(0))).alias("weight"))
              .withColumn("_bucket", F.pmod(F.xxhash64("orig"), F.lit(width)).cast("int")))
    network = (links.select("link", "start_node", "end_node", (F.col("length") / F.col("free_flow_speed")).alias("cost"))
               .withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))))

    def cost(pairs: pd.DataFrame, roads: pd.DataFrame) -> pd.DataFrame:
        ahead: Edges = {}
        behind: Edges = {}
        for link, start, end, own in zip(*(roads[c] for c in ("link", "start_node", "end_node", "cost"))):
            ahead.setdefault(start, []).append((link, end, own))
            behind.setdefault(end, []).append((link, start, own))
        rows = [row for origin, own in pairs.groupby("orig")
                for row in closure_costs(ahead, behind, origin, dict(zip(own["dest"], own["weight"])))]
        found = pd.DataFrame(rows, columns=["link", "affected", "cut", "added"])
        return found.groupby("link", as_index=False).sum()

    found = (demand.groupBy("_bucket").cogroup(network.groupBy("_bucket"))
             .applyInPandas(cost, "link string, affected bigint, cut bigint, added double")
             .groupBy("link").agg(F.sum("affected").alias("affected"), F.sum("cut").alias("cut"), F.sum("added").alias("added")))
    return (links.select("link").join(found, "link", "left")
            .select("link", F.coalesce("affected", F.lit(0)).cast("bigint").alias("affected_vehicles"),
                    F.coalesce("cut", F.lit(0)).cast("bigint").alias("cut_off_vehicles"),
                    F.coalesce("added", F.lit(0.0)).alias("added_time")))
