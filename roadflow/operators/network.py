"""Path and connectivity questions on the road network.

Shortest paths: the searches are dealt into buckets by their origin (and hour), and each
bucket is cogrouped with a copy of the road network, which reaches it by a shuffle.  A task
runs Dijkstra for its origins with the standard library heap.  Work grows with the number of
searches and is spread over the cluster; the network never passes the driver.

Chains of congested links use min-label propagation as an iterative DataFrame plan.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import shared_dir

# Digits path costs are rounded to when equal-cost paths are compared by hop count.
COST_DIGITS = 9
# Rounds between two checkpoints of an iteration.
CHECKPOINT_EVERY = 5
# Groups that the searches of one hour are dealt into.
HOUR_BUCKETS = 8


def _materialise(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def dijkstra(adjacency: dict, origin: str, budget: float = float("inf")) -> dict:
    """Best (cost, hops) from ``origin`` to every reachable node.

    ``adjacency`` maps a node to [(link, next node, cost)].  Nodes farther than ``budget``
    may be left out.  Paths compare by cost rounded to COST_DIGITS, then by
    hop count.  Returns {node: (cost, hops)}.
    """
    best = {origin: (0.0, 0, 0.0)}
    heap = [(0.0, 0, 0.0, origin)]
    settled = set()
    while heap:
        rounded, hops, cost, node = heapq.heappop(heap)
        if node in settled:
            continue
        settled.add(node)
        for link, nxt, own in adjacency.get(node, ()):
            c = cost + own
            key = (round(c, COST_DIGITS), hops + 1)
            if key[0] > budget:
                continue
            seen = best.get(nxt)
            if seen is None or key < seen[:2]:
                best[nxt] = (key[0], key[1], c)
                heapq.heappush(heap, (key[0], key[1], c, nxt))
    return {n: (v[2], v[1]) for n, v in best.items()}


def _edges(links: DataFrame, cost: F.Column) -> DataFrame:
    return links.select("link", "start_node", "end_node", cost.cast("double").alias("cost"))


def _searches(sources: DataFrame, edges: DataFrame, keys: dict[str, str], width: int,
              budget: float = float("inf")) -> DataFrame:
    """Run a search for every row of ``sources`` (keys, origin) on the ``edges`` of its keys.

    ``keys`` maps key columns to their types; ``width`` is the number of buckets per key."""
    names = [*keys, "origin", "node", "cost", "hops"]

    def search(origins: pd.DataFrame, network: pd.DataFrame) -> pd.DataFrame:
        adjacency: dict = {}
        for link, start, end, cost in zip(*(network[c] for c in ("link", "start_node", "end_node", "cost"))):
            adjacency.setdefault(start, []).append((link, end, cost))
        rows = [(*row, node, cost, hops) for row in origins[[*keys, "origin"]].itertuples(index=False, name=None)
                for node, (cost, hops) in dijkstra(adjacency, row[-1], budget).items()]
        return pd.DataFrame(rows, columns=names)

    dealt = sources.withColumn("_bucket", F.pmod(F.xxhash64("origin"), F.lit(width)).cast("int"))
    copies = edges.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
    schema = ", ".join([*(f"{k} {t}" for k, t in keys.items()), "origin string, node string, cost double, hops int"])
    return (dealt.groupBy(*keys, "_bucket").cogroup(copies.groupBy(*keys, "_bucket"))
            .applyInPandas(search, schema))


def shortest_paths(links: DataFrame, sources: DataFrame, cost: F.Column,
                   budget: float = float("inf")) -> DataFrame:
    """(origin, node, cost, hops) for every source in ``sources.origin`` and reachable node."""
    width = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _searches(sources.select("origin").distinct(), _edges(links, cost), {}, width, budget)


def junctions(links: DataFrame) -> DataFrame:
    return (links.select(F.col("start_node").alias("junction"))
            .union(links.select(F.col("end_node").alias("junction"))).distinct())


def free_flow_paths(links: DataFrame, budget: float = float("inf")) -> DataFrame:
    """Shortest free-flow time and its hop count between every ordered junction pair, at
    least those within ``budget`` seconds."""
    sources = junctions(links).select(F.col("junction").alias("origin"))
    paths = shortest_paths(links, sources, F.col("length") / F.col("free_flow_speed"), budget)
    return (paths.where(F.col("node") != F.col("origin"))
            .select("origin", F.col("node").alias("destination"),
                    F.col("cost").alias("travel_time"), F.col("hops").cast("int").alias("hops")))


def isochrones(links: DataFrame, paths: DataFrame, budget: float = 300.0) -> DataFrame:
    """Per junction: junctions reachable within ``budget`` seconds and the farthest of them."""
    within = paths.where(F.col("travel_time") <= budget).groupBy("origin").agg(
        F.count(F.lit(1)).alias("reachable"), F.max("travel_time").alias("farthest"))
    j = junctions(links)
    out = j.join(within.withColumnRenamed("origin", "junction"), "junction", "left")
    return out.select("junction", F.coalesce("reachable", F.lit(0)).cast("bigint").alias("reachable"),
                      "farthest")


def observed_paths(links: DataFrame, visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Per departure hour, shortest travel time between the trips' origins and destinations.

    A link costs the mean travel time of its closed visits entered in that hour, or its
    free-flow time when it has none.  Only the (hour, origin) searches that trips need
    are run, each on the network with that hour's costs.
    """
    observed = (visits.where(F.col("exit_t").isNotNull())
                .groupBy(F.floor(F.col("entry_t") / 3600).cast("int").alias("hour"), "link")
                .agg(F.avg("travel_time").alias("cost")))
    wanted = (trips.where(F.col("orig") != F.col("dest"))
              .select(F.floor(F.col("departure_t") / 3600).cast("int").alias("hour"), "orig", "dest")
              .distinct())
    sources = wanted.select("hour", F.col("orig").alias("origin")).distinct()
    # One row: the hours that have searches.
    hours = sources.agg(F.collect_set("hour").alias("hours"))
    edges = (_edges(links, F.col("length") / F.col("free_flow_speed")).crossJoin(F.broadcast(hours))
             .withColumn("hour", F.explode("hours")).drop("hours")
             .join(observed.withColumnRenamed("cost", "_seen"), ["hour", "link"], "left")
             .withColumn("cost", F.coalesce("_seen", "cost")).drop("_seen"))
    paths = _searches(sources, edges, {"hour": "int"}, HOUR_BUCKETS)
    paths = paths.select("hour", F.col("origin").alias("orig"), F.col("node").alias("dest"),
                         F.col("cost").alias("travel_time"))
    return wanted.join(paths, ["hour", "orig", "dest"]).select("hour", "orig", "dest", "travel_time")


def detour_ratios(links: DataFrame, visits: DataFrame, trips: DataFrame) -> DataFrame:
    """For completed trips on known links: driven length against the shortest possible length."""
    net = links.select(F.col("link").alias("_lk"), F.col("length").alias("_len"))
    per_trip = (visits.join(net, visits["link"] == net["_lk"], "left")
                .groupBy("name").agg(F.sum("_len").alias("route_length"),
                                     F.count_if(F.col("_lk").isNull()).alias("_unknown")))
    done = (trips.where(F.col("completed") & (F.col("orig") != F.col("dest")))
            .select("name", "orig", "dest"))
    done = done.join(per_trip.where(F.col("_unknown") == 0), "name")
    sources = done.select(F.col("orig").alias("origin")).distinct()
    paths = shortest_paths(links, sources, F.col("length")).select(
        F.col("origin").alias("orig"), F.col("node").alias("dest"), F.col("cost").alias("shortest_length"))
    out = done.join(paths, ["orig", "dest"])
    return out.select("name", "route_length", "shortest_length",
                      (F.col("route_length") / F.col("shortest_length")).alias("detour_ratio"))


def congested_chains(link_speeds: DataFrame, links: DataFrame, ratio: float = 0.25) -> DataFrame:
    """Chains of adjacent congested links per instant (connected, direction ignored).

    ``link_speeds`` has (t, link, mean_speed).  Adjacency pairs are found per junction,
    so a pair list is bounded by the junction's degree, never by the number of links.
    """
    net = links.select("link", "start_node", "end_node", "length", "free_flow_speed")
    hot = (link_speeds.join(net, "link")
           .where(F.col("mean_speed") < F.lit(ratio) * F.col("free_flow_speed"))
           .select("t", "link", "start_node", "end_node", "length"))
    hot = _materialise(hot, CHECKPOINT_EVERY)
    a, b = hot.alias("a"), hot.alias("b")
    pairs = a.join(b, (F.col("a.t") == F.col("b.t")) & (F.col("a.end_node") == F.col("b.start_node"))
                   & (F.col("a.link") != F.col("b.link")))
    edges = pairs.select(F.col("a.t").alias("t"), F.col("a.link").alias("u"), F.col("b.link").alias("v"))
    edges = edges.union(edges.select("t", F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    edges = _materialise(edges, CHECKPOINT_EVERY)
    labels = hot.select("t", "link", F.col("link").alias("label"))
    round_no = 0
    previous = None
    while True:
        round_no += 1
        offered = (edges.join(labels.withColumnRenamed("link", "u"), ["t", "u"])
                   .groupBy("t", F.col("v").alias("link")).agg(F.min("label").alias("_offer")))
        updated = (labels.join(offered, ["t", "link"], "left")
                   .select("t", "link", F.least("label", F.coalesce("_offer", "label")).alias("label"),
                           (F.col("_offer") < F.col("label")).alias("_changed")))
        updated = _materialise(updated, round_no)
        # A full pass (fills the cache on every partition) that also tells whether any
        # label moved.
        changed = bool(updated.agg(F.max(F.col("_changed").cast("int"))).first()[0])
        if previous is not None:
            # The new round is materialised; the one before it is no longer needed.
            previous.unpersist()
        previous = updated
        labels = updated.drop("_changed")
        if not changed:
            break
    chains = labels.join(hot.select("t", "link", "length"), ["t", "link"]).groupBy("t", "label").agg(
        F.count(F.lit(1)).alias("links"), F.sum("length").alias("total_length"))
    return chains.where(F.col("links") >= 2).select("t", F.col("label").alias("chain_id"), "links",
                                                     "total_length")
