"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each round, every node picks the node with the smallest hash among itself and its neighbours as
its leader, and the graph is contracted onto the leaders. The graph shrinks by a constant factor on
average, so the number of rounds is logarithmic in the component size, even for a long chain.
Once the edges fit within the broadcast limit, single-task union-find replaces the remaining rounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.disjoint_sets import leaders_of_links
from coursepulse.operators.joins import Lookup, get_broadcast_limit
from coursepulse.sources.scratch import ScratchTable


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge (``source``, ``target``, ...) in both directions."""
    forward = F.struct("source", "target")
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_columns = [
        column for column in links.columns if column not in ("source", "target")
    ]
    return links.select(F.inline(F.array(forward, reverse)), *other_columns)


def connected_components(links: DataFrame) -> DataFrame:
    """Return one row per ``node`` of the undirected edges (``source``, ``target``).

    ``component`` is the smallest node ID in the node's component, and ``size`` is its node count.
    """
    leaders = build_component_lookup(links).rows
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return Lookup.of(components, ["leader"]).join(leaders).drop("leader")


def build_component_lookup(links: DataFrame) -> Lookup:
    """Build a lookup from each linked ``node`` to its component's representative, ``leader``."""
    edges = ScratchTable(links.select("source", "target"))
    rounds: list[Lookup] = []
    while edges.count > get_broadcast_limit(links.sparkSession):
        rounds.append(_choose_leaders(edges.rows, seed=len(rounds)))
        previous_edges = edges
        edges = ScratchTable(_contract_edges(edges.rows, rounds[-1]))
        previous_edges.discard()
    final_round = edges.rows.coalesce(1).mapInArrow(
        leaders_of_links, "node long, leader long"
    )

    # Resolving the rounds in reverse order keeps each join as small as that round's graph.
    resolved = Lookup.of(final_round, ["node"])
    for round_leaders in reversed(rounds):
        joined = resolved.renamed(node="leader", leader="final").join(
            round_leaders.rows, "left"
        )
        leaders = joined.select("node", F.coalesce("final", "leader").alias("leader"))
        resolved = Lookup.of(leaders, ["node"])
    return resolved


def _choose_leaders(links: DataFrame, seed: int) -> Lookup:
    candidates = symmetrize_edges(links).select(
        F.col("source").alias("node"),
        F.explode(F.array("source", "target")).alias("candidate"),
    )
    leader = F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate"))
    return Lookup.of(candidates.groupBy("node").agg(leader.alias("leader")), ["node"])


def _contract_edges(links: DataFrame, leaders: Lookup) -> DataFrame:
    links = leaders.renamed(node="source", leader="one").join(links)
    links = leaders.renamed(node="target", leader="other").join(links, costly=True)
    return (
        links.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        .distinct()
    )
