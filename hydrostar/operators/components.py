"""Connected components by iterative graph contraction.

Each node is mapped to the lowest-ranked node among itself and its neighbours. With random ranks,
each iteration removes a constant fraction of the nodes, so even a long chain needs only O(log n)
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a ``component``: the id of one member."""
    edges = materialize(edges)
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_leaders(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        labels = relabel(mapping.toDF("node", "component"), labels)
    return labels


def relabel(members: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Remap the labels of ``members`` (node, component), keeping any not in ``new_labels``."""
    mapping = new_labels.toDF("component", "merged")
    joined = lookup(
        members, mapping, "component", "left", members, SaltSpec(members, "node")
    )
    return joined.selectExpr("node", "coalesce(merged, component) as component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration ranks by id, which contracts a star centred on its lowest id in one step.
    rank_sql = f"xxhash64({{0}}, {seed})" if seed else "{0}"
    min_endpoint_sql = f"if({rank_sql.format('a')} < {rank_sql.format('b')}, a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) as node", f"{min_endpoint_sql} as offer"
    )
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(offer, {rank_sql.format('offer')}) as leader")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint, other in (("a", "b"), ("b", "a")):
        remapped = lookup(
            remapped,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            salt=SaltSpec(edges, other),
        )
    endpoint_exprs = ("least(new_a, new_b) as a", "greatest(new_a, new_b) as b")
    return remapped.filter("new_a != new_b").selectExpr(*endpoint_exprs).distinct()
