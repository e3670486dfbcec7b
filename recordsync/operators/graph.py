"""Find roots and connected components in graphs of any depth in a logarithmic number of iterations.

Every iteration is staged on shared storage, so query plans stay short and a lost executor
costs one task. The remaining rows are counted during each write.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage, stage_with_count


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, at most one per node, to the root: the first target with no outgoing edge.

    Returns ``node``, its root ``end`` and the distance ``steps``; the last two are null if the
    path enters a cycle. Pointer jumping doubles the distance covered in each iteration, and only
    unresolved paths are rewritten. Each edge counts as one step unless ``edges`` has a ``steps`` column.
    """
    steps_expr = "steps" if "steps" in edges.columns else "1L AS steps"
    initial_paths = edges.selectExpr(
        "node", "target AS end", steps_expr, "false AS done"
    )
    unresolved, n_unresolved = stage_with_count(initial_paths, "walks")
    resolved: list[DataFrame] = []
    while n_unresolved:
        next_hops = reduce(DataFrame.union, resolved, unresolved).toDF(
            "end", "next_end", "next_steps", "next_done"
        )
        paths = skew_aware_join(unresolved, next_hops, ["end"], ["node"]).selectExpr(
            "node",
            "coalesce(next_end, end) AS end",
            "steps + coalesce(next_steps, 0) AS steps",
            "coalesce(next_done, true) AS done",
        )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = stage_with_count(paths, "walks", ~col("done"))
        resolved.append(paths.where("done"))
        unresolved = paths.where("NOT done")
        # Each iteration resolves at least the shortest acyclic path, so no progress means only cycles remain.
        if n_unresolved == prev_n_unresolved:
            break
    return reduce(DataFrame.union, resolved, unresolved).selectExpr(
        "node", "if(done, end, NULL) AS end", "if(done, steps, NULL) AS steps"
    )


def _label_local_clusters(edges: DataFrame, seed: int) -> DataFrame:
    """Assign every node a ``label`` from its own component that nearby nodes tend to share.

    Each node points to its neighbour with the smallest seeded hash. These pointers soon reach two
    nodes that point to each other, and the smaller one is the label of all nodes that reach the pair.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(a, b), named_struct('a', b, 'b', a)))"
    )
    pointers = stage(
        symmetric_edges.groupBy("a").agg(expr(f"min_by(b, xxhash64(b, {seed})) AS b")),
        "pointers",
    )
    paths = skew_aware_join(
        pointers.toDF("node", "reached"),
        pointers.toDF("reached", "next"),
        ["reached"],
        ["node"],
    )
    return paths.selectExpr("node", "least(reached, next) AS label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, a representative node, for undirected ``a - b`` edges.

    Each iteration contracts neighbouring nodes into clusters and keeps only the edges between clusters,
    so the graph shrinks geometrically, whether it is a long chain or a star around one high-degree node.
    """
    edges, n_edges = stage_with_count(
        edges.where("a <> b").select("a", "b").distinct(), "edges"
    )
    label_history: list[DataFrame] = []
    for seed in count():
        if not n_edges:
            break
        labels = stage(_label_local_clusters(edges, seed), "labels")
        label_history.append(labels)
        with_label_a = skew_aware_join(edges, labels.toDF("a", "label_a"), ["a"], ["b"])
        relabelled = skew_aware_join(
            with_label_a, labels.toDF("b", "label_b"), ["b"], ["a"], sample_from=edges
        )
        cross_cluster_edges = relabelled.where("label_a <> label_b").selectExpr(
            "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
        )
        edges, n_edges = stage_with_count(cross_cluster_edges.distinct(), "edges")

    components = edges.toDF("node", "component")
    for labels in reversed(label_history):
        joined = skew_aware_join(
            labels, components.toDF("label", "component"), ["label"], ["node"]
        )
        components = joined.selectExpr(
            "node", "coalesce(component, label) AS component"
        )
    return components
