"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour and rewrites the edges between the merged
nodes, until no edges remain. The graph shrinks by a constant factor per iteration whatever its shape, so long chains
cost no more than stars. Each iteration reads materialized tables, so losing an executor reruns only its tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import salted_lookup_join, max_tasks_for_rows
from tidemark.sources.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with its ``group_id`` and ``group_size``, given edges between non-null ``node`` and ``other``.

    The ``group_id`` is the component's smallest node. A node with only a self-loop forms a component of size one.
    """
    roots = component_representatives(edges)
    components = roots.rows.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_lookup_join(
        roots.rows, components, ["leader"], total=roots.count
    ).drop("leader")


def component_representatives(edges: DataFrame) -> ScratchTable:
    """Map each ``node`` to its ``leader``, an arbitrary member of its component that represents the whole component."""
    remaining_edges = ScratchTable(edges.select("node", "other").distinct(), "links")
    mappings: list[ScratchTable] = []
    while remaining_edges.count or not mappings:
        n_partitions = max_tasks_for_rows(edges.sparkSession, remaining_edges.count)
        mappings.append(
            ScratchTable(
                _choose_representatives(
                    remaining_edges.rows, seed=len(mappings)
                ).coalesce(n_partitions),
                "leaders",
            )
        )
        contracted_edges = ScratchTable(
            _contract(remaining_edges, mappings[-1].rows).coalesce(n_partitions),
            "links",
        )
        remaining_edges.free()
        remaining_edges = contracted_edges

    roots = mappings[-1].rows
    for mapping in reversed(mappings[:-1]):
        joined = salted_lookup_join(
            mapping.rows, roots.toDF("leader", "root"), ["leader"], total=mapping.count
        )
        roots = joined.select("node", F.coalesce("root", "leader").alias("leader"))
    result = ScratchTable(roots, "roots")
    for table in (remaining_edges, *mappings):
        table.free()
    return result


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("name"))
        for name in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("node"),
            F.least(*endpoints).alias("candidate"),
        )
        .groupBy("node")
        .agg(F.min("candidate")["name"].alias("leader"))
    )


def _contract(edges: ScratchTable, representatives: DataFrame) -> DataFrame:
    source_mapped = salted_lookup_join(
        edges.rows, representatives.toDF("node", "a"), ["node"], total=edges.count
    )
    both_mapped = salted_lookup_join(
        source_mapped,
        representatives.toDF("other", "b"),
        ["other"],
        like=edges.rows,
        total=edges.count,
    )
    non_loop_edges = both_mapped.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other")
    ).distinct()
