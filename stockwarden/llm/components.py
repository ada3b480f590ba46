"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from the larger `node` to the smaller `root`. Every step is salted to spread high-degree
nodes across all tasks and avoid skew. Each iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stockwarden.llm.documents import get_shuffle_partitions
from stockwarden.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to its component's smallest node as `root`.

    Edges are undirected and may contain duplicates. Nodes with only self-loops are excluded.
    """
    num_salts = get_shuffle_partitions(input_edges.sparkSession)
    directed_edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = directed_edges.filter("node > root")
    while True:
        updated_edges = _hook_parents(
            _hook_parents(_shortcut_to_grandparents(edges, num_salts))
        )
        edges = materialize(
            updated_edges.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            roots = edges.selectExpr("root AS node", "root").distinct()
            return edges.select("node", "root").unionByName(roots)


def _shortcut_to_grandparents(edges: DataFrame, num_salts: int) -> DataFrame:
    """Redirect each edge to the smallest parent of its root, looked up once per salt."""
    salted = edges.select(
        "node", "root", pmod(F.hash("node"), lit(num_salts)).alias("salt")
    )
    parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
    grandparent_lookup = salted.select("root", "salt").distinct().join(parents, "root")
    return salted.join(grandparent_lookup, ["root", "salt"], "left").selectExpr(
        "node",
        f"pmod(hash(root), {num_salts}) AS salt",
        "coalesce(grandparent, root) AS root",
        "grandparent IS NOT NULL AS moved",
    )


def _hook_parents(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent per `salt` and attach its other parents to that one.

    Retained edges, one per salt, get a null salt so a second pass groups them together. Many nodes
    can add an edge to the same parent, so new edges are salted by their source node to avoid skew.
    """
    grouped = edges.repartition("node", "salt").groupBy("node", "salt", "root")
    distinct_edges = grouped.agg(F.max("moved").alias("moved"))
    with_min_root = distinct_edges.withColumn(
        "least", F.min("root").over(Window.partitionBy("node", "salt"))
    )
    return with_min_root.selectExpr(
        "if(root = least, NULL, node) AS salt",
        "moved OR root > least AS moved",
        "if(root = least, node, root) AS node",
        "least AS root",
    )
