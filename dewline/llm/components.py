"""Connected components by star contraction, for graphs of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from dewline.llm.tables import materialize
from dewline.operators.frames import salted_join


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum id in its ``component``.

    The minimum node itself has no row. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. Each iteration hooks a node's smaller neighbours to the smallest one and then does
    pointer jumping, so a chain converges in a logarithmic number of iterations. Both joins are
    salted to handle skew from high-degree nodes.
    """
    endpoints = greatest(*links.columns).alias("node"), least(*links.columns).alias(
        "parent"
    )
    edges = links.select(*endpoints).filter("node != parent")
    while True:
        edges = materialize(edges.distinct())
        node_stats = materialize(
            edges.unionByName(
                edges.select(col("parent").alias("node")), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min("parent").alias("least"), count("*").alias("degree"))
            .dropna()
        )
        if node_stats.filter("degree > 1").isEmpty():
            return edges.toDF("node", "component")
        min_parents = node_stats.drop("degree")
        hooked = salted_join(edges, min_parents, ["node"], salt_by="parent").selectExpr(
            "if(parent = least, node, parent) AS node", "least AS parent"
        )
        grandparents = min_parents.withColumnRenamed("node", "parent")
        joined = salted_join(
            materialize(hooked), grandparents, ["parent"], salt_by="node", how="left"
        )
        edges = joined.select("node", coalesce("least", "parent").alias("parent"))
