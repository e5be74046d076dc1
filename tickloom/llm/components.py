"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from tickloom.llm.tables import Materializer


def find_connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`) with its `component`, the id of one member node.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours,
    then drops self-loops. Paths roughly halve per iteration and stars collapse within two.
    Neighbours are aggregated rather than collected into lists, so high-degree nodes are safe.
    """
    a, b = col("a"), col("b")
    labels = None
    while labels is None or not edges.isEmpty():
        min_endpoint = when(xxhash64(a) < xxhash64(b), a).otherwise(b).alias("first")
        endpoints = edges.select(explode(array(a, b)).alias("node"), min_endpoint)
        min_label = min_by("first", xxhash64("first")).alias("component")
        new_labels = materialize(endpoints.groupBy("node").agg(min_label))
        labels = (
            new_labels
            if labels is None
            else materialize(relabel_nodes(labels, "component", new_labels))
        )
        edges = relabel_nodes(
            relabel_nodes(edges, "a", new_labels), "b", new_labels
        ).filter(a != b)
        edges = materialize(
            edges.withColumns({"a": least(a, b), "b": greatest(a, b)}).distinct()
        )
    return labels


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component in `labels`, keeping unmatched nodes."""
    labels = labels.select(col("node").alias(column), col("component").alias("label"))
    labelled = df.join(labels, column, "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")
