"""Label each connected component with the smallest id among its members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cupel.frames import materialize
from cupel.operators.components import connected_components


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``nodes_df`` has one row per ``node``, and each row of ``edges_df`` connects nodes ``a`` and
    ``b``. An isolated node gets its own ``first_id``.
    """
    connected_df = materialize(
        connected_components(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    min_ids_df = connected_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    component_ids_df = connected_df.join(min_ids_df, "label").select(
        "node", "component_id"
    )
    return nodes_df.join(component_ids_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
