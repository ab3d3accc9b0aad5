"""Build edges between similar rows for ``connected_components``.

Mutually similar rows are linked in a star or a chain rather than pairwise. This produces the same
components while keeping the edge count linear in the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyforce.operators.grouping import group_by
from tidyforce.operators.joins import lookup, drop_null_keys
from tidyforce.operators.keys import Keys
from tidyforce.operators.skew import split_hot_groups
from tidyforce.operators.unions import union_all


def one_edit_links(nodes: DataFrame, text_col: str) -> DataFrame:
    """Link distinct strings at edit distance 1 (one insertion, deletion or substitution).

    Uses symmetric delete matching: such strings become equal after deleting a character from one,
    or from both at the same position. The number of strings sharing a deletion variant is bounded
    by length times alphabet size, regardless of table size. Variants are shuffled as hashes, and
    only hash matches are compared as strings, so there are no false negatives or false positives.
    """
    delete_pos = F.col("_cut")
    variant = F.when(delete_pos == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), delete_pos, 1)
    )
    exploded = nodes.withColumn(
        "_cut", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    hash_window = Window.partitionBy("_hash")
    candidates = (
        exploded.select("node", "_cut", F.xxhash64(variant).alias("_hash"))
        .withColumn(
            "_meets", F.min("node").over(hash_window) < F.max("node").over(hash_window)
        )
        .where("_meets")
        .join(nodes, "node")
        .select("node", "_cut", variant.alias("_remainder"))
    )
    deletion_hub = F.min(F.when(delete_pos == 0, F.col("node"))).over(
        Window.partitionBy("_remainder")
    )
    substitution_hub = F.min("node").over(Window.partitionBy("_remainder", "_cut"))
    hub = F.coalesce(deletion_hub, substitution_hub).alias("hub")
    return candidates.select("node", hub).where("node != hub")


def nearby_date_links(
    nodes: DataFrame, by: Sequence[str], date: str, max_gap_days: int
) -> DataFrame:
    """Link nodes in the same group whose dates are at most ``max_gap_days`` apart.

    Each node links to its predecessor. Hot groups are first reduced to one node per day, so the
    date range bounds their rows per task. Nodes with a null key or date are not linked.
    """
    valid_nodes = drop_null_keys(nodes, [*by, date]).select("node", *by, date)
    chain_nodes, hot_nodes = split_hot_groups(valid_nodes, by)
    edges = []
    if hot_nodes is not None:
        daily_hubs = group_by(hot_nodes, [*by, date], hub=F.min("node"))
        edges.append(
            lookup(hot_nodes, daily_hubs, [*by, date], "inner").select("node", "hub")
        )
        chain_nodes = chain_nodes.unionByName(
            daily_hubs.withColumnRenamed("hub", "node")
        )
    keys = Keys(valid_nodes, by)
    date_window = keys.window().orderBy(date, "node")
    is_within_gap = F.datediff(date, F.lag(date).over(date_window)) <= max_gap_days
    previous_node = F.when(is_within_gap, F.lag("node").over(date_window))
    edges.append(keys.attach(chain_nodes).select("node", previous_node.alias("hub")))
    return union_all(edges).where("node != hub")
