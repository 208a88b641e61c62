"""Entity resolution: cluster memberships that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    when,
)

from rollkeeper.functions.text import is_filled
from rollkeeper.plans.components import connected_components
from rollkeeper.plans.groups import with_key_aggregates
from rollkeeper.plans.joins import lookup_join
from rollkeeper.plans.scratch import materialize
from rollkeeper.schemas import KEY_COLUMNS


def person_clusters(status_rows: DataFrame) -> DataFrame:
    """Return each member key with its cluster's minimum key and size.

    Keys are linked transitively by a shared platform id, a shared member id within one sponsor, or a shared
    account. Null and empty values never match.
    """
    # Collapse keys with the same platform id into one node up front, so the graph contains only the few
    # people with multiple platform ids.
    node = when(is_filled("platform_id"), concat(lit("p"), "platform_id"))
    node_rows = status_rows.withColumn(
        "node", node.otherwise(concat(lit("s"), "sponsor_id"))
    )

    key_components = lookup_join(
        node_rows.select(*KEY_COLUMNS, "node").distinct(),
        connected_components(_build_identity_edges(node_rows)),
        ["node"],
    )
    members = materialize(
        key_components.select(
            *KEY_COLUMNS, coalesce("component", "node").alias("cluster")
        ),
        "clustered-keys",
    )
    clustered = with_key_aggregates(
        members, ["cluster"], least=F.min(struct(*KEY_COLUMNS)), cluster_size=count("*")
    )
    cluster_key_columns = (
        col("least")[name].alias(f"cluster_{name}") for name in KEY_COLUMNS
    )
    return clustered.select(*KEY_COLUMNS, *cluster_key_columns, "cluster_size")


def _build_identity_edges(node_rows: DataFrame) -> DataFrame:
    """Link each node to the smallest node sharing its member id or account, forming a star instead of all pairs."""
    member_id = struct(col("sponsor_id").alias("scope"), col("member_id").alias("id"))
    account = struct(
        lit(None).cast("string").alias("scope"), col("cw_user_uuid").alias("id")
    )
    node_identifiers = node_rows.select(
        col("node").alias("a"), inline(array(member_id, account))
    ).filter(is_filled("id"))
    return with_key_aggregates(node_identifiers, ["id", "scope"], b=F.min("a")).select(
        "a", "b"
    )
