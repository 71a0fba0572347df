"""Identity resolution: group the contact ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.components import connected_components
from smeltery.operators.joins import look_up
from smeltery.workspace import materialize


def contact_identity_groups(contacts_df: DataFrame) -> DataFrame:
    """Group contact ids that are transitively linked by a shared email or phone number.

    Returns each id with its group's minimum id and size. Contacts sharing an identifier are linked only to the
    minimum id among them, so a placeholder phone on a million contacts produces a million edges, not a trillion.
    """
    valid_contacts_df = contacts_df.filter("id IS NOT NULL")
    identifiers_df = materialize(
        valid_contacts_df.selectExpr(
            "id",
            """explode(array('email:' || nullif(lower(trim(email)), ''),
                             'phone:' || nullif(trim(phone), ''))) AS handle""",
        )
        .dropna()
        .distinct(),
        "handles",
    )
    identifier_stats_df = identifiers_df.groupBy("handle").agg(
        F.min("id").alias("anchor"), F.count("*").alias("holders")
    )
    shared_identifiers_df = materialize(
        identifier_stats_df.filter("holders > 1").drop("holders"), "shared-handles"
    )
    edges_df = look_up(identifiers_df, shared_identifiers_df, "handle").selectExpr(
        "id AS a", "anchor AS b"
    )

    components_df = connected_components(edges_df)
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_df = look_up(components_df, groups_df, "component").selectExpr(
        "node AS id", "group_id", "group_size"
    )
    singletons_df = valid_contacts_df.selectExpr(
        "id", "id AS group_id", "1L AS group_size"
    )
    return (
        singletons_df.union(linked_df)
        .groupBy("id")
        .agg(
            F.min("group_id").alias("group_id"), F.max("group_size").alias("group_size")
        )
    )
