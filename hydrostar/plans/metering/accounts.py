"""Jobs for linking subscriber accounts and sampling meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostar.functions.text import blank_to_null
from hydrostar.operators.components import connected_components
from hydrostar.operators.joins import SaltSpec, lookup
from hydrostar.operators.ordering import Ordering, group_sum, row_number
from hydrostar.plans.star import LiveStar
from hydrostar.sources.inputs import Source, open_inputs
from hydrostar.sources.scratch import materialize


def link_subscriber_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into connected components based on shared phone numbers or addresses.

    Phone numbers match on digits only; all-zero numbers are ignored. Addresses are trimmed and
    matched within a neighborhood. The group id is the lowest subscriber id in the component.
    """
    subscribers_df = open_inputs(spark, source)["subscriber"]
    phone_key = F.expr(
        "if(phone rlike '[1-9]', regexp_replace(phone, '[^0-9]', ''), null)"
    )
    address_key = F.concat(
        F.expr("string(neighborhood_id)"), F.lit(" "), blank_to_null("address")
    )
    contact_key = F.explode(F.array(phone_key, address_key)).alias("contact")
    contacts_df = subscribers_df.select("subscriber_id", contact_key).filter(
        "contact is not null"
    )
    # Link each account to the lowest id sharing its contact to avoid an edge for every pair.
    shared_contacts_df = (
        contacts_df.groupBy("contact")
        .agg(F.expr("min(subscriber_id) as a"), F.expr("count(*) as accounts"))
        .filter("accounts > 1")
    )
    matched_df = lookup(
        contacts_df,
        shared_contacts_df,
        "contact",
        "inner",
        subscribers_df,
        SaltSpec(contacts_df, "subscriber_id"),
    )
    edges_df = matched_df.selectExpr("a", "subscriber_id as b").filter("a != b")
    members_df = materialize(connected_components(edges_df))
    groups_df = members_df.groupBy("component").agg(
        F.expr("min(node) as group_id"), F.expr("count(*) as group_size")
    )
    member_groups_df = lookup(
        members_df,
        groups_df,
        "component",
        row_bound=members_df,
        salt=SaltSpec(members_df, "node"),
    )
    linked_df = member_groups_df.selectExpr(
        "node as subscriber_id", "group_id", "group_size"
    )
    return lookup(
        subscribers_df, linked_df, "subscriber_id", "left", row_bound=members_df
    ).selectExpr(
        "subscriber_id",
        "coalesce(group_id, subscriber_id) as group_id",
        "coalesce(group_size, 1) as group_size",
    )


def sample_meters_for_inspection(
    spark: SparkSession, source: Source, seed: int = 0, one_in: int = 50
) -> DataFrame:
    """Sample one in every ``one_in`` meters, stratified by district and meter type.

    Sample sizes round up per stratum. Meters are ranked by a seeded hash of their id, so sampling
    is uniform within a stratum and deterministic for a seed, whatever the row order or partitioning.
    """
    strata_cols = ("district", "meter_type")
    meters_df = materialize(LiveStar(open_inputs(spark, source)).owners(*strata_cols))
    hashed_df = meters_df.withColumn("ticket", F.expr(f"xxhash64({seed:d}L, meter_id)"))
    return (
        Ordering.of(hashed_df, strata_cols, ["ticket", "meter_id"])
        .scan(hashed_df, place=row_number(), stratum_size=group_sum("1L"))
        .withColumn(
            "sample_size", F.expr(f"(stratum_size + {one_in - 1:d}) div {one_in:d}")
        )
        .filter("place <= sample_size")
        .select("meter_id", *strata_cols, "stratum_size", "sample_size")
    )
