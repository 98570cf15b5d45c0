"""Groups of items that can stand in for each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import family_items
from faregrid.operators.components import connected_components


def substitute_item_groups(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Items that can replace each other, directly or through others, with the demand
    for each group that no way of sharing out its stock can meet.

    Items named in one family are linked, and links chain.  All items of a family are in
    one group, so a demand belongs to the group of its first item and counts once,
    repeated rows each time.  Missing and negative stock counts as 0, as does a missing or
    negative target.  One row per item that demand names.
    """
    items, first = F.col("_items"), F.col("_items")[0]
    families = (
        demand.where(F.col("item_family").isNotNull())
        .groupBy("item_family")
        .agg(F.coalesce(F.sum(F.when(F.col("target") > 0, F.col("target"))), F.lit(0)).alias("target"))
        .select(family_items("item_family").alias("_items"), "target")
        .where(F.size(items) > 0)
    )
    links = families.select(first.alias("a"), F.explode(items).alias("b")).distinct()
    groups = connected_components(links)

    stock = supply.groupBy("item_number").agg(F.sum(F.greatest(F.coalesce("supply_qty", F.lit(0)), F.lit(0))).alias("stock"))
    wanted = families.groupBy(first.alias("item_number")).agg(F.sum("target").alias("target"))
    grouped = (
        links.select(F.col("b").alias("item_number")).distinct()
        .join(groups, F.col("item_number") == F.col("node"), "left")
        .join(stock, "item_number", "left")
        .join(wanted, "item_number", "left")
        .select("item_number", F.coalesce("component", "item_number").alias("group_id"), "stock", "target")
    )
    totals = grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_items"),
        F.coalesce(F.sum("target"), F.lit(0)).cast("long").alias("group_demand"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("group_stock"),
    )
    unmet = F.greatest(F.lit(0), F.col("group_demand") - F.col("group_stock")).cast("long")
    return grouped.select("item_number", "group_id").join(totals, "group_id").select(
        "item_number", "group_id", "group_items", "group_demand", "group_stock", unmet.alias("unmet_demand")
    )
