"""Linked inventory: publishers tied together by sharing sites or ad units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.graph import connected_components
from admart.operators.joins import lookup_join


def inventory_links(unit_owner_rows: DataFrame, domain_rows: DataFrame, dim_pubs: DataFrame) -> DataFrame:
    """``(a, b, n)``: publishers tied by ``n`` pieces of evidence of one kind.

    A wrong-owner ad unit links the serving publisher with the unit's owner;
    a foreign site links the serving publisher with every publisher whose
    primary domain is that site.  Events are counted by publisher and site
    before the owners are looked up, so a site with many owners multiplies
    counts and not events.
    """
    n = F.count(F.lit(1)).alias("n")
    by_unit = unit_owner_rows.groupBy(F.col("publisher_id").alias("a"), F.col("owner_publisher_id").alias("b")).agg(n)
    visits = domain_rows.groupBy(F.col("publisher_id").alias("a"), F.lower("site_domain").alias("_domain")).agg(n)
    owners = dim_pubs.select(F.col("publisher_id").alias("b"), F.col("primary_domain").alias("_domain"))
    by_site = lookup_join(visits, owners, "_domain", "inner").select("a", "b", "n")
    return by_unit.unionByName(by_site).filter(F.col("a") != F.col("b"))


def linked_inventory_groups(links: DataFrame, min_events: int = 3) -> DataFrame:
    """Publishers in components of two or more, over pairs with at least ``min_events`` pieces of evidence."""
    pairs = (
        links.groupBy(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= min_events)
    )
    comps = connected_components(pairs, "src", "dst")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("publisher_id"), F.col("component").alias("group_id"), "group_size"
    ).filter(F.col("group_size") >= 2)
