"""Enrich hits with network and datacenter data, and cluster visitors by shared IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficsift.functions.addresses import ipv4_number
from trafficsift.operators.agents import mark_registered
from trafficsift.operators.aggregates import count_hits_per_agent, sum_hits_where
from trafficsift.operators.components import connected_components
from trafficsift.operators.joins import MAX_BROADCAST_BYTES, lookup
from trafficsift.sources.scratch import materialize

_HOST_BITS = 16
_BLOCK_BYTES = 48


def enrich_network(hits: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add the numeric IPv4 ``address`` and the ``asn`` and ``is_datacenter`` of its IP range.

    Exploding each range into the /16 prefixes it overlaps turns the range join into an equi-join.
    Ranges are disjoint, so this adds at most 65,536 rows. The table is broadcast if its row count
    is small enough; otherwise adaptive query execution splits the partitions of skewed prefixes.
    """
    prefixes = F.sequence(
        F.shiftright("ip_from", _HOST_BITS), F.shiftright("ip_to", _HOST_BITS)
    )
    ranges_by_prefix = ip_ranges.select(
        F.explode(prefixes).alias("prefix"), "ip_from", "ip_to", "asn", "is_datacenter"
    )
    if (
        ip_ranges.count() + 2 ** (32 - _HOST_BITS)
    ) * _BLOCK_BYTES <= MAX_BROADCAST_BYTES:
        ranges_by_prefix = F.broadcast(ranges_by_prefix)
    with_address = hits.withColumn("address", ipv4_number(F.col("client_ip")))
    in_range = (F.shiftright("address", _HOST_BITS) == F.col("prefix")) & F.col(
        "address"
    ).between(F.col("ip_from"), F.col("ip_to"))
    return with_address.join(ranges_by_prefix, in_range, "left").select(
        *with_address.columns, "asn", "is_datacenter"
    )


def network_traffic(
    hits: DataFrame, ip_ranges: DataFrame, known_agents: DataFrame
) -> DataFrame:
    """Count hits and visitors per ASN, including datacenter hits from unregistered agents."""
    hit_counts = count_hits_per_agent(hits, "client_ip", "visitor_id")
    enriched = enrich_network(hit_counts, ip_ranges).where(F.col("asn").isNotNull())
    is_unregistered_datacenter_hit = F.col("is_datacenter") & ~F.col("is_registered")
    return (
        mark_registered(enriched, known_agents)
        .groupBy("asn")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.count_distinct("visitor_id").alias("n_visitors"),
            sum_hits_where("is_registered").alias("n_registered_hits"),
            sum_hits_where("is_datacenter").alias("n_datacenter_hits"),
            sum_hits_where(is_unregistered_datacenter_hit).alias("n_unexplained_hits"),
        )
    )


def cluster_visitors(hits: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Cluster visitors connected, directly or transitively, by shared datacenter IP addresses.

    To avoid generating visitor pairs, edges link each visitor's addresses to that visitor's lowest
    address. The graph therefore has at most one edge per distinct (visitor, address) pair.
    """
    visitor_ips = (
        hits.where(F.col("visitor_id") != "")
        .select("visitor_id", "client_ip")
        .distinct()
    )
    datacenter_ips = enrich_network(visitor_ips, ip_ranges).where("is_datacenter")
    visitor_addresses = materialize(
        datacenter_ips.select("visitor_id", "address").distinct()
    )
    min_addresses = visitor_addresses.groupBy("visitor_id").agg(
        F.min("address").alias("lowest")
    )
    edges = lookup(visitor_addresses, min_addresses, "visitor_id").select(
        "address", "lowest"
    )
    roots = connected_components(edges).toDF("address", "root")

    members = lookup(visitor_addresses, roots, "address").withColumn(
        "root", F.coalesce("root", "address")
    )
    clusters = members.groupBy("root").agg(
        F.min("visitor_id").alias("cluster_id"),
        F.count_distinct("visitor_id").alias("n_visitors"),
        F.count_distinct("address").alias("n_addresses"),
    )
    visitors = members.select("visitor_id", "root").distinct()
    multi_visitor_clusters = clusters.where(F.col("n_visitors") > 1)
    return lookup(visitors, multi_visitor_clusters, "root", how="inner").drop("root")
