import random
from unittest.mock import Mock

import pytest

from tests.builders import RANGES_SCHEMA, make_df, hit, make_hits_df, rows
from trafficsift.operators import components
from trafficsift.operators.network import enrich_network, cluster_visitors


def test_ip_range_join_is_inclusive_and_handles_wide_ranges(spark):
    ranges = make_df(
        spark, [(16, 31, 1, None), (65_000, 200_000, 2, True)], RANGES_SCHEMA
    )
    expected = {
        "0.0.0.15": (None, None),
        "0.0.0.16": (1, None),
        "0.0.0.31": (1, None),
        "0.0.0.32": (None, None),
        "0.1.0.0": (2, True),
        "0.3.13.64": (2, True),
        "0.3.13.65": (None, None),
        "::1": (None, None),
    }
    enriched = enrich_network(
        make_hits_df(spark, [hit(client_ip=ip) for ip in expected]), ranges
    )
    actual = rows(enriched, "client_ip", "asn", "is_datacenter")
    assert actual == [(ip, *network_info) for ip, network_info in expected.items()]


@pytest.mark.parametrize("one_task_edges", [0, components.ONE_TASK_EDGES])
def test_connected_components_converges_quickly_on_path_and_star_graphs(
    spark, monkeypatch, one_task_edges
):
    monkeypatch.setattr(components, "ONE_TASK_EDGES", one_task_edges)
    path_nodes = random.Random(6).sample(range(1000), 1000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(2000, 2500)),
        (9000, 9000),
    ]
    small_star_spy = Mock(wraps=components._small_star)
    monkeypatch.setattr(components, "_small_star", small_star_spy)
    roots = components.connected_components(make_df(spark, edges, "a bigint, b bigint"))
    assert dict(rows(roots)) == dict.fromkeys(range(1, 1000), 0) | dict.fromkeys(
        [*range(2001, 2500), 5000], 2000
    )
    assert small_star_spy.call_count <= 12


def test_visitors_are_clustered_only_by_datacenter_ips(spark):
    ranges = make_df(spark, [(0, 9, 1, True), (10, 19, 2, False)], RANGES_SCHEMA)
    ips_by_visitor = {
        "c": ["0.0.0.1", "0.0.0.2"],
        "b": ["0.0.0.002", "0.0.0.3"],
        "d": ["0.0.0.3", "0.0.0.3", "0.0.0.11"],
        "alone": ["0.0.0.4", "0.0.0.11"],
        "": ["0.0.0.1", "0.0.0.4"],
        None: ["0.0.0.1", "0.0.0.4"],
    }
    hits = [
        hit(visitor, client_ip=ip)
        for visitor, ips in ips_by_visitor.items()
        for ip in ips
    ]
    clusters = cluster_visitors(make_hits_df(spark, hits), ranges)
    assert rows(clusters) == [(visitor, "b", 3, 3) for visitor in "bcd"]
