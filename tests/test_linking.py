"""Tests for operators that avoid all-pairs comparison, checked against brute-force references."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import floor

from coldhaul.operators import baskets, graph, nearest
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.typos import find_one_edit_links
from tests.comparison import assert_same_rows
from tests.tables import BASE_TIME

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def find_connected_components(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_connected_components_on_chain_star_and_random_edges(frame):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(120)
    ]
    rng.shuffle(edges)
    actual = graph.connected_components(frame("a bigint, b bigint", edges)).collect()
    assert len(actual) == len({node for edge in edges for node in edge})
    assert find_connected_components(actual) == find_connected_components(edges)


def test_shortest_paths_may_leave_and_reenter_a_tile(frame):
    rng = random.Random(5)
    edges = [
        (rng.randrange(40), rng.randrange(44), rng.randrange(6)) for _ in range(110)
    ]
    edges += [(0, 1, 2), (0, 20, 1)]
    shortest = {0: (0, 0)}
    for _ in range(44):
        for source, target, cost in edges:
            if source in shortest:
                candidate = shortest[source][0] + cost, shortest[source][1] + 1
                shortest[target] = min(shortest.get(target, candidate), candidate)
    paths_df = graph.shortest_paths(
        frame("source bigint, target bigint, cost bigint", edges),
        frame("node bigint", [(0,)]),
        lambda node: floor(node / 16),
    )
    assert len(shortest) > 20
    assert_same_rows(
        paths_df, [(node, *cost_and_hops) for node, cost_and_hops in shortest.items()]
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_links_match_brute_force_components(frame):
    rng = random.Random(6)
    texts = {
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randint(1, 7))))
        for _ in range(600)
    }
    texts = [
        *texts,
        (0, "xy" * 500),
        (0, "xy" * 400 + "z" + "xy" * 100),
        (0, "yx" * 499 + "zz"),
    ]
    pairs = itertools.combinations(enumerate(texts), 2)
    expected = {
        (j, i)
        for (i, a), (j, b) in pairs
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    }
    df = frame(
        "id int, block int, text string", [(n, *text) for n, text in enumerate(texts)]
    )
    actual = set(map(tuple, find_one_edit_links(df).collect()))
    assert actual <= expected
    assert find_connected_components(actual) == find_connected_components(expected)


def test_frequent_pairs_are_counted_for_any_basket_size(frame):
    rng = random.Random(7)
    sizes = [3 * baskets.TILE_ITEMS, baskets.TILE_ITEMS + 1, 40, 40]
    basket_items = [rng.sample(range(800), size) for size in sizes]
    basket_items += [rng.sample(range(25), rng.randint(1, 4)) for _ in range(150)]
    item_counts = Counter(item for basket in basket_items for item in basket)
    pair_counts = Counter(
        p for basket in basket_items for p in itertools.combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(basket_items)
        for item in basket
    ]
    assert_same_rows(
        baskets.find_frequent_pairs(frame("basket int, item int", rows)),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def haversine_metres(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def test_nearest_neighbor_is_exact_for_dense_colocated_and_date_line_points(frame):
    rng = random.Random(8)

    def generate_position() -> tuple[float, float]:
        dense = 5.5 + rng.random() / 100, -71.2 + rng.random() / 100
        sparse = 5.5 + rng.random() / 5, -71.2 + rng.random() / 5
        date_line = rng.random() / 20, rng.choice([179.995, -179.995])
        return rng.choice([dense] * 4 + [(5.505, -71.195)] * 2 + [sparse, date_line])

    def generate_sighting() -> tuple:
        vehicle = rng.choice(["V0", f"V{rng.randrange(200)}", f"V{rng.randrange(200)}"])
        return (
            vehicle,
            BASE_TIME + timedelta(seconds=rng.randrange(0, 900, 30)),
            *generate_position(),
        )

    sightings = [generate_sighting() for _ in range(1500)]
    probes = list(
        {
            probe[:2]: probe for probe in (generate_sighting() for _ in range(200))
        }.values()
    )
    candidates = defaultdict(list)
    for (probe_id, probe_ts, *probe_pos), (
        other_id,
        other_ts,
        *other_pos,
    ) in itertools.product(probes, sightings):
        metres = haversine_metres(*probe_pos, *other_pos)
        if (
            other_id != probe_id
            and probe_ts - timedelta(minutes=5) <= other_ts <= probe_ts
            and metres <= 2000
        ):
            candidates[probe_id, probe_ts].append((metres, other_id))

    ddl = "id string, time timestamp_ntz, lat double, lon double"
    assert_same_rows(
        nearest.find_nearest_neighbor(
            frame(ddl, probes), frame(ddl, sightings), 2000, 300
        ),
        [
            (*p[:2], *reversed(min(candidates[p[:2]], default=(None, None))))
            for p in probes
        ],
    )


def generate_nearby_sightings(count: int, seed: int) -> list[tuple]:
    """Generate sightings within a few hundred metres and ten minutes, about half for one vehicle."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["V0", f"V{rng.randrange(300)}"]),
            BASE_TIME + timedelta(seconds=600 * n / count),
            5.5 + rng.random() / 300,
            -71.2 + rng.random() / 300,
        )
        for n in range(count)
    ]


def test_dense_sightings_are_shuffled_once_and_not_materialized(
    frame, monkeypatch, capsys
):
    materialized_dfs = []
    original_materialize = nearest.materialize

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(nearest, "materialize", spy_materialize)
    ddl = "id string, time timestamp_ntz, lat double, lon double"
    result_df = nearest.find_nearest_neighbor(
        frame(ddl, generate_nearby_sightings(50, 1)),
        frame(ddl, generate_nearby_sightings(2000, 2)),
        2000,
        300,
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(tile") == 2
    assert sum(df.count() for df in materialized_dfs) < 200
    assert result_df.filter("other IS NOT NULL").count() >= 49


def test_nearest_neighbor_is_exact_across_tile_boundaries(frame, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 40)
    probes = [*generate_nearby_sightings(120, 3), ("V1", BASE_TIME, 50.0, 8.0)]
    sightings = generate_nearby_sightings(600, 4)
    candidates = defaultdict(list)
    for (probe_id, probe_ts, *probe_pos), (
        other_id,
        other_ts,
        *other_pos,
    ) in itertools.product(probes, sightings):
        metres = haversine_metres(*probe_pos, *other_pos)
        if (
            other_id != probe_id
            and probe_ts - timedelta(minutes=5) <= other_ts <= probe_ts
            and metres <= 2000
        ):
            candidates[probe_id, probe_ts].append((metres, other_id))

    ddl = "id string, time timestamp_ntz, lat double, lon double"
    assert_same_rows(
        nearest.find_nearest_neighbor(
            frame(ddl, probes), frame(ddl, sightings), 2000, 300
        ),
        [
            (*p[:2], *reversed(min(candidates[p[:2]], default=(None, None))))
            for p in probes
        ],
    )


def test_lookup_join_matches_null_keys_only_when_enabled(frame):
    df = frame("k string", [("a",), (None,)])
    lookup_df = frame("k string, v int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"], "left"), [("a", 1), (None, None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["k"], nulls_match=True), [("a", 1), (None, 2)]
    )
