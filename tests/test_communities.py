"""Artist communities against a plain search, on plays made up for the tests."""

import random
from itertools import combinations

import pytest

from starload.operators.graph import components
from starload.plans.communities import _linked_to_hubs, artist_co_listen_components_of


def _plain(nodes, links):
    root = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (5, 4)]
    links += [(rng.randint(300, 400), rng.randint(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _plain({n for link in links for n in link}, links)


@pytest.mark.parametrize("keen", [0, 4, 12])
def test_communities_equal_counting_all_pairs(spark, keen):
    rng = random.Random(keen)
    heard = {(1, f"a{i}") for i in range(60)}
    heard |= {(user, f"a{rng.randrange(10 * (user % 7), 10 * (user % 7) + 12)}") for user in range(2, 40) for _ in range(rng.randint(1, 9))}
    artists = sorted({a for _, a in heard})
    fans = {a: {u for u, b in heard if a == b} for a in artists}
    root = _plain(artists, [(a, b) for a, b in combinations(artists, 2) if len(fans[a] & fans[b]) >= 3])
    rows = [(u, a, "NextSong") for u, a in heard] + [(None, "a1", "NextSong"), (3, None, "NextSong"), (3, "a0", "Home")]
    events = spark.createDataFrame(rows, "user_id int, artist string, page string")
    got = {(r.artist, r.component, r.component_size) for r in artist_co_listen_components_of(events, keen, slice_size=7).collect()}
    assert got == {(a, root[a], sum(r == root[a] for r in root.values())) for a in artists} and len(set(root.values())) > 3


def test_artists_are_compared_with_the_most_heard_ones(spark):
    # Plays made up for the test: every artist but "rare" shares three listeners with "hit".
    heard = [(u, a) for u in range(4) for a in ("hit", "b", "c")] + [(u, "rare") for u in (0, 1, 9)]
    links = _linked_to_hubs(spark.createDataFrame(heard, "user_id int, artist string"), ["hit"])
    assert sorted(tuple(r) for r in links.collect()) == [("b", "hit"), ("c", "hit"), ("hit", "hit")]
