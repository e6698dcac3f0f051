"""Test the iterative and combinatorial jobs against brute-force Python implementations."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from marquee.models.audiences import lookalike_audience
from marquee.models.baskets import frequent_product_sets
from marquee.models.demand import movie_cinema_demand_factors
from tests.comparing import query_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("together")


def test_frequent_itemsets(spark, any_source):
    sql = """SELECT list_sort(list(DISTINCT product_id))
             FROM product_lines JOIN invoice ON id = invoice_id GROUP BY id"""
    baskets = [basket for (basket,) in query_rows(any_source, sql)]
    frequent = {}
    for size in itertools.count(1):
        counts = Counter(
            items for b in baskets for items in itertools.combinations(b, size)
        )
        new_itemsets = {
            items: n
            for items, n in counts.items()
            if n >= 5 and n * 200 >= len(baskets)
        }
        if not new_itemsets:
            break
        frequent |= new_itemsets

    actual = {
        row[0]: row[1:] for row in frequent_product_sets(spark, any_source).collect()
    }
    assert len(actual) == sum(len(items) > 1 for items in frequent)
    for items, count in frequent.items():
        if len(items) > 1:
            support = count / len(baskets)
            lift = support / math.prod(
                frequent[(item,)] / len(baskets) for item in items
            )
            expected = (len(items), count, support, lift)
            assert actual[",".join(map(str, items))] == pytest.approx(expected)


def test_finds_itemsets_of_any_size_at_exactly_min_support(spark, make_source):
    combo = [2, 9, 10, 11]
    source = make_source(
        invoice=[(n,) for n in range(1_400)],
        product=[(n,) for n in range(12)],
        productusage=[
            (n, p) for n in range(1_400) for p in (combo if n < 7 else [0, int(n < 13)])
        ],
    )
    itemsets = {
        row.product_ids for row in frequent_product_sets(spark, source).collect()
    }
    subsets = [
        items for size in (2, 3, 4) for items in itertools.combinations(combo, size)
    ]
    assert itemsets == {",".join(map(str, items)) for items in subsets}


def test_identical_large_baskets_yield_every_multi_item_subset(spark, make_source):
    source = make_source(
        product=[(n,) for n in range(16)],
        productusage=[(invoice, n) for invoice in range(1, 6) for n in range(16)],
    )
    size_counts = (
        frequent_product_sets(spark, source).groupBy("set_size", "basket_count").count()
    )
    assert collect_sorted_rows(size_counts) == [
        (size, 5, math.comb(16, size)) for size in range(2, 17)
    ]


def test_demand_factors(spark, any_source):
    sql = """SELECT movie_id, cinema_id, count(*), count(DISTINCT showtime_id)
             FROM sold_tickets WHERE seat IS NOT NULL GROUP BY ALL"""
    cells = defaultdict(list)
    for movie, cinema, tickets, shows in query_rows(any_source, sql):
        cells["movie", movie].append((("cinema", cinema), tickets, shows))
        cells["cinema", cinema].append((("movie", movie), tickets, shows))
    factors = dict.fromkeys(cells, 1.0)
    for entity in sorted(cells, reverse=True) * 20:
        expected = sum(shows * factors[other] for other, _, shows in cells[entity])
        factors[entity] = sum(tickets for _, tickets, _ in cells[entity]) / expected

    actual = {
        row[:2]: row[2:]
        for row in movie_cinema_demand_factors(spark, any_source).collect()
    }
    assert set(actual) == set(cells)
    for entity, entity_cells in cells.items():
        _, tickets, shows = zip(*entity_cells)
        assert actual[entity] == pytest.approx(
            (sum(tickets), sum(shows), factors[entity]), rel=1e-9
        )


def check_lookalikes(spark, source: str, steps: int) -> None:
    sql = "SELECT DISTINCT customer_id, movie_id FROM sold_tickets WHERE customer_id IS NOT NULL"
    adjacency = defaultdict(set)
    for customer, movie in query_rows(source, sql):
        adjacency["customer", customer].add(("movie", movie))
        adjacency["movie", movie].add(("customer", customer))
    movies = [node for node in adjacency if node[0] == "movie"]
    target = min(movies, key=lambda node: (-len(adjacency[node]), node), default=None)
    scores = {node: float(node == target) for node in adjacency}
    for _ in range(steps):
        scores = {
            node: 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbors)
            + 0.15 * (node == target)
            for node, neighbors in adjacency.items()
        }

    actual = {
        row[0]: row[1:] for row in lookalike_audience(spark, source, steps).collect()
    }
    candidates = [
        node
        for node in adjacency
        if node[0] == "customer" and target not in adjacency[node]
    ]
    assert len(actual) == len(candidates)
    for node in candidates:
        expected = (target[1], len(adjacency[node]), scores[node])
        assert actual[node[1]] == pytest.approx(expected, rel=1e-9, abs=0)


def test_lookalikes(spark, any_source):
    check_lookalikes(spark, any_source, steps=10)


def test_lookalikes_with_split_hot_keys_and_odd_iteration_count(splitting_spark, data):
    check_lookalikes(splitting_spark, data("sf0.001"), steps=5)
