import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from fundtally.operators import similarity
from fundtally.operators.securities import match_unpriced_equities
from fundtally.schemas import EQUITIES
from tests import tables
from tests.compare import rows


def random_sets():
    rng, tokens = random.Random(11), range(25)
    weights = [1 / (token + 1) for token in tokens]
    return {
        n: set(rng.choices(tokens, weights, k=rng.randint(1, 30))) for n in range(150)
    }


def make_members_df(spark, sets, bipartite=False):
    pairs = [(owner, token) for owner in sets for token in sets[owner]]
    members_df = spark.createDataFrame(pairs, "owner long, token long")
    side_exprs = (
        ["owner % 2 AS side", "array(1 - owner % 2) AS meets"] if bipartite else []
    )
    return members_df.selectExpr("*", *side_exprs)


@pytest.mark.parametrize(
    ("threshold", "min_shared", "sided"),
    [(0.5, 1, False), (0.5, 5, False), (0.7, 1, True)],
)
def test_similar_pairs_match_brute_force(
    spark, monkeypatch, threshold, min_shared, sided
):
    monkeypatch.setattr(similarity, "_OWNERS_PER_SALT", 20)
    sets, expected = random_sets(), []
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        jaccard = overlap / len(sets[left] | sets[right])
        if (
            jaccard >= threshold
            and overlap >= min_shared
            and (not sided or (left + right) % 2)
        ):
            expected.append((left, right, overlap, jaccard))
    actual = rows(
        similarity.find_similar_pairs(
            make_members_df(spark, sets, sided), threshold, min_shared
        )
    )
    assert expected
    assert sorted((*sorted(pair[:2]), *pair[2:]) for pair in actual) == expected


def test_near_duplicates_yield_few_pairs_with_best_matches_within_tolerance(spark):
    near_duplicates = {owner: {*range(100, 160), owner} for owner in range(1000, 1300)}
    sets = (
        {0: set(range(100, 150))}
        | near_duplicates
        | {-1 - n: s for n, s in random_sets().items()}
    )
    actual = rows(
        similarity.find_approx_nearest_pairs(make_members_df(spark, sets), 0.5, 0.1)
    )
    assert (
        sum(
            left in near_duplicates and right in near_duplicates
            for left, right, _, _ in actual
        )
        < 3000
    )
    for owner, tokens in sets.items():
        best_score = max(
            len(tokens & s) / len(tokens | s)
            for other, s in sets.items()
            if other != owner
        )
        scores = [score for *pair, _, score in actual if owner in pair]
        assert best_score < 0.5 or best_score - 0.1 <= max(scores) <= best_score


def test_moderately_similar_sets_yield_few_pairs_and_retain_close_matches(spark):
    sets = {
        owner: {*range(30), *range(100 * owner, 100 * owner + 10)}
        for owner in range(1, 401)
    }
    sets[0] = sets[400] - {0}
    actual = rows(
        similarity.find_approx_nearest_pairs(make_members_df(spark, sets), 0.5, 0.1)
    )
    assert len(actual) < 10 * len(sets)
    assert {owner for pair in actual for owner in pair[:2]} == set(sets)
    assert any({left, right} == {0, 400} for left, right, _, _ in actual)


def test_pairs_of_equal_sets_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_OWNERS_PER_BLOCK", 20)
    grouped_df = spark.range(300).selectExpr("id AS owner", "0L AS first_owner")
    pairs_df = similarity.expand_to_owner_pairs(
        spark.sql("SELECT 0L AS left, 0L AS right"), grouped_df
    )
    partition_sizes = [
        count for _, count in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 300 * 300
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_large_group_of_similar_names_matches_first_ticker(spark):
    symbols = [f"S{number:05}" for number in range(20_000)]
    names = {symbol: f"Made Up Global Index Note Series {symbol}" for symbol in symbols}
    names["RENAMED"] = names["S00500"]
    position_rows = [(EQUITIES, symbol, name) for symbol, name in names.items()]
    positions_df = tables.positions(
        spark, "financial_type symbol security_name", position_rows
    )
    quotes_df = tables.make_input_df(
        spark, "equity_prices", "symbol", [(s,) for s in symbols[::2]]
    )
    expected = [("RENAMED", "S00500", 1.0)] + [
        (symbol, "S00000", 0.75) for symbol in symbols[1::2]
    ]
    assert rows(match_unpriced_equities(positions_df, quotes_df)) == expected


def test_equal_sets_share_their_first_and_last_owner(spark):
    sets = {1: {1, 2}, 2: {2, 1}, 3: {1, 2, 3}, 4: {1, 2}, 5: {3}}
    grouped_df = similarity.group_equal_sets(make_members_df(spark, sets))
    expected = [(1, 1, 4), (2, 1, 4), (3, 3, 3), (4, 1, 4), (5, 5, 5)]
    assert rows(grouped_df, "owner", "first_owner", "last_owner") == expected
