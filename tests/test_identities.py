"""Test identity clustering against a flood-fill reference implementation."""

import random

import pytest

from encore.operators.identities import cluster_identities
from encore.sources.schemas import SCHEMAS
from tests.compare import collect_sorted


def flood_fill(pairs):
    unvisited = {identity for _, identity in pairs if identity is not None}
    rows = []
    while unvisited:
        members, previous_size = {unvisited.pop()}, 0
        while previous_size < len(members):
            previous_size = len(members)
            accounts = {
                account
                for account, identity in pairs
                if identity in members and account is not None
            }
            members |= {
                identity
                for account, identity in pairs
                if account in accounts and identity is not None
            }
        unvisited -= members
        rows += [
            (member, min(members), len(members), len(accounts)) for member in members
        ]
    return sorted(rows)


def make_chain_pairs(length):
    identities = random.Random(0).sample([f"p{i}" for i in range(length)], length)
    return [
        (f"c{i}", identity)
        for i in range(length - 1)
        for identity in identities[i : i + 2]
    ]


def make_random_pairs(size):
    random_choice = random.Random(1).choice
    accounts, identities = (
        [None, "", *(f"{prefix}{i}" for i in range(size))] for prefix in "cp"
    )
    return [(random_choice(accounts), random_choice(identities)) for _ in range(size)]


@pytest.mark.parametrize(
    "pairs",
    [
        pytest.param([], id="empty"),
        pytest.param(
            [(None, "a"), (None, "b"), ("c", None), ("c", "d"), ("c", "d")],
            id="nulls link nothing",
        ),
        pytest.param(
            [("house", f"p{i}") for i in range(3000)], id="one account for everyone"
        ),
        pytest.param(make_chain_pairs(200), id="long chain"),
        pytest.param(make_random_pairs(150), id="random"),
    ],
)
def test_clusters_match_flood_fill(spark, pairs):
    assert collect_sorted(
        cluster_identities(spark.createDataFrame(pairs, SCHEMAS["identity_map"]))
    ) == flood_fill(pairs)
