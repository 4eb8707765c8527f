"""Identity resolution: map ticketing accounts to customer identities and cluster linked identities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import ACCOUNT, IDENTITY
from encore.functions.values import all_not_null
from encore.operators.components import find_connected_components
from encore.operators.joins import join_lookup
from encore.sources.scratch import materialize


def get_account_identity_pairs(identity_map: DataFrame) -> DataFrame:
    """Return the distinct (account, identity) pairs in which neither value is null."""
    return (
        identity_map.filter(all_not_null(ACCOUNT, IDENTITY))
        .select(ACCOUNT, IDENTITY)
        .distinct()
    )


def resolve_identities(df: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Left join each row to its account's distinct identities. Unmatched rows are kept with a null identity."""
    return join_lookup(df, get_account_identity_pairs(identity_map), [ACCOUNT], "left")


def cluster_identities(identity_map: DataFrame) -> DataFrame:
    """Cluster identities that are linked, directly or transitively, by shared accounts.

    The cluster ID is its smallest identity. Each account's identities are linked to the smallest of them rather
    than pairwise, so an account with n identities produces O(n) edges.
    """
    pairs = identity_map.filter(all_not_null(IDENTITY)).select(ACCOUNT, IDENTITY)
    min_identities = (
        pairs.filter(all_not_null(ACCOUNT))
        .groupBy(ACCOUNT)
        .agg(F.min(IDENTITY).alias("low"))
    )
    pairs = materialize(
        join_lookup(pairs.distinct(), min_identities, [ACCOUNT], "left"), "accounts"
    )

    edges = pairs.filter(F.col(IDENTITY) != F.col("low")).select(
        F.col(IDENTITY).alias("high"), "low"
    )
    roots = find_connected_components(edges).select(
        F.col("high").alias(IDENTITY), F.col("low").alias("root")
    )

    # Attribute each account to its smallest identity so that it is counted exactly once in its cluster.
    account_counts = pairs.groupBy(IDENTITY).agg(
        F.count_if(F.col(IDENTITY) == F.col("low")).alias("accounts")
    )
    members = account_counts.join(roots, IDENTITY, "left").withColumn(
        "cluster_id", F.coalesce("root", IDENTITY)
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_identities"),
        F.sum("accounts").alias("cluster_accounts"),
    )
    return join_lookup(members, cluster_sizes, ["cluster_id"]).select(
        IDENTITY, *cluster_sizes.columns
    )
