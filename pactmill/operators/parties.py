"""Reports by party. Names are compared ignoring surrounding whitespace and ASCII case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactmill.functions.columns import evaluate_once, sum_or_zero
from pactmill.functions.scores import risk_tier
from pactmill.functions.text import ascii_lower, strip_whitespace
from pactmill.scale.components import connected_components
from pactmill.scale.joins import skew_join
from pactmill.sources.scratch import checkpoint


def summarise_parties(register: DataFrame) -> DataFrame:
    """Count contracts, counterparties, jurisdictions, clauses and high-risk contracts per party."""
    contract_parties = register.withColumn("parties", evaluate_once(_parties())).select(
        "*", F.posexplode("parties").alias("side", "party")
    )
    return contract_parties.groupBy("party").agg(
        F.count("*").alias("contracts"),
        F.count_distinct(F.expr("get(parties, 1 - side)")).alias("counterparties"),
        F.count_distinct("extracted_fields.governing_law").alias("jurisdictions"),
        sum_or_zero("total_elements").alias("clauses"),
        F.count_if(risk_tier("avg_confidence") == "HIGH").alias("high_risk"),
    )


def find_networks(register: DataFrame) -> DataFrame:
    """Assign each party to a network: a connected component of parties linked by contracts.

    Each network is labelled with its lexicographically smallest party name and includes party
    and contract counts.
    """
    edges = checkpoint(
        register.select(evaluate_once(_parties()).alias("parties"))
        .where("size(parties) > 0")
        .selectExpr("parties[0] AS a", "get(parties, 1) AS b")
        .groupBy("a", "b")
        .count()
    )
    # Both parties share a network, so attribute a contract to the first to avoid double counting.
    parties = (
        edges.selectExpr("stack(2, a, count, b, 0L) AS (node, contracts)")
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("contracts").alias("contracts"))
    )
    members = checkpoint(
        parties.join(connected_components(edges), "node", "left").selectExpr(
            "node AS party", "coalesce(root, node) AS root", "contracts"
        )
    )
    networks = members.groupBy("root").agg(
        F.min("party").alias("network"),
        F.count("*").alias("network_parties"),
        F.sum("contracts").alias("network_contracts"),
    )
    return skew_join(members.drop("contracts"), networks, ["root"]).drop("root")


def _parties() -> Column:
    """Return an array of a register row's distinct, normalised party names (zero to two)."""
    names = [
        ascii_lower(strip_whitespace(f"extracted_fields.party_{side}_name"))
        for side in (1, 2)
    ]
    return F.array_except(F.array(*names), F.expr("array('', NULL)"))
