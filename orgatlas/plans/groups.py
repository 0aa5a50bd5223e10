"""Relationships between organisations: parent hierarchies, mergers and shared addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgatlas.functions.numbers import to_number
from orgatlas.functions.text import fold
from orgatlas.operators.components import connected_components
from orgatlas.operators.hierarchy import resolve_chains, sum_descendants
from orgatlas.operators.joins import salted_join, with_group_totals
from orgatlas.plans.addresses import parse_response_bodies, parse_unit_address
from orgatlas.plans.lookups import found, get_latest_responses
from orgatlas.schemas import UNIT_NUMBER
from orgatlas.scratch import checkpoint

PARENT = "overordnet_enhet"


def _get_parent_links(units: DataFrame) -> DataFrame:
    return units.selectExpr(f"{UNIT_NUMBER} AS node", f"{PARENT} AS target").dropna()


def find_ultimate_parents(units: DataFrame) -> DataFrame:
    """Return each unit's highest known ancestor and its depth below that ancestor.

    `outcome` is `top` if the ancestor has no parent, `dangling` if its parent is not in the table,
    and `cycle` if the parent links form a cycle.
    """
    roots = units.where(F.isnull(PARENT)).selectExpr(
        f"{UNIT_NUMBER} AS end", "true AS is_head"
    )
    chains = salted_join(
        resolve_chains(_get_parent_links(units)), roots, ["end"], ["node"], "left"
    )
    descendants = chains.selectExpr(
        f"node AS {UNIT_NUMBER}",
        "CASE WHEN is_head THEN 'top' WHEN end IS NULL THEN 'cycle' ELSE 'dangling' END AS outcome",
        "if(is_head, end, before_end) AS top_unit",
        "CAST(if(is_head, hops, hops - 1) AS INT) AS depth",
    )
    return descendants.union(roots.selectExpr("end", "'top'", "end", "0"))


def find_inherited_addresses(candidates: DataFrame, units: DataFrame) -> DataFrame:
    """For candidates with no complete business address, find the nearest ancestor that has one."""
    units = units.select(
        UNIT_NUMBER, PARENT, parse_unit_address("forretningsadresse").alias("address")
    )
    without_address = units.where("address IS NULL")
    sources = units.where("address IS NOT NULL").selectExpr(
        f"{UNIT_NUMBER} AS end", "address"
    )
    # Only follow links from units without an address, so each chain stops at the first with one.
    inherited = salted_join(
        resolve_chains(_get_parent_links(without_address)), sources, ["end"], ["node"]
    )
    return (
        candidates.join(
            without_address, F.col("identifier") == F.col(UNIT_NUMBER), "left_semi"
        )
        .join(inherited.withColumnRenamed("node", "identifier"), "identifier", "left")
        .selectExpr(
            "identifier", "end AS source_unit", "CAST(hops AS INT) AS hops", "address.*"
        )
    )


def count_lacking_descendants(candidates: DataFrame, units: DataFrame) -> DataFrame:
    """Count each parent's descendants, the candidates among them and those candidates' employees."""
    nodes = units.join(
        candidates, F.col("identifier") == F.col(UNIT_NUMBER), "left"
    ).selectExpr(
        f"{UNIT_NUMBER} AS node",
        f"{PARENT} AS parent",
        "1L AS n_below",
        "nvl2(identifier, 1L, 0L) AS n_lacking",
        "nvl2(identifier, coalesce(antall_ansatte, 0L), 0L) AS lacking_employees",
    )
    totals = sum_descendants(nodes, ["n_below", "n_lacking", "lacking_employees"])
    return totals.withColumnRenamed("node", UNIT_NUMBER)


def resolve_successors(responses: DataFrame) -> DataFrame:
    """Resolve identifiers that the register maps to a different number to their final successor."""
    first_records = parse_response_bodies(
        get_latest_responses(found(responses)), [UNIT_NUMBER]
    ).where("record_no = 1")
    links = checkpoint(
        first_records.select(
            F.col("requested").alias("node"),
            to_number(F.col(UNIT_NUMBER)).alias("target"),
        ).where("target != node")
    )
    return links.join(resolve_chains(links), "node").selectExpr(
        "node AS identifier",
        "target AS successor",
        "end AS final_identifier",
        "CAST(hops AS INT) AS hops",
        "end IS NULL AS loops",
    )


def cluster_by_address(units: DataFrame) -> DataFrame:
    """Cluster the units that share a business or postal address, directly or transitively.

    A unit is linked only to the lowest-numbered unit at each of its addresses, so the number of
    edges is linear rather than quadratic in the number of units at an address.
    """
    addresses = F.array(
        parse_unit_address("forretningsadresse"), parse_unit_address("postadresse")
    )
    unit_addresses = checkpoint(
        units.select(
            F.col(UNIT_NUMBER).alias("node"), F.explode(addresses).alias("address")
        )
        .where("address IS NOT NULL")
        .withColumn("line", fold("address.adresse"))
        .select("node", "address.landkode", "address.postnummer", "line")
    )
    address_key = ["landkode", "postnummer", "line"]
    unit_hubs = checkpoint(
        with_group_totals(unit_addresses, address_key, ["node"], least={"host": "node"})
        .groupBy("node")
        .agg(F.min("host").alias("a"), F.max("host").alias("b"))
    )
    # Only units with two addresses can connect hubs, so the hub graph is much smaller.
    components = connected_components(unit_hubs.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    labelled = checkpoint(
        salted_join(unit_hubs, components, ["a"], ["node"], "left").selectExpr(
            f"node AS {UNIT_NUMBER}", "coalesce(component, a) AS component"
        )
    )
    clustered = with_group_totals(
        labelled,
        ["component"],
        [UNIT_NUMBER],
        size="size",
        least={"lowest": UNIT_NUMBER},
    )
    return units.join(clustered, UNIT_NUMBER, "left").selectExpr(
        UNIT_NUMBER,
        f"coalesce(lowest, {UNIT_NUMBER}) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
