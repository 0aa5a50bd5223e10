"""Summary reports on the participant list and the directory, and outreach lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgatlas.functions.numbers import floor_div
from orgatlas.functions.text import fold
from orgatlas.operators.dedup import first_per_key
from orgatlas.operators.ordering import DistributedWindow, sum_before
from orgatlas.operators.sampling import sample_stratified
from orgatlas.plans.directory import filter_marked, join_participant_names
from orgatlas.plans.participants import (
    deduplicate_feed,
    drop_null_identifiers,
    is_lacking,
)
from orgatlas.schemas import CAPABILITIES, CAPABLE, HOME_COUNTRY, UNIT_NUMBER

TOP_EMPLOYERS = 10
LABELS_PER_BATCH = 500

_FLAG_CLASSES = ("n_nei", "n_ja", "n_null", "n_other")


def industry_division() -> Column:
    """Return a unit's industry division: the first two characters of its industry code."""
    return F.substring("naeringskode", 1, 2)


def count_flags(feed: DataFrame) -> DataFrame:
    """For each capability, count participants by flag value and `Nei` lines before deduplication."""
    identifier_aggs = []
    for name in CAPABILITIES:
        flag = F.col(name)
        flag_class = (
            F.when(is_lacking(name), 0).when(flag == CAPABLE, 1).when(flag.isNull(), 2)
        )
        identifier_aggs += [
            F.min_by(flag_class.otherwise(3), "line_no").alias(name),
            F.count_if(is_lacking(name)).alias(f"{name}_lines"),
        ]
    capability_aggs = [
        F.struct(
            F.lit(name).alias("capability"),
            *(
                F.count_if(F.col(name) == index).alias(count_col)
                for index, count_col in enumerate(_FLAG_CLASSES)
            ),
            F.coalesce(F.sum(f"{name}_lines"), F.lit(0)).alias("n_nei_lines"),
        )
        for name in CAPABILITIES
    ]
    totals = (
        feed.groupBy("identifier")
        .agg(*identifier_aggs)
        .agg(F.array(*capability_aggs).alias("rows"))
    )
    return totals.select(F.inline("rows"))


def compute_lacking_shares(feed: DataFrame, units: DataFrame) -> DataFrame:
    """Cube the share of participants lacking the capability by provider, legal form and industry.

    The `rolled_up` bitmask distinguishes subtotals from nulls: 4 provider, 2 legal form, 1 industry.
    """
    dimensions = ("provider", "organisasjonsform", "division")
    base_counts = (
        deduplicate_feed(drop_null_identifiers(feed))
        .join(units, F.col("identifier") == F.col(UNIT_NUMBER), "left")
        .withColumn("division", industry_division())
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n"), F.count_if(is_lacking()).alias("lacking"))
    )
    cube = base_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("n").alias("n_participants"),
        F.sum("lacking").alias("n_lacking"),
    )
    return cube.selectExpr(
        "rolled_up",
        *dimensions,
        "n_participants",
        "n_lacking",
        "n_lacking / n_participants AS lacking_share",
    )


def rollup_by_geography(directory: DataFrame) -> DataFrame:
    """Count directory rows and distinct organisations in total and by country, town and postcode."""
    geo_cols = ("landkode", "poststed", "postnummer")
    # A rollup of empty input has no grand total, so add a zero-count placeholder row.
    placeholder = directory.sparkSession.range(1, numPartitions=1).selectExpr("0 AS n")
    rows = directory.selectExpr(*geo_cols, "identifier", "1 AS n")
    level_expr = "elt(bit_count(grouping_id()) + 1, 'postcode', 'town', 'country', 'total') AS level"
    return (
        rows.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*geo_cols)
        .agg(
            F.expr(level_expr),
            F.sum("n").alias("n_rows"),
            F.count_distinct("identifier").alias("n_organisations"),
        )
        .where("n_rows > 0 OR level = 'total'")
        .select("level", *geo_cols, "n_rows", "n_organisations")
    )


def find_shared_addresses(directory: DataFrame) -> DataFrame:
    """Find addresses shared by at least two organisations, ignoring case and spacing."""
    return (
        directory.withColumn("adresse_key", fold("adresse"))
        .where(F.col("adresse").rlike(r"[^ \t\r\n]"))
        .groupBy("landkode", "postnummer", "adresse_key")
        .agg(
            F.count_distinct("identifier").alias("n_organisations"),
            F.min("identifier").alias("lowest_identifier"),
            F.count_distinct("adresse").alias("n_spellings"),
        )
        .where("n_organisations > 1")
    )


def rank_top_employers(
    participants: DataFrame,
    addresses: DataFrame,
    units: DataFrame,
    postcodes: DataFrame,
    top_n: int = TOP_EMPLOYERS,
) -> DataFrame:
    """For each county, rank the `top_n` directory organisations with an address there by headcount."""
    employers = units.selectExpr(
        f"{UNIT_NUMBER} AS identifier", "antall_ansatte"
    ).dropna()
    counties = (
        addresses.where(F.col("landkode") == HOME_COUNTRY)
        .join(postcodes.select("postnummer", "fylke"), "postnummer")
        .select("identifier", "fylke")
        .distinct()
    )
    participant_counties = join_participant_names(filter_marked(participants), counties)
    # Spark pushes the rank limit below the shuffle, so each task sends only its top rows per county.
    county_window = Window.partitionBy("fylke").orderBy(
        F.desc("antall_ansatte"), "identifier"
    )
    return (
        participant_counties.join(employers, "identifier")
        .withColumn("place", F.row_number().over(county_window))
        .where(F.col("place") <= top_n)
        .select("fylke", "place", "identifier", "name", "antall_ansatte")
    )


def sample_by_town(
    participants: DataFrame, addresses: DataFrame, sampling_interval: int = 10
) -> DataFrame:
    """Return a deterministic, weighted sample of directory organisations, stratified by town."""
    strata_cols = ["landkode", "poststed"]
    population = join_participant_names(
        filter_marked(participants),
        addresses.select("identifier", *strata_cols).distinct(),
    )
    return sample_stratified(population, strata_cols, "identifier", sampling_interval)


def build_mailing_labels(
    participants: DataFrame, addresses: DataFrame, batch_size: int = LABELS_PER_BATCH
) -> DataFrame:
    """Build one label per organisation, assigned to numbered batches per country in postcode order."""
    address_order = ["landkode", "postnummer", "adresse", "poststed", "land"]
    preferred_addresses = first_per_key(addresses, ["identifier"], address_order)
    recipients = join_participant_names(
        filter_marked(participants), preferred_addresses
    )
    digits = F.col("postnummer").cast("string")
    postcode = F.lpad(digits, F.greatest(F.length(digits), F.lit(4)), F.lit("0"))
    label = F.concat_ws(
        "\n",
        F.coalesce("name", F.lit("")),
        "adresse",
        F.concat_ws(" ", postcode, "poststed"),
        "land",
    )
    labels = recipients.select(
        "identifier", "landkode", "postnummer", label.alias("label")
    )
    country_window = DistributedWindow.of(
        labels, ["landkode"], ["postnummer", "identifier"]
    )
    row_index = F.col("earlier")
    return country_window.measure(earlier=sum_before(1)).rows.select(
        "identifier",
        "landkode",
        (floor_div(row_index, batch_size) + 1).alias("batch_no"),
        (row_index % batch_size + 1).cast("int").alias("place"),
        "label",
    )
