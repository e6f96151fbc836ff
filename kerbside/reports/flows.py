"""Origin-destination reports: net trip flow between counties and zone PageRank."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbside.session import cached, materialize

DAMPING = 0.85
PAGERANK_ITERATIONS = 20


def route_totals(trips: DataFrame, column_suffix: str = "location_id") -> DataFrame:
    """Count trips per observed pair of ``pu_<column_suffix>`` and ``do_<column_suffix>`` values."""
    return trips.groupBy(f"pu_{column_suffix}", f"do_{column_suffix}").agg(
        F.count("*").alias("trips")
    )


def county_trip_flow(totals: DataFrame) -> DataFrame:
    """Count outbound and inbound trips per county from ``route_totals`` with pickup and dropoff counties.

    ``net`` is exits minus entries, or null for a county with traffic in only one direction.
    """
    return (
        totals.filter("pu_county != do_county")
        .unpivot("trips", ["pu_county", "do_county"], "end_of_trip", "county")
        .groupBy("county")
        .agg(
            F.expr("sum(trips) FILTER (WHERE end_of_trip = 'pu_county') AS leaving"),
            F.expr("sum(trips) FILTER (WHERE end_of_trip = 'do_county') AS entering"),
        )
        .selectExpr(
            "county",
            "zeroifnull(leaving) AS exits",
            "zeroifnull(entering) AS entries",
            "leaving - entering AS net",
        )
    )


def rank_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the PageRank score of every pickup or dropoff location, with its zone and county where available."""
    scores = rank_locations(route_totals(trips))
    return scores.join(zones, "location_id", "left").select(
        "location_id", "zone", "county", "score"
    )


def rank_locations(
    routes: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Run trip-weighted PageRank over ``route_totals`` to estimate the share of taxis at each location.

    In each iteration, every location distributes a ``damping`` fraction of its score over its outgoing edges.
    The residual, including the full score of dangling nodes (no departures), is redistributed uniformly.
    """
    edges = _transition_probabilities(materialize(routes))
    # Partition the edges by origin once so that each iteration shuffles only the scores.
    with cached(edges.repartition("location_id")) as edges:
        scores = _redistribute_residual_rank(
            edges.selectExpr("location_id", "0D AS received").distinct()
        )
        for _ in range(iterations):
            contributions = (
                edges.join(scores, "location_id")
                .groupBy(F.expr("destination AS location_id"))
                .agg((F.expr("sum(score * share)") * damping).alias("received"))
            )
            scores = _redistribute_residual_rank(contributions)
    return scores


def _transition_probabilities(routes: DataFrame) -> DataFrame:
    """Compute each route's share of the departures from its origin.

    A zero-weight self-loop on every location keeps those with no inbound trips in the result.
    """
    departures = routes.groupBy("pu_location_id").agg(
        F.sum("trips").alias("departures")
    )
    edges = routes.join(departures, "pu_location_id").selectExpr(
        "pu_location_id AS location_id",
        "do_location_id AS destination",
        "trips / departures AS share",
    )
    locations = routes.selectExpr(
        "explode(array(pu_location_id, do_location_id)) AS location_id"
    ).distinct()
    return edges.unionByName(
        locations.selectExpr("location_id", "location_id AS destination", "0D AS share")
    )


def _redistribute_residual_rank(contributions: DataFrame) -> DataFrame:
    """Spread the residual rank uniformly so scores sum to 1. Checkpointing truncates each iteration's lineage."""
    metrics = Observation()
    df = materialize(
        contributions.observe(
            metrics, F.expr("try_divide(1 - sum(received), count(*)) AS top_up")
        )
    )
    return df.select(
        "location_id", (F.col("received") + metrics.get["top_up"]).alias("score")
    )
