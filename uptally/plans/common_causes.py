"""Clustering of components and checks by co-occurring failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from uptally.functions.times import floor_div
from uptally.operators import alerts, graph, issues
from uptally.sources.inputs import Inputs


def shared_incident_clusters(inputs: Inputs) -> DataFrame:
    """Cluster components linked by shared incidents, for which each is charged in full."""
    incidents = issues.get_all_issues(inputs).filter(issues.is_incident(inputs.rules))
    occurrences = issues.join_components(
        incidents.select("issue_id"), inputs
    ).selectExpr("component_id AS node", "issue_id AS occasion", "0 AS place")
    clusters = graph.cluster_by_cooccurrence(occurrences).withColumnRenamed(
        "node", "component_id"
    )
    return (
        issues.components(inputs)
        .join(clusters, "component_id", "left")
        .selectExpr(
            "component_id",
            "coalesce(cluster_id, component_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
            "coalesce(links, 0) AS neighbours",
        )
    )


def cofailing_check_groups(inputs: Inputs, min_minutes: int = 3) -> DataFrame:
    """Group triggers that repeatedly alert the same recipient in the same minute."""
    problem_alerts = alerts.classify_alerts(inputs["alerts"]).filter(
        (col("kind") == alerts.PROBLEM) & isnotnull("sendto")
    )
    occurrences = problem_alerts.select("triggerid", floor_div("clock", 60), "sendto")
    groups = graph.cluster_by_cooccurrence(
        occurrences.toDF("node", "occasion", "place"), min_minutes
    )
    return groups.toDF("triggerid", "group_id", "group_size", "links")
