"""Identity resolution for registrations that share a patient id or medical record number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit

from wardledger.concurrency import map_concurrently
from wardledger.operators.components import connected_components, relabel
from wardledger.operators.joins import lookup_join
from wardledger.sources.scratch import materialize

# Maps each identifier to the output column holding its distinct count per group.
IDENTIFIERS = {"patient_id": "n_patient_ids", "mrn": "n_mrns"}


def resolve_identity_groups(patients: DataFrame) -> DataFrame:
    """Assign each registration to a group of rows transitively linked by shared identifiers.

    Rows that share an identifier are represented by an anchor, their lowest ``row_seq``. Only a
    row that shares both of its identifiers forms an edge between two anchors, so connected
    components runs on a graph far smaller than the table.
    """
    anchored = _with_anchors(patients)
    anchor_cols = [f"{identifier}_anchor" for identifier in IDENTIFIERS]
    components = connected_components(anchored, *anchor_cols)
    labeled = anchored.withColumn("component", coalesce(*anchor_cols))

    linked = relabel(labeled.filter(isnotnull("component")), "component", components)
    groups = linked.groupBy("component").agg(
        F.min("row_seq").alias("group_id"),
        count("*").alias("n_rows"),
        *[F.sum(count_col).alias(count_col) for count_col in IDENTIFIERS.values()],
    )
    members = linked.select("row_seq", "component")
    grouped = lookup_join(members, materialize(groups, "groups"), ["component"]).drop(
        "component"
    )
    singletons = labeled.filter(isnull("component")).select(
        "row_seq",
        col("row_seq").alias("group_id"),
        lit(1).alias("n_rows"),
        *IDENTIFIERS.values(),
    )
    return grouped.unionByName(singletons)


def _with_anchors(patients: DataFrame) -> DataFrame:
    """Replace each identifier with its anchor (null if unshared) and a first-occurrence flag."""

    def build_anchor_lookup(identifier: str) -> DataFrame:
        grouped = patients.filter(isnotnull(identifier)).groupBy(identifier)
        anchor = F.min("row_seq").alias(f"{identifier}_anchor")
        counts = grouped.agg(anchor, count("*").alias("n"))
        return materialize(counts.filter(col("n") > 1).drop("n"), "shared-identifiers")

    df = patients.select("row_seq", *IDENTIFIERS)
    lookups = map_concurrently(patients.sparkSession, build_anchor_lookup, IDENTIFIERS)
    for (identifier, count_col), lookup in zip(
        IDENTIFIERS.items(), lookups, strict=True
    ):
        is_first = coalesce(f"{identifier}_anchor", "row_seq") == col("row_seq")
        first_occurrence_flag = (isnotnull(identifier) & is_first).cast("long")
        df = lookup_join(df, lookup, [identifier]).withColumn(
            count_col, first_occurrence_flag
        )
    return materialize(df.drop(*IDENTIFIERS), "anchors")
