"""Date-interval analysis of hospital stays, using sweep-line algorithms instead of range joins.

A catch-all account can hold a large share of all claims. To handle this skew, its rows are
aggregated by day before any window function runs, and its claims are never joined pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from wardledger.functions.columns import all_not_null, alias_columns, explode_rows
from wardledger.functions.numbers import from_cents, sum_or_zero, to_cents
from wardledger.operators.joins import lookup_join
from wardledger.operators.ranking import top_k
from wardledger.operators.reshape import union_all
from wardledger.operators.timeseries import coverage_changes
from wardledger.sources.scratch import materialize

DATE_COLUMNS = ("admission_date", "discharge_date")
LOOKBACK_DAYS = 365


def daily_census(claims: DataFrame) -> DataFrame:
    """Count daily admissions, discharges, and overnight stays and patients per department."""
    stays = claims.filter(all_not_null("department", *DATE_COLUMNS))
    daily_deltas = (
        coverage_changes(stays, ["department", "patient_id"], *DATE_COLUMNS)
        .groupBy("department", "day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "covered")))
    )
    window = Window.partitionBy("department").orderBy("day")
    unchanged_until = coalesce(date_sub(lead("day").over(window), 1), "day")
    occupancy = daily_deltas.withColumns(
        {
            "n_stays": F.sum(col("opened") - col("closed")).over(window),
            "n_patients": F.sum("covered").over(window),
            "quiet_days": datediff(unchanged_until, "day"),
        }
    )
    forward_filled = occupancy.withColumn(
        "later", explode(sequence(lit(0), "quiet_days"))
    )
    is_event_day = col("later") == 0
    return forward_filled.select(
        "department",
        date_add("day", "later").alias("census_date"),
        when(is_event_day, col("opened")).otherwise(0).alias("n_admitted"),
        when(is_event_day, col("closed")).otherwise(0).alias("n_discharged"),
        "n_stays",
        "n_patients",
    )


def overlapping_claims(claims: DataFrame) -> DataFrame:
    """Return claims whose stay shares a day with another for the same patient and procedure.

    A stay's overlap count is the number of other stays that started on or before its discharge
    date, minus the number that ended before its admission date.
    """
    keys = ["patient_id", "cpt_code"]
    stays = claims.filter(all_not_null("cpt_code", *DATE_COLUMNS))
    window = Window.partitionBy(*keys).orderBy("day")
    running_counts = coverage_changes(stays, keys, *DATE_COLUMNS).select(
        *keys,
        "day",
        F.sum("opened").over(window).alias("begun"),
        (F.sum("closed").over(window) - col("closed")).alias("ended"),
        count_if(col("opened") > 0).over(window).alias("admission_no"),
        F.sum("opened").over(Window.partitionBy(*keys)).alias("stays"),
    )
    running_counts = materialize(running_counts.filter("stays > 1"), "calendar")
    for date_col, count_col, index_col in zip(
        DATE_COLUMNS, ("ended", "begun"), ("first", "last"), strict=True
    ):
        lookup = running_counts.withColumnsRenamed(
            {"day": date_col, "admission_no": index_col}
        )
        lookup = lookup.select(*keys, date_col, count_col, index_col)
        stays = lookup_join(stays, lookup, [*keys, date_col], "inner")
    overlap_counts = stays.withColumn("n_overlaps", expr("begun - ended - 1"))
    overlapping = materialize(overlap_counts.filter("n_overlaps > 0"), "overlapping")

    interval_keys = [*keys, "first", "last"]
    other_row_seq = array_remove("lowest", col("row_seq"))[0]
    lowest_row_seqs = _find_two_lowest_overlapping(overlapping, keys)
    return lookup_join(overlapping, lowest_row_seqs, interval_keys, "inner").select(
        *("row_seq", "claim_id", *keys, "charge_amount", "n_overlaps"),
        other_row_seq.alias("other_row_seq"),
        (other_row_seq < col("row_seq")).alias("is_repeat"),
    )


def prior_utilisation(
    claims: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute point-in-time aggregates of the patient's prior stays for each admission.

    A stay enters the lookback window the day after the later of its discharge and receipt dates,
    and counts through ``lookback_days`` after discharge. Running sums of these deltas give the
    patient's history as of any day.
    """
    valid_from = date_add(
        greatest("discharge_date", col("received_at").cast("date")), 1
    )
    prior_stays = claims.filter(isnotnull("discharge_date")).withColumns(
        {"enters": valid_from, "leaves": date_add("discharge_date", lookback_days + 1)}
    )
    prior_stays = prior_stays.filter("enters < leaves")
    sign = col("sign")
    measures = {
        "n_prior": sign,
        "prior_stay_days": sign * col("length_of_stay"),
        "cents": sign * to_cents("charge_amount"),
    }
    events = explode_rows(["day", "sign"], [(col("enters"), 1), (col("leaves"), -1)])
    deltas = prior_stays.select("*", events).select(
        "patient_id", "day", "discharge_date", *alias_columns(measures)
    )
    department_deltas = coverage_changes(
        prior_stays.filter(isnotnull("department")),
        ["patient_id", "department"],
        "enters",
        "leaves",
    )
    admissions = claims.filter(isnotnull("admission_date"))
    as_of_dates = admissions.select(
        "patient_id", "admission_date", col("admission_date").alias("day")
    )

    totals = {name: sum_or_zero(name) for name in (*measures, "covered")}
    by_day = union_all([deltas, department_deltas, as_of_dates]).groupBy(
        "patient_id", "day"
    )
    by_day = by_day.agg(
        *alias_columns(totals), *(F.max(name).alias(name) for name in DATE_COLUMNS)
    )
    window = Window.partitionBy("patient_id").orderBy("day")
    running_sums = {name: F.sum(name).over(window) for name in totals}
    history = by_day.withColumns(
        {**running_sums, "latest": F.max("discharge_date").over(window)}
    )
    history = history.filter(isnotnull("admission_date") & (col("n_prior") > 0))

    join_keys = ["patient_id", "admission_date"]
    return lookup_join(
        admissions.select("row_seq", *join_keys), history, join_keys
    ).select(
        "row_seq",
        *join_keys,
        zeroifnull("n_prior").alias("n_prior"),
        zeroifnull("covered").alias("n_prior_departments"),
        zeroifnull("prior_stay_days").alias("prior_stay_days"),
        from_cents(zeroifnull("cents")).alias("prior_charged"),
        datediff("admission_date", "latest").alias("days_since_discharge"),
    )


def _find_two_lowest_overlapping(stays: DataFrame, keys: list[str]) -> DataFrame:
    """Return the two lowest ``row_seq`` values among the stays overlapping each interval.

    Two stays overlap if they cover a common admission day, so candidates are matched on those days.
    ``first`` and ``last`` are the indices of the first and last admission days that a stay covers.
    """
    interval_keys = [*keys, "first", "last"]
    day_keys = [*keys, "admission_no"]
    exploded = top_k(
        stays.select(*interval_keys, "row_seq"), interval_keys, ["row_seq"], 2, "place"
    ).withColumn("admission_no", explode(sequence("first", "last")))
    by_day = top_k(exploded, day_keys, ["row_seq"], 2).groupBy(*day_keys)
    by_day = by_day.agg(collect_list("row_seq").alias("lowest"))
    candidates = lookup_join(exploded.filter("place = 1"), by_day, day_keys, "inner")
    sorted_row_seqs = sort_array(array_distinct(flatten(collect_list("lowest"))))
    return candidates.groupBy(*interval_keys).agg(
        F.slice(sorted_row_seqs, 1, 2).alias("lowest")
    )
