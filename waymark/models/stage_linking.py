"""Link delivery stages to leads using learned event rates.

A lead has three events that can trigger a delivery stage: its creation, its signing, and the first subsequent
crew visit. Links are unambiguous for single-lead customers, so their data is used to estimate the rate of
delivery stages per day of exposure, by trigger kind and age. For multi-lead customers, each earlier trigger
is weighted by that rate. A lead signed yesterday therefore outranks a newer one that was never signed.

Rates are piecewise constant over age bands, so each stage needs only the trigger count and latest trigger per
band. This weights every earlier lead exactly and avoids a cross join of a large customer's stages and leads.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from waymark.functions.times import days, interval_to_hours, timestamp_literal
from waymark.operators.skew import lookup_join
from waymark.operators.temporal import asof_join_backward, locate_among_events
from waymark.sources.scratch import materialize

# Lower bound of each age band, in days. The last band has no upper bound.
AGE_BANDS = (0, 1, 2, 4, 8, 16, 32, 64, 128)
CREATED, SIGNED, VISITED = TRIGGERS = range(3)

# Prior exposure for the last band, in days. Keeps rates defined when there are no observations.
_LAST_BAND_DAYS = 365

# Delivery stages per trigger per day, indexed by trigger kind and then by age band.
Rates = list[list[float]]


def propose_links(delivery_stages: DataFrame, leads: DataFrame) -> DataFrame:
    """Learn rates from single-lead customers and use them to link the delivery stages of multi-lead customers.

    ``leads`` has one row per lead with its ``new_signing_date`` and its first visit's ``delivery_start``.
    See ``link_by_rates`` for the output columns.
    """
    leads = materialize(leads)
    lead_counts = leads.groupBy("macro_id").count()

    def filter_by_lead_count(condition: str) -> list[DataFrame]:
        customers = lead_counts.filter(condition).select("macro_id")
        return [
            lookup_join(df, customers, ["macro_id"], "left_semi")
            for df in (delivery_stages, leads)
        ]

    return link_by_rates(
        *filter_by_lead_count("count > 1"),
        learn_rates(*filter_by_lead_count("count = 1"))
    )


def learn_rates(delivery_stages: DataFrame, leads: DataFrame) -> Rates:
    """Estimate rates from single-lead customers, attributing each stage to the latest preceding trigger.

    Exposure is censored at the latest stage or trigger, so a recent trigger counts only in the bands it has reached.
    """
    triggers = _triggers(leads)
    attributed_stages = asof_join_backward(
        delivery_stages,
        triggers,
        ["macro_id"],
        "delivery_creation_date",
        "triggered_at",
    )
    age_conditions = (
        col("triggered_at") + days(age_days) < col("delivery_creation_date")
        for age_days in AGE_BANDS[1:]
    )
    stages_by_band = attributed_stages.dropna().groupBy(
        "kind", sum(condition.cast("int") for condition in age_conditions)
    )
    stage_counts = {
        (kind, band): count for kind, band, count in stages_by_band.count().collect()
    }

    event_times = triggers.select("triggered_at").union(
        delivery_stages.select("delivery_creation_date")
    )
    observation_end = event_times.agg(F.max("triggered_at")).first()[0] or datetime.min
    age_days = (
        interval_to_hours(timestamp_literal(observation_end) - col("triggered_at")) / 24
    )
    band_bounds = zip(AGE_BANDS, [*AGE_BANDS[1:], None])
    exposure_exprs = (
        F.sum(greatest(least(age_days, lit(upper)) - lower, lit(0)))
        for lower, upper in band_bounds
    )
    exposure_days = {
        kind: by_band
        for kind, *by_band in triggers.groupBy("kind").agg(*exposure_exprs).collect()
    }
    band_widths = [
        *(upper - lower for lower, upper in pairwise(AGE_BANDS)),
        _LAST_BAND_DAYS,
    ]

    def estimate_rate(kind: int, band: int) -> float:
        # A pseudocount of 0.5 per band avoids zero rates and favors recent triggers when there is no data.
        return (stage_counts.get((kind, band), 0) + 0.5) / (
            (exposure_days[kind][band] if kind in exposure_days else 0)
            + band_widths[band]
        )

    return [
        [estimate_rate(kind, band) for band in range(len(AGE_BANDS))]
        for kind in TRIGGERS
    ]


def link_by_rates(
    delivery_stages: DataFrame, leads: DataFrame, rates: Rates
) -> DataFrame:
    """Return one row per delivery stage that has an earlier lead, linked to the lead of its most likely trigger.

    ``confidence`` is that trigger's share of the total weight of all earlier triggers. ``latest_stage_id`` is
    the lead chosen by recency alone, and ``differs`` is true when it does not match ``sales_stage_id``.
    """
    band_edges = (
        delivery_stages.withColumn("kind", explode(lit(list(TRIGGERS))))
        .select("*", posexplode(array(*map(days, AGE_BANDS))).alias("band", "age"))
        .selectExpr(
            "delivery_stage_id",
            "macro_id",
            "kind",
            "band",
            "delivery_creation_date - age AS edge",
        )
    )
    matched_edges = locate_among_events(
        band_edges, _triggers(leads), ["macro_id", "kind"], "edge", "triggered_at"
    ).filter("events_before > 0")

    # A trigger precedes the edges of its own band and all lower bands, so their rate deltas sum to its rate.
    rate_deltas = [
        [rate - previous_rate for previous_rate, rate in pairwise([0.0, *by_band])]
        for by_band in rates
    ]
    band_width = get(
        array(*(days(upper - lower) for lower, upper in pairwise(AGE_BANDS))), "band"
    )
    in_band = coalesce(
        col("preceding.triggered_at") >= col("edge") - band_width, lit(True)
    )
    scored_stages = matched_edges.groupBy("delivery_stage_id", "macro_id").agg(
        F.max(
            when(
                in_band,
                struct(_lookup_by_kind_and_band(rates).alias("rate"), "preceding"),
            )
        ).alias("best"),
        F.sum(_lookup_by_kind_and_band(rate_deltas) * col("events_before")).alias(
            "weight"
        ),
        F.max(when(col("kind") == CREATED, col("preceding"))).alias("latest"),
    )
    return scored_stages.selectExpr(
        "delivery_stage_id",
        "macro_id",
        "best.preceding.sales_stage_id",
        "round(best.rate / weight, 6) AS confidence",
        "latest.sales_stage_id AS latest_stage_id",
        "best.preceding.sales_stage_id != latest.sales_stage_id AS differs",
    )


def _triggers(leads: DataFrame) -> DataFrame:
    created_at = col("sales_creation_date")
    later_trigger_times = (
        when(col(name).isNotNull(), greatest(name, created_at))
        for name in ("new_signing_date", "delivery_start")
    )
    trigger_cols = posexplode(array(created_at, *later_trigger_times)).alias(
        "kind", "triggered_at"
    )
    return leads.select("macro_id", trigger_cols, "sales_stage_id").dropna()


def _lookup_by_kind_and_band(rate_table: Rates) -> Column:
    return lit(rate_table)[col("kind")][col("band")]
