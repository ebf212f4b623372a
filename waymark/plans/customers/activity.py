"""Active customer counts based on CRM events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    unix_date,
)

from waymark.functions.times import to_local_time

# HyperLogLog sketches with 2**13 buckets have a standard error of about 1%.
_HLL_LG_CONFIG_K = 13


def estimate_active_customers(
    status_events: DataFrame, time_zone: str, spans: Sequence[int]
) -> DataFrame:
    """Estimate distinct customers over trailing windows of ``spans`` days, for each local date with activity.

    The log is scanned once to build one HyperLogLog sketch per day. The windows then merge sketches, not raw events.
    """
    daily_sketches = (
        status_events.filter("macro_id IS NOT NULL")
        .select(
            to_date(to_local_time("created_at", time_zone)).alias("activity_date"),
            "macro_id",
        )
        .groupBy("activity_date")
        .agg(hll_sketch_agg("macro_id", _HLL_LG_CONFIG_K).alias("customers"))
    )
    date_window = Window.orderBy(unix_date("activity_date"))
    merged_sketches = {
        span: hll_union_agg("customers").over(date_window.rangeBetween(1 - span, 0))
        for span in spans
    }
    return daily_sketches.select(
        "activity_date",
        *(
            hll_sketch_estimate(sketch).alias(f"customers_{span}d")
            for span, sketch in merged_sketches.items()
        ),
    )
