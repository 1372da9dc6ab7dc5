"""Geographic coverage and opening times of places, their services and their partners.

Every function combines all ``records`` of a place and ignores records without a place id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from placevault.functions.arrays import (
    covered_length,
    distinct_labels,
    contains_label,
    length,
)
from placevault.functions.dates import (
    MINUTES_PER_DAY,
    parse_epoch_day,
    format_epoch_day,
    minute_of_day,
)
from placevault.operators.encoding import add_indicators, indicator_names
from placevault.operators.intervals import count_covering_intervals, merge_intervals
from placevault.operators.joins import lookup_join
from placevault.operators.nearest import POSITION, find_nearest_targets
from placevault.operators.nested import compute_once
from placevault.operators.ranges import RangeTable
from placevault.places.feeds import filter_with_place_id
from placevault.places.provinces import with_province
from placevault.places.schema import (
    BRAND,
    CLOSURES,
    HOURS,
    LATITUDE,
    LONGITUDE,
    PARTNERS,
    PLACE,
    PLACE_ID,
    PLACE_KEY,
    SERVICES,
)
from placevault.places.views import has_position
from placevault.runtime.scratch import materialise


def count_places_by_province(
    records: DataFrame, provinces: RangeTable, services: Sequence[str]
) -> DataFrame:
    """Count places per brand and province, in total (``n_places``) and for each service."""
    indicator_cols = indicator_names(services, "n")
    places = (
        add_indicators(
            with_province(filter_with_place_id(records), provinces),
            SERVICES,
            indicator_cols,
        )
        .groupBy(*PLACE, "province")
        .agg(*(F.max(name).alias(name) for name in indicator_cols.values()))
    )
    return places.groupBy(BRAND, "province").agg(
        count("*").alias("n_places"),
        *(F.sum(name).alias(name) for name in indicator_cols.values()),
    )


def compute_partner_coverage(records: DataFrame, provinces: RangeTable) -> DataFrame:
    """Count the places and provinces for each service and partner that appear in the same record.

    ``share_of_partner`` is that place count divided by the number of places listing the partner.
    """
    partner_rows = with_province(filter_with_place_id(records), provinces).withColumn(
        "partner", explode(distinct_labels(PARTNERS))
    )
    partner_totals = partner_rows.groupBy("partner").agg(
        count_distinct(PLACE_ID).alias("n_listing")
    )
    coverage = (
        partner_rows.withColumn("service", explode(distinct_labels(SERVICES)))
        .groupBy("service", "partner")
        .agg(
            count_distinct(PLACE_ID).alias("n_places"),
            count_distinct("province").cast("int").alias("n_provinces"),
        )
    )
    share = col("n_places") / col("n_listing")
    return coverage.join(partner_totals, "partner").select(
        *coverage.columns, share.alias("share_of_partner")
    )


def merge_closure_periods(records: DataFrame) -> DataFrame:
    """Merge each place's overlapping or adjacent closures. Start and end dates are inclusive.

    Closures with a missing or invalid date, or that end before they start, are ignored.
    """
    return merge_intervals(
        _closure_intervals(records).filter(isnotnull("stop")), PLACE_KEY
    ).select(
        *PLACE,
        format_epoch_day("start").alias("closed_from"),
        format_epoch_day(col("stop") - 1).alias("closed_till"),
        (col("stop") - col("start")).alias("n_days"),
        col("n_intervals").alias("n_closures"),
    )


def compute_daily_open_minutes(records: DataFrame) -> DataFrame:
    """Compute open minutes per place for each date with an hours entry, counting overlaps once.

    A shift that closes before it opens runs past midnight and is attributed to its start date.
    """
    minute_cols = {name: minute_of_day(col(name)) for name in ("opens", "closes")}
    hours = _hours_with_valid_date(records).withColumns(minute_cols)
    opens, closes = col("opens"), col("closes")
    stop = when(closes < opens, closes + MINUTES_PER_DAY).otherwise(closes)
    is_valid_shift = col("isopenfortheday") & opens.isNotNull() & closes.isNotNull()
    shift = when(
        is_valid_shift, struct(opens.alias("start"), stop.alias("stop"), closes)
    )
    # The set size is bounded by the number of possible (opens, closes) pairs, not by the row count.
    daily_shifts = hours.groupBy(*PLACE_KEY, "date").agg(
        collect_set(shift).alias("shifts")
    )
    return daily_shifts.select(
        *PLACE,
        col("date").alias("hours_date"),
        covered_length("shifts").alias("open_minutes"),
        length("shifts").alias("n_shifts"),
    )


def find_open_days_in_closures(records: DataFrame) -> DataFrame:
    """Find dates marked open during a closure, with ``n_closures`` covering each date."""
    open_days = (
        _hours_with_valid_date(records)
        .filter("isopenfortheday")
        .withColumnRenamed("day", "point")
    )
    closure_counts = count_covering_intervals(
        open_days, _closure_intervals(records).distinct(), PLACE_KEY
    )
    return closure_counts.filter("n_intervals > 0").select(
        *PLACE,
        format_epoch_day("point").alias("hours_date"),
        col("n_intervals").alias("n_closures"),
    )


def find_nearest_with_service(records: DataFrame, service: str) -> DataFrame:
    """For each position of a place without the service, find the nearest place that offers it.

    ``nearest_placeid`` and ``distance_km`` are null only if no place offers the service.
    """
    geocoded = filter_with_place_id(records).filter(has_position())
    points = geocoded.select(
        PLACE_ID, LATITUDE, LONGITUDE, contains_label(SERVICES, service).alias("offers")
    )
    points = materialise(points.distinct())
    with_service = points.filter("offers")
    without_service = materialise(
        points.drop("offers").join(with_service.select(PLACE_ID), PLACE_ID, "left_anti")
    )
    matches = lookup_join(
        without_service,
        find_nearest_targets(without_service, with_service, PLACE_ID),
        POSITION,
    )
    return matches.selectExpr(
        *without_service.columns, "nearest AS nearest_placeid", "distance_km"
    )


def _closure_intervals(records: DataFrame) -> DataFrame:
    """Return closures as half-open epoch-day intervals; ``stop`` is null if open-ended."""
    bounds = {
        "start": parse_epoch_day(col("from")),
        "stop": parse_epoch_day(col("till")) + 1,
    }
    closures = compute_once(
        filter_with_place_id(records).select(*PLACE, inline(CLOSURES)), bounds
    )
    is_valid = isnotnull("start") & (isnull("till") | (col("start") < col("stop")))
    return closures.filter(is_valid).select(*PLACE, "start", "stop")


def _hours_with_valid_date(records: DataFrame) -> DataFrame:
    """Explode the opening hours and keep entries whose date parses to a valid epoch ``day``."""
    hours = filter_with_place_id(records).select(*PLACE, inline(HOURS))
    return compute_once(hours, {"day": parse_epoch_day(col("date"))}).filter(
        isnotnull("day")
    )
