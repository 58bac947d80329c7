"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Raw measure columns as delivered, in file order.
RAW_MEASURES = ("smsin", "smsout", "callin", "callout", "internet")
#: The same measures as named in the cell-hour table, in the same order.
MEASURES = ("sms_in", "sms_out", "call_in", "call_out", "internet_activity")

#: Severity bands from worst to mildest, shared by hotspots and alerts.
SEVERITY_ORDER = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "INFO")

EPSILON = 1e-5


def floor_hour(col: Column | str) -> Column:
    """The zone-less start of a timestamp's hour.

    It is built from the date and the hour, because ``date_trunc`` would pass
    through the session's time zone and lose the hour that summer time skips.
    """
    value = F.col(col) if isinstance(col, str) else col
    return F.to_date(value).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(value))


def as_timestamp(value) -> Column | None:
    """A literal zone-less timestamp from a ``datetime`` or ISO text, or None."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    # Built from text: a Python datetime literal would pass through the local
    # time zone of the driver process and shift the zone-less value.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def floor_literal_hour(value) -> dt.datetime | None:
    """Floor a Python timestamp (or ISO text) to the hour on the driver."""
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value.replace(minute=0, second=0, microsecond=0)


def to_datetime(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL; everything else passes through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def time_key(ts: Column | str) -> Column:
    """The ``yyyyMMddHH`` text key of an hour.

    Formatting the timestamp itself would pass through the session's time zone
    and give the hour that summer time skips the key of the next one.
    """
    return F.concat(F.date_format(F.to_date(ts), "yyyyMMdd"), F.lpad(F.hour(ts).cast("string"), 2, "0"))


def hotspot_severity(total: Column) -> Column:
    """Hotspot band of a cell-hour total."""
    return (
        F.when(total >= 2000, "CRITICAL")
        .when(total >= 1000, "HIGH")
        .when(total >= 500, "MEDIUM")
        .otherwise("LOW")
    )


def hotspot_reason(severity: Column) -> Column:
    return (
        F.when(severity == "CRITICAL", "Total activity is at least 2000 in this hour")
        .when(severity == "HIGH", "Total activity is at least 1000 in this hour")
        .when(severity == "MEDIUM", "Total activity is at least 500 in this hour")
        .otherwise("Total activity is below 500 in this hour")
    )


#: Lowest total that raises a threshold alert.
ALERT_MIN_TOTAL = 300.0


def alert_ladder(total: Column, internet: Column, share: Column) -> Column:
    """Threshold-alert (type, severity) struct; first match wins.

    Only meaningful for totals of at least :data:`ALERT_MIN_TOTAL`.
    """

    def pair(kind: str, sev: str) -> Column:
        return F.struct(F.lit(kind).alias("alert_type"), F.lit(sev).alias("severity"))

    return (
        F.when(total >= 2000, pair("HIGH_ACTIVITY", "CRITICAL"))
        .when(total >= 1000, pair("HIGH_ACTIVITY", "HIGH"))
        .when((internet >= 500) & (share > 0.85), pair("INTERNET_SURGE", "MEDIUM"))
        .when(total >= 500, pair("ACTIVITY_SPIKE", "LOW"))
        .otherwise(pair("ELEVATED_ACTIVITY", "INFO"))
    )


def alert_reason(alert_type: Column, severity: Column) -> Column:
    return F.concat_ws(
        " ",
        F.lit("Threshold alert"),
        alert_type,
        F.concat(F.lit("("), severity, F.lit(")")),
        F.lit("for total activity of at least 300 in this hour"),
    )


def severity_rank(severity: Column) -> Column:
    """1 for the worst band (CRITICAL) to 5 for INFO; NULL when absent."""
    return F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), severity).cast("int")


def severity_from_rank(rank: Column) -> Column:
    return F.get(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), rank - 1)


def normalized_text(col: Column) -> Column:
    """Trimmed, upper-cased text for case-blind comparisons."""
    return F.upper(F.trim(col))


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def risk_band_probability(p: Column) -> Column:
    """Four bands of a 0-1 probability (request-time predictions)."""
    return (
        F.when(p >= 0.75, "CRITICAL")
        .when(p >= 0.5, "HIGH")
        .when(p >= 0.25, "MEDIUM")
        .otherwise("LOW")
    )


def risk_band_score(score: Column) -> Column:
    """Three bands of a 0-100 risk score (batch scoring)."""
    return F.when(score <= 30, "LOW").when(score <= 70, "MEDIUM").otherwise("HIGH")
