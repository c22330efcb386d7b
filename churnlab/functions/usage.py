"""Validation and typing of usage-topic records.

A record's ``value`` is a UTF-8 JSON event.  Parsing uses ``from_json`` with
partial results, so one bad field nulls only that field; the rules below then
name the first rule a record breaks.  Everything stays a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usage kinds accepted after trimming and lower-casing.
USAGE_KINDS = ("data", "voice", "sms", "topup")

# Quarantine reasons, in the order the rules are checked.
REASONS = ("bad_json", "no_event_id", "no_event_time", "no_customer", "bad_kind", "bad_units")

# Integer fields are typed BIGINT, so a quoted or fractional id does not parse.
# Text fields keep the raw token text, so a number or a quoted number both arrive.
EVENT_JSON_SCHEMA = (
    "event_id: BIGINT, customer_id: BIGINT, ts: STRING, event_ts: STRING, kind: STRING, "
    "units: STRING, charge: STRING, cell: STRING, roaming: BOOLEAN"
)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 date and time; the zone may be missing.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
ISO_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"


def listed_events(text: Column) -> Column:
    """The text parsed as the only element of a list of events.

    The parser stops after the first value, so a bare event may be followed by
    anything; inside a list it must be followed by the list's end."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"ARRAY<STRUCT<{EVENT_JSON_SCHEMA}>>", STRICT_JSON)


def is_one_object(listed: Column, text: Column) -> Column:
    """Whether the text behind :func:`listed_events` is one JSON object and nothing else.

    Only a text that might end the list early is parsed again, as the only
    field of an object."""
    field = F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), "r MAP<STRING, STRING>", STRICT_JSON)
    alone = (F.size(listed) == 1) & listed[0].isNotNull()
    return F.coalesce(alone & (~text.rlike(r"\}\s*\]") | field["r"].isNotNull()), F.lit(False))


def iso_time(text: Column) -> Column:
    """Timestamp of an ISO-8601 date and time, in UTC where no zone is given; else null."""
    zoned = F.when(text.rlike(ISO_TIME + ISO_ZONE), text).when(text.rlike(ISO_TIME + "$"), F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def number(text: Column) -> Column:
    """A decimal number, infinite where it is too large for a double, else null."""
    return F.when(F.trim(text).rlike(DECIMAL_NUMBER), F.trim(text).try_cast("double"))


def finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def computed_once(*columns: Column) -> Column:
    """The columns as a one-row ``inline``, which the optimizer doesn't merge with
    later steps: each is computed once a row, however often it is read."""
    return F.inline(F.array(F.struct(*columns)))


def header_value(headers: Column | str, name: str) -> Column:
    """Value of the first header called ``name``, decoded as UTF-8, else null."""
    h = F.col(headers) if isinstance(headers, str) else headers
    hit = F.filter(h, lambda x: x["key"] == F.lit(name))
    return F.when(F.size(hit) > 0, F.element_at(hit, 1)["value"].cast("string"))


def parse_records(records: DataFrame) -> DataFrame:
    """Add typed event columns and ``reason`` (null for a valid record).

    Input columns are the topic record schema; output keeps topic, partition,
    offset and timestamp and adds: event_id, customer_id, event_ts, kind, units,
    charge, cell, roaming, schema, reason, raw.
    """
    text = F.col("value").cast("string")
    source = ["topic", "partition", "offset", "timestamp", "headers"]
    listed = records.select(*source, computed_once(
        listed_events(text).alias("_listed"),
        F.is_valid_utf8(text).alias("_utf8"),
        F.make_valid_utf8(text).alias("raw")))
    j = F.get("_listed", F.lit(0))
    ms_time = F.when(j["ts"].rlike(r"^-?[0-9]{1,18}$"), F.timestamp_millis(j["ts"].cast("bigint")))
    typed = listed.select(*source, "raw", computed_once(
        (F.coalesce("_utf8", F.lit(False)) & is_one_object(F.col("_listed"), F.col("raw"))).alias("_object"),
        j["event_id"].alias("event_id"),
        j["customer_id"].alias("customer_id"),
        F.coalesce(iso_time(j["event_ts"]), ms_time).alias("event_ts"),
        F.lower(F.trim(j["kind"])).alias("kind"),
        number(j["units"]).alias("_units"),
        number(j["charge"]).alias("_charge"),
        j["cell"].alias("cell"),
        j["roaming"].alias("roaming")))
    units = finite(F.col("_units"))
    reason = (F.when(~F.col("_object"), F.lit("bad_json"))
              .when(F.col("event_id").isNull(), F.lit("no_event_id"))
              .when(F.col("event_ts").isNull(), F.lit("no_event_time"))
              .when(F.col("customer_id").isNull(), F.lit("no_customer"))
              .when(F.col("kind").isNull() | ~F.col("kind").isin(*USAGE_KINDS), F.lit("bad_kind"))
              .when(units.isNull() | (units < 0), F.lit("bad_units")))
    return typed.select(
        "topic", "partition", "offset", "timestamp", "event_id", "customer_id", "event_ts", "kind",
        units.alias("units"), finite(F.col("_charge")).alias("charge"), "cell", "roaming",
        header_value("headers", "schema").alias("schema"), reason.alias("reason"), "raw")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): stored copies of a record count once."""
    return records.dropDuplicates(["topic", "partition", "offset"])


DELIVERY = ("timestamp", "partition", "offset", "topic")
EVENT_FIELDS = ("customer_id", "event_ts", "kind", "units", "charge", "cell", "roaming", "schema")


def first_delivery(valid: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """The row of each event_id with the earliest (timestamp, partition, offset).

    ``min`` over a struct is a partial aggregate, so a hot event or customer is
    combined map-side before the shuffle instead of landing in one task."""
    best = valid.groupBy("event_id").agg(F.min(F.struct(*DELIVERY, *fields)).alias("r"))
    return best.select("event_id", "r.*")


def earliest_per_event(valid: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """One clean event per event_id, taken from its first delivery.

    Only ``fields`` are read and shuffled."""
    return first_delivery(valid, fields).select("event_id", *fields, F.col("timestamp").alias("broker_ts"))
