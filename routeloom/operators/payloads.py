"""Profiling and repair of raw JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions import wire
from routeloom.operators.intake import screen_events
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.schemas import WIRE_NAMES


def profile_fields(events: DataFrame) -> DataFrame:
    """Return the count and first and last arrival time per top-level field name and JSON type."""
    payload = F.col("msg_value")
    members = F.arrays_zip(
        F.map_keys(wire.json_members(payload)).alias("field_name"),
        wire.json_member_types(payload).alias("json_type"),
    )
    return (
        events.select("arrived_at", F.inline(members))
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(*WIRE_NAMES.values()).alias("known"),
            F.count("*").alias("payloads"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def repair_payload(payload: Column) -> Column:
    """Normalize the field names and departure time format of ``payload`` and drop unknown fields.

    Returns null if it is not a JSON object, or if two fields normalize to the same name.
    """
    members = F.zip_with(
        F.map_entries(wire.json_members(payload)),
        wire.json_member_types(payload),
        lambda entry, json_type: F.struct(
            _canonical_wire_name(entry["key"]).alias("name"),
            entry["value"].alias("text"),
            json_type.alias("kind"),
        ),
    )
    known_members = F.filter(members, lambda member: member["name"].isNotNull())
    has_unique_names = F.size(F.array_distinct(known_members["name"])) == F.size(
        known_members
    )
    body = F.array_join(F.transform(known_members, _member_to_json), ",")
    return F.when(has_unique_names, F.concat(F.lit("{"), body, F.lit("}")))


def repair_and_revalidate(
    quarantine: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Repair and revalidate quarantined events, keeping the previous reason as ``old_reason``.

    Recovered events get the repaired payload; all others keep the original.
    """
    repaired = (
        quarantine.withColumnsRenamed({"reason": "old_reason", "msg_value": "original"})
        .withColumn(
            "msg_value", F.coalesce(repair_payload(F.col("original")), "original")
        )
        .transform(screen_events, rules)
    )
    payload = F.when(F.col("reason").isNull(), F.col("msg_value")).otherwise(
        F.col("original")
    )
    return repaired.withColumn("msg_value", payload).drop("original")


def _canonical_wire_name(name: Column) -> Column:
    """Return the wire name matching ``name``, ignoring ASCII case and underscores, or null."""
    stripped = F.replace(name, F.lit("_"), F.lit(""))
    return F.coalesce(
        *(F.when(stripped.rlike(rf"(?i)\A{n}\z"), n) for n in WIRE_NAMES.values())
    )


def _member_to_json(member: Column) -> Column:
    name, text = member["name"], member["text"]
    is_departure_time = name == WIRE_NAMES["departure_time"]
    normalized = F.when(is_departure_time, wire.normalize_time_format(text)).otherwise(
        text
    )
    value = F.when(member["kind"] == "string", wire.to_json_string(normalized))
    return F.concat(
        wire.to_json_string(name), F.lit(":"), F.coalesce(value, text, F.lit("null"))
    )
