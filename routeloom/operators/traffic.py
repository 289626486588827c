"""Exact reports on the event log: ingest counts, upsert outcomes and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.functions.clock import millis_between
from routeloom.functions.route import mutable_fields_struct
from routeloom.operators.enrichment import DEFAULTED, FLOORED, enrichment_action
from routeloom.operators.intake import intake_counts
from routeloom.operators.upsert import INSERTED, UNCHANGED, UPDATED, label_outcomes
from routeloom.rules import DEFAULT_RULES, RouteRules
from routeloom.runtime import cached, truncate_lineage
from routeloom.schemas import MUTABLE_FIELDS


def count_daily_ingest(
    validated_events: DataFrame, rules: RouteRules = DEFAULT_RULES
) -> DataFrame:
    """Count events by validation and enrichment outcome for each arrival date."""
    action = F.when(F.col("reason").isNull(), enrichment_action(rules))
    received, blank, rejected, accepted = intake_counts()
    return validated_events.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
        received,
        blank,
        F.count_if(F.col("msg_value").isNull()).alias("tombstones"),
        rejected,
        accepted,
        F.count_if(action == DEFAULTED).alias("defaulted"),
        F.count_if(action == FLOORED).alias("floored"),
    )


def count_daily_outcomes(
    records: DataFrame, routes: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Count the records that would be inserts, updates or no-ops per arrival date and airline."""
    outcomes = (INSERTED, UPDATED, UNCHANGED)
    cause = F.col("seq").alias("cause")
    projected = records.select("id", cause, "arrived_at", "airline", *MUTABLE_FIELDS)
    return (
        label_outcomes(projected, routes, row_count)
        .groupBy(F.to_date("arrived_at").alias("arrival_date"), "airline")
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            )
        )
    )


def find_stale_overwrites(records: DataFrame) -> DataFrame:
    """Find routes whose last record arrived out of order, after a more recently sent one."""
    record = F.struct("sent_at", "seq", mutable_fields_struct().alias("state"))
    last_arrived = F.col("kept")
    last_sent = F.col("newest")
    return (
        records.groupBy("id")
        .agg(F.max_by(record, "seq").alias("kept"), F.max(record).alias("newest"))
        .where(last_arrived["sent_at"] < last_sent["sent_at"])
        .select(
            "id",
            last_arrived["seq"].alias("kept_seq"),
            last_sent["seq"].alias("newest_seq"),
            millis_between(last_arrived["sent_at"], last_sent["sent_at"]).alias(
                "behind_ms"
            ),
            (last_arrived["state"] != last_sent["state"]).alias("values_differ"),
        )
    )


def find_hot_routes(records: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` routes by record count, with their distinct payload and update counts.

    The records are read once into a cached projection that replaces the payload with its digest.
    Only the records of the top routes are then sorted.
    """
    digest = F.unhex(F.md5("msg_value")).alias("digest")
    with cached(
        records.select("id", F.col("seq").alias("cause"), digest, *MUTABLE_FIELDS)
    ) as projected:
        total = projected.count()
        sort_key = F.struct(-F.col("count"), "id")
        top_routes = truncate_lineage(
            projected.groupBy("id")
            .count()
            .orderBy(sort_key)
            .limit(top_n)
            .agg(F.sort_array(F.collect_list(sort_key))["id"].alias("ids"))
            .select(F.posexplode("ids").alias("ahead", "id"))
        )
        return truncate_lineage(
            label_outcomes(
                projected.join(F.broadcast(top_routes), "id"),
                stored=None,
                row_count=total,
            )
            .groupBy("id", (F.col("ahead") + 1).alias("place"))
            .agg(
                F.count("*").alias("deliveries"),
                F.count_distinct("digest").alias("distinct_payloads"),
                F.count_if(F.col("outcome") == UPDATED).alias("real_changes"),
                (F.count("*") / total).alias("share"),
            )
        )
