"""Deduplicate exported records, keeping the latest version of each.

Exports overlap intentionally to capture late payments and corrections. Event time takes precedence over ingestion
time, so a late-arriving stale version cannot overwrite a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stakeline.operators.ranking import get_top_n_per_group
from stakeline.operators.staging import parse_fields, stage
from stakeline.runtime import estimate_sort_tasks
from stakeline.sources.layouts import BET, USER, Field, Source

# A user fact holds the latest login across all versions, so its original login time is needed to rank it in later merges.
OWN_LOGIN = "own_login_time"


def get_version_ordering(source: Source) -> list[str]:
    """Return the SQL sort keys that order versions from oldest to newest, with nulls first."""
    event_time = (
        [f"coalesce({', '.join(source.version_times)})"] if source.version_times else []
    )
    return [*event_time, "ingested_at", "row_id"]


def filter_keyed_versions(staged_df: DataFrame, source: Source) -> DataFrame:
    """Keep only versions with a non-empty record id."""
    return staged_df.filter(f"{source.record_id} != ''")


def is_ranked_by_day(staged_df: DataFrame, source: Source) -> bool:
    """Return whether :func:`get_latest_versions` range-partitions this input, leaving its output clustered by date."""
    return source == BET and estimate_sort_tasks(staged_df) > 1


def get_latest_versions(
    staged_df: DataFrame, source: Source, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each record, separately for each group of the ``within`` columns.

    Users and orders have many versions, so map-side deduplication reduces the shuffle. Nearly every bet has just one,
    so that would sort whole input splits for no benefit. Large bet inputs are therefore range-partitioned into
    bounded partitions first.
    """
    newest_first = [
        expr(sort_key).desc_nulls_last() for sort_key in get_version_ordering(source)
    ]
    versions = filter_keyed_versions(staged_df, source)
    key_columns = source.key
    if is_ranked_by_day(staged_df, source):
        versions = versions.repartitionByRange(
            estimate_sort_tasks(staged_df), "biz_date", "user_id", "bet_id"
        )
        # Clustering bets by user produces smaller files and lets daily aggregations hold few groups at a time.
        key_columns = ("user_id", "biz_date", "bet_id")
    return get_top_n_per_group(versions, [*key_columns, *within], newest_first)


def get_latest_logins(staged_users: DataFrame) -> DataFrame:
    """Return each user's latest login time across all versions."""
    return staged_users.groupBy("user_id").agg(
        F.max("last_login_time").alias("last_login_time")
    )


def build_current_facts(staged_df: DataFrame, source: Source) -> DataFrame:
    """Build the fact table for a source, preserving the staged schema.

    The input may combine existing facts with new versions, giving the same result as a full rebuild. For users, this
    holds only with :func:`build_mergeable_users`.
    """
    if source == USER:
        return build_mergeable_users(with_own_login(staged_df)).drop(OWN_LOGIN)
    return get_latest_versions(staged_df, source) if source.key else staged_df


def with_own_login(staged_users: DataFrame) -> DataFrame:
    return staged_users.withColumn(OWN_LOGIN, col("last_login_time"))


def build_mergeable_users(versions: DataFrame) -> DataFrame:
    """Build user facts from the output of :func:`with_own_login`, previous results of this function, or both."""
    latest_versions = get_latest_versions(
        versions.withColumn("last_login_time", col(OWN_LOGIN)), USER
    ).drop("last_login_time")
    return latest_versions.join(
        get_latest_logins(versions), "user_id", "left"
    ).selectExpr(*versions.columns)


def _get_payload_fields(source: Source) -> list[Field]:
    dedup_columns = {"user_id", source.day_field, *source.key, *source.version_times}
    return [field for field in source.fields if field.name not in dedup_columns]


def build_mergeable_users_from_raw(raw_df: DataFrame) -> DataFrame:
    """Apply :func:`build_mergeable_users` to raw rows, parsing payload fields only after deduplication."""
    payload_fields = _get_payload_fields(USER)
    return parse_fields(
        build_mergeable_users(
            with_own_login(stage(raw_df, USER, postponed=payload_fields))
        ),
        payload_fields,
    )


def build_facts_from_raw(raw_df: DataFrame, source: Source) -> DataFrame:
    """Apply :func:`build_current_facts` to raw rows.

    Most versions are discarded, so payload fields are parsed only after deduplication.
    """
    payload_fields = _get_payload_fields(source)
    return parse_fields(
        build_current_facts(stage(raw_df, source, postponed=payload_fields), source),
        payload_fields,
    )


def merge_order_versions(
    existing_df: DataFrame, incoming_df: DataFrame, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Return the merged facts for orders staged in ``incoming_df``, and the unaffected facts without shuffling them."""
    matched_df, unmatched_df = (
        existing_df.join(incoming_df, source.record_id, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return (
        build_current_facts(incoming_df.unionByName(matched_df), source),
        unmatched_df,
    )
