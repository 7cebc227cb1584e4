"""Map the platform's raw codes to standard channels and success/failure status classes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from stakeline import vocabulary as words
from stakeline.runtime import union_all
from stakeline.sources.layouts import RECHARGE, USER, WITHDRAW, Source

# Raw acquisition channel -> standard channel.
CHANNELS = {"default": "default", "wheel": "wheel", "转盘": "wheel"}

# Raw status -> status class, for each source that has a status.
STATUS_CLASSES = {
    USER: {
        words.ACCOUNT_NORMAL: "success",
        words.ACCOUNT_FROZEN: "failure",
        words.ACCOUNT_DISABLED: "failure",
    },
    RECHARGE: {
        words.RECHARGE_PAID: "success",
        words.RECHARGE_PENDING: "failure",
        words.RECHARGE_FAILED: "failure",
    },
    WITHDRAW: {
        words.WITHDRAW_PAID: "success",
        words.WITHDRAW_FAILED: "failure",
        words.WITHDRAW_REJECTED: "failure",
    },
}


def map_code(code: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a code in the mapping, returning null if it is unmapped."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), code
    )


def standardise_channel(
    channel: Column, channel_mapping: Mapping[str, str] = CHANNELS
) -> Column:
    """Return the standard channel name, leaving unmapped channels unchanged."""
    return coalesce(map_code(channel, channel_mapping), channel)


def standardise_codes(
    facts: Mapping[Source, DataFrame], channel_mapping: Mapping[str, str] = CHANNELS
) -> DataFrame:
    """Return the standard channel and status class of every account and order."""

    def standardise_source(source: Source, df: DataFrame) -> DataFrame:
        channel = col("channel_raw" if source == USER else "channel_source")
        status = col("account_status_raw" if source == USER else "status_raw")
        return df.select(
            lit(source.name).alias("source_name"),
            col(source.record_id).alias("record_id"),
            channel.alias("channel_raw"),
            standardise_channel(channel, channel_mapping).alias("std_channel"),
            map_code(channel, channel_mapping).isNotNull().alias("channel_mapped"),
            status.alias("status_raw"),
            coalesce(map_code(status, STATUS_CLASSES[source]), lit("unknown")).alias(
                "status_class"
            ),
        )

    return union_all(standardise_source(source, df) for source, df in facts.items())
