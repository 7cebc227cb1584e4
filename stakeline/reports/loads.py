"""Load audits: source coverage, lineage, row counts and reconciliation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from stakeline.functions.cleaning import id_as_number
from stakeline.functions.dates import date_literal
from stakeline.functions.expressions import array_sql, struct_sql
from stakeline.functions.money import MONEY_TYPE
from stakeline.operators.facts import filter_keyed_versions, get_version_ordering
from stakeline.operators.gates import AMOUNT_TOLERANCE, ERROR, NOTICE
from stakeline.operators.profile import MEASURES, get_amount_measure, get_count_measure
from stakeline.operators.staging import parse_raw_rows
from stakeline.runtime import union_all
from stakeline.sources.layouts import (
    BONUS,
    CORE_SOURCES,
    ORDER_SOURCES,
    RECHARGE,
    SOURCES,
    USER,
    WITHDRAW,
    Source,
    get_source_names,
)
from stakeline.sources.tables import LINEAGE_COLUMNS

# Order placement timestamps, which determine an order's export window.
_ORDER_START_COLUMNS = {RECHARGE: "created_time", WITHDRAW: "apply_time"}

SourceReader = Callable[[Source], DataFrame]


def source_coverage(ledger: DataFrame) -> DataFrame:
    """Report file counts, export windows and missing deliveries per source for every day in the ledger's date range."""
    source_names = get_source_names(SOURCES)
    date_spine = ledger.agg(sequence(F.min("dt"), F.max("dt")).alias("days")).select(
        explode("days").alias("dt")
    )
    expected = date_spine.withColumn("source_name", explode(lit(source_names)))
    entries = ledger.filter(col("source_name").isin(source_names))
    coverage = (
        union_all(
            [
                expected,
                entries.select(
                    "dt", "source_name", "file_hash", "window_start", "window_end"
                ),
            ]
        )
        .groupBy("dt", "source_name")
        .agg(
            count("file_hash").alias("file_count"),
            F.min("window_start").alias("window_start"),
            F.max("window_end").alias("window_end"),
        )
    )
    is_optional = ~col("source_name").isin(get_source_names(CORE_SOURCES))
    return coverage.withColumns(
        {
            "day_window_start": expr("min(window_start) OVER (PARTITION BY dt)"),
            "day_window_end": expr("max(window_end) OVER (PARTITION BY dt)"),
            "verdict": when(col("file_count") > 0, "ok")
            .when(is_optional, NOTICE)
            .otherwise(ERROR),
        }
    )


def audit_files(read_raw: SourceReader, ledger: DataFrame) -> DataFrame:
    """Reconcile each file's raw rows and loads with its ledger entry, reporting the first failed check as ``finding``.

    ``main_load``, ``main_rows`` and ``source_file`` describe the load with the most rows; ties go to the latest load.
    """
    file_keys = ["source_name", "dt", "file_hash"]
    counts = union_all(
        read_raw(source)
        .groupBy(lit(source.name).alias("source_name"), *LINEAGE_COLUMNS)
        .count()
        for source in SOURCES
    )
    loads = (
        counts.groupBy(*file_keys, col("ingested_at").alias("main_load"))
        .agg(
            F.sum("count").alias("main_rows"), F.max("source_file").alias("source_file")
        )
        .groupBy(*file_keys)
        .agg(
            F.sum("main_rows").alias("raw_rows"),
            count("main_load").alias("load_count"),
            F.max(struct("main_rows", "main_load", "source_file")).alias("main"),
        )
        .select(*file_keys, "raw_rows", "load_count", "main.*")
    )
    entries = ledger.filter(col("source_name").isin(get_source_names(SOURCES)))
    finding = """CASE WHEN recorded IS NULL THEN 'no_ledger_entry'
                      WHEN load_count > 1 THEN 'loaded_twice'
                      WHEN raw_rows = 0 AND ledger_rows > 0 THEN 'no_rows'
                      WHEN ledger_rows != raw_rows THEN 'count_differs'
                      ELSE 'ok' END AS finding"""
    return (
        loads.join(
            entries.selectExpr(
                *file_keys, "row_count AS ledger_rows", "true AS recorded"
            ),
            file_keys,
            "full",
        )
        .fillna(0, ["raw_rows", "load_count", "main_rows"])
        .selectExpr(
            *file_keys,
            "raw_rows",
            "load_count",
            "ledger_rows",
            finding,
            "main_load",
            "main_rows",
            "source_file",
        )
    )


def lineage_audit(read_raw: SourceReader, ledger: DataFrame) -> DataFrame:
    """Return the :func:`audit_files` report without the main load columns."""
    return audit_files(read_raw, ledger).drop("main_load", "main_rows", "source_file")


def staging_row_counts(read_raw: SourceReader, read_facts: SourceReader) -> DataFrame:
    """Count the raw rows dropped (by reason), superseded or loaded as facts, per source and load date."""

    def build_row_flags(source: Source) -> list[DataFrame]:
        name_sql = f"'{source.name}' AS source_name"
        raw_flags = parse_raw_rows(read_raw(source), source).selectExpr(
            name_sql,
            "dt",
            "true AS raw_rows",
            "user_id != '' AS with_user",
            f"user_id != '' AND {source.record_id} != '' AS with_ids",
        )
        return [
            raw_flags,
            read_facts(source).selectExpr(
                name_sql, "dt", "true AS fact_rows", "biz_date IS NULL AS undated_facts"
            ),
        ]

    flags = ("raw_rows", "with_user", "with_ids", "fact_rows", "undated_facts")
    counts = (
        union_all(df for source in SOURCES for df in build_row_flags(source))
        .groupBy("source_name", "dt")
        .agg(*(count_if(flag).alias(flag) for flag in flags))
    )
    return counts.selectExpr(
        "source_name",
        "dt",
        "raw_rows",
        "raw_rows - with_user AS no_user_id",
        f"IF(source_name = '{BONUS.name}', with_ids - fact_rows, 0) AS other_file",
        "with_user - with_ids AS no_record_id",
        f"IF(source_name = '{BONUS.name}', 0, with_ids - fact_rows) AS superseded",
        "fact_rows",
        "undated_facts",
    )


def reconcile_profile(
    facts: Mapping[Source, DataFrame], profile: DataFrame
) -> DataFrame:
    """Reconcile each source's daily count and amount between the facts and the profile. Undated facts always fail."""
    fact_totals = [
        df.groupBy(lit(source.name).alias("source_name"), "biz_date").agg(
            expr("count(*) AS fact_count"),
            expr(f"sum({MEASURES[get_amount_measure(source)].term}) AS fact_amount"),
        )
        for source, df in facts.items()
    ]
    source_totals_sql = array_sql(
        struct_sql(
            source_name=repr(source.name),
            profile_count=f"sum({get_count_measure(source)})",
            profile_amount=f"sum(CAST({get_amount_measure(source)} AS {MONEY_TYPE}))",
        )
        for source in facts
    )
    profile_totals = profile.groupBy("biz_date").agg(
        expr(f"{source_totals_sql} AS sources")
    )
    metrics = ("fact_count", "profile_count", "fact_amount", "profile_amount")
    totals_match = f"fact_count = profile_count AND abs(fact_amount - profile_amount) <= {AMOUNT_TOLERANCE:f}"
    return (
        union_all(
            [*fact_totals, profile_totals.selectExpr("biz_date", "inline(sources)")]
        )
        .groupBy("source_name", "biz_date")
        .agg(*(expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics))
        .filter("fact_count > 0")
        .withColumn("passed", expr(totals_match))
    )


def audit_user_ids(staged_users: DataFrame) -> DataFrame:
    """Report each ID's version count, whether it is non-numeric, and how many IDs it collides with as a number."""
    ids = staged_users.groupBy("user_id").agg(count("*").alias("versions"))
    parsed_ids = ids.withColumns(
        {
            "non_numeric": col("user_id").rlike(r"\D"),
            "numeric_id": id_as_number(col("user_id")),
        }
    )
    # Fall back to the original ID so that non-numeric IDs are not all grouped under one null key.
    keyed_ids = parsed_ids.withColumn(
        "number", expr("coalesce(string(numeric_id), user_id)")
    )
    collision_counts = keyed_ids.groupBy("number").agg(
        expr("count(*) - 1 AS numeric_twins")
    )
    return keyed_ids.join(collision_counts, "number").drop("number")


def load_summary(overview: DataFrame, read_staged: SourceReader, dt: date) -> DataFrame:
    """Summarise a completed run in one row: overview row count and date, login updates and order status changes."""

    def read_partition(source: Source) -> DataFrame:
        return filter_keyed_versions(read_staged(source), source).filter(
            col("dt") == date_literal(dt)
        )

    def flag_status_changes(source: Source) -> DataFrame:
        orders = read_partition(source).groupBy(source.record_id)
        return orders.agg(expr("min(status_raw) != max(status_raw) AS changed")).select(
            "changed"
        )

    summary_inputs = [
        overview.selectExpr("true AS listed", "as_of_date"),
        read_partition(USER).select("last_login_time"),
        *map(flag_status_changes, ORDER_SOURCES),
    ]
    return union_all(summary_inputs).agg(
        date_literal(dt).alias("dt"),
        count("listed").alias("overview_rows"),
        F.max("as_of_date").alias("overview_date"),
        count("last_login_time").alias("user_login_updates"),
        count_if("changed").alias("order_state_updates"),
    )


def late_correction_lag(read_staged: SourceReader) -> DataFrame:
    """Compute the per-status distribution of days from an order's placement to the first load of its current status."""

    def compute_lags(source: Source) -> DataFrame:
        version_sql = f"struct({', '.join(get_version_ordering(source))}, {_ORDER_START_COLUMNS[source]} AS placed_at)"
        statuses = (
            filter_keyed_versions(read_staged(source), source)
            .groupBy(source.record_id, "status_raw")
            .agg(
                expr(f"max({version_sql}) AS newest"),
                F.min("ingested_at").alias("first_loaded"),
            )
        )
        current = statuses.groupBy(source.record_id).agg(
            expr("max(struct(newest, status_raw, first_loaded)) AS now")
        )
        return current.filter("now.newest.placed_at IS NOT NULL").selectExpr(
            f"'{source.name}' AS source_name",
            "now.status_raw",
            "bigint(datediff(CAST(now.first_loaded AS date), CAST(now.newest.placed_at AS date))) AS lag_days",
        )

    lag_groups = union_all(map(compute_lags, ORDER_SOURCES)).groupBy(
        "source_name", "status_raw", "lag_days"
    )
    partition_by = "PARTITION BY source_name, status_raw"
    share_sql = f"sum(order_count) OVER ({partition_by} ORDER BY lag_days) / sum(order_count) OVER ({partition_by})"
    return lag_groups.agg(count("*").alias("order_count")).withColumn(
        "cumulative_share", expr(share_sql)
    )
