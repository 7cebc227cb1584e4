"""Find users with missing phone numbers, clean contact lists and directory entries, and compute phone book upserts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    get,
    lit,
    max_by,
    size,
    split,
    trim,
    when,
)

from stakeline.functions import phones
from stakeline.functions.cleaning import clean_id
from stakeline.functions.dates import date_literal, timestamp_literal
from stakeline.functions.delimited import file_name
from stakeline.functions.expressions import inline_sql, struct_sql
from stakeline.operators.joins import lookup
from stakeline.operators.merge import outcome
from stakeline.operators.ranking import get_top_n_per_group, with_running_totals
from stakeline.sources.layouts import USER

LIVE_STORE = "secure"
LEGACY_STORE = "legacy"
DIRECTORY_SOURCE = "api:queryUsersWithFile"
IMPORT_SOURCE_PREFIX = "import_dir:"
MAX_LOOKUP_BATCH = 9999

# Lookup mode -> the text after "user_reg_" or "user_login_" in the task variants it matches.
LOOKUP_MODES = {"daily": "daily", "realtime": "realtime", "all": ""}

# Phone book column -> display header used by the operations team.
CONTACT_HEADERS = {
    "user_id": "用户ID",
    "mobile_number": "手机号",
    "nick_name": "昵称",
    "source_name": "来源",
    "first_seen_at": "首次入库时间",
    "updated_at": "更新时间",
}


def phone_book(contacts: DataFrame, store: str = LIVE_STORE) -> DataFrame:
    """Return the contacts in the given store."""
    return contacts.filter(col("store_name") == store).select(*CONTACT_HEADERS)


def contact_view(contacts: DataFrame) -> DataFrame:
    """Return the live phone book with Chinese column headers."""
    return phone_book(contacts).withColumnsRenamed(CONTACT_HEADERS)


def _filter_missing_phones(
    raw_users: DataFrame, ledger: DataFrame, dt: date | None
) -> DataFrame:
    """Return raw user rows with a missing or masked phone number, along with their export's task variant."""
    date_filter = lit(True) if dt is None else col("dt") == date_literal(dt)
    user_exports = ledger.filter(date_filter & (col("source_name") == USER.name))
    is_missing = trim(coalesce("phone", lit(""))).isin("", "-")
    join_keys = ["dt", "file_hash", "source_file"]
    missing_phones = raw_users.filter(
        date_filter & (is_missing | phones.is_masked(col("phone")))
    ).select(
        *("row_id", *join_keys),
        phones.normalize_contact_id(clean_id(col("user_id"))).alias("user_id"),
        is_missing.alias("is_missing"),
    )
    variants = user_exports.withColumnRenamed("filename", "source_file").select(
        *join_keys, "task_variant"
    )
    return lookup(missing_phones.filter("user_id != ''"), variants, join_keys)


def _needs_lookup(mode: str, include_masked: bool) -> str:
    """Return a SQL predicate for rows that need a phone lookup.

    Login exports mask nearly every phone number, so their masked rows match only if ``include_masked`` is set.
    """
    if mode not in LOOKUP_MODES:
        return "false"
    from_registration = f"startswith(task_variant, 'user_reg_{LOOKUP_MODES[mode]}')"
    from_login = f"startswith(task_variant, 'user_login_{LOOKUP_MODES[mode]}')"
    return f"({from_registration} OR ({from_login} AND (is_missing OR {bool(include_masked)})))"


def find_missing_phone_ids(
    raw_users: DataFrame,
    ledger: DataFrame,
    dt: date | None,
    mode: str,
    include_masked: bool = False,
    limit: int = 0,
) -> DataFrame:
    """Return the distinct user ids to look up for load date ``dt``, or for all dates if it is ``None``.

    A positive ``limit`` keeps the first ids in lexicographic order. An unknown mode matches no exports.
    """
    candidates = _filter_missing_phones(raw_users, ledger, dt).filter(
        _needs_lookup(mode, include_masked)
    )
    user_ids = candidates.select("user_id").distinct()
    return user_ids.orderBy("user_id").limit(limit) if limit > 0 else user_ids


def find_missing_phone_ids_by_setting(
    raw_users: DataFrame, ledger: DataFrame, dt: date | None
) -> DataFrame:
    """Compute :func:`find_missing_phone_ids` for every mode, with and without masked phones, in a single scan."""
    settings = (
        struct_sql(
            lookup_mode=repr(mode),
            include_masked=include_masked,
            wanted=_needs_lookup(mode, include_masked),
        )
        for mode in LOOKUP_MODES
        for include_masked in (False, True)
    )
    candidates = _filter_missing_phones(raw_users, ledger, dt).selectExpr(
        inline_sql(settings), "user_id"
    )
    return candidates.filter("wanted").drop("wanted").distinct()


def get_latest_directory_entries(directory: DataFrame) -> DataFrame:
    """Return the latest directory entry with a usable phone number for each user."""
    entries = directory.select(
        "entry_id",
        phones.normalize_contact_id(col("user_id")).alias("user_id"),
        phones.normalize_phone(col("mobile_number")).alias("mobile_number"),
        phones.normalize_nickname(col("nick_name")).alias("nick_name"),
        lit(DIRECTORY_SOURCE).alias("source_name"),
    )
    valid_entries = entries.filter(phones.is_usable_phone(col("mobile_number")))
    return get_top_n_per_group(valid_entries, ["user_id"], [desc("entry_id")]).drop(
        "entry_id"
    )


def build_lookup_batches(
    user_ids: DataFrame, directory: DataFrame, batch_size: int = MAX_LOOKUP_BATCH
) -> DataFrame:
    """Rank distinct ids lexicographically, split them into batches and flag those with a usable directory entry.

    A ``batch_size`` outside the range accepted by the lookup service falls back to the maximum.
    """
    batch_size = batch_size if 1 <= batch_size <= MAX_LOOKUP_BATCH else MAX_LOOKUP_BATCH
    directory_ids = get_latest_directory_entries(directory).selectExpr(
        "user_id", "true AS is_found"
    )
    flagged_ids = user_ids.join(directory_ids, "user_id", "left").fillna(
        {"is_found": False}
    )
    ranked_ids = with_running_totals(flagged_ids, ["user_id"], {"id_rank": "1"})
    return ranked_ids.selectExpr(
        "user_id", "id_rank", f"(id_rank - 1) DIV {batch_size} AS batch_no", "is_found"
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Normalise contact list ``cells`` and add a validation ``outcome``. Only ``valid`` records are imported."""
    has_required_fields = size("cells") >= 2
    cleaned_df = records.select(
        "file_path",
        "row_no",
        when(has_required_fields, phones.normalize_contact_id(get("cells", 0))).alias(
            "user_id"
        ),
        when(has_required_fields, phones.normalize_phone(get("cells", 1))).alias(
            "mobile_number"
        ),
        when(has_required_fields, phones.normalize_nickname(get("cells", 2))).alias(
            "nick_name"
        ),
    )
    user_id = col("user_id")
    phone = col("mobile_number")
    validation_status = (
        when(user_id.isNull(), "short")
        .when((col("row_no") == 1) & phones.looks_like_header(user_id, phone), "header")
        .when(user_id == "", "no_id")
        .when(~phones.is_usable_phone(phone), "bad_phone")
        .otherwise("valid")
    )
    return cleaned_df.withColumn("outcome", validation_status)


def deduplicate_imported_contacts(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate valid records by user id, as if the files were applied sequentially in path order.

    Within a file, only the last record for each id is kept. Across files, the phone number comes from the last file
    and the nickname from the last file with a non-empty one.
    """
    latest_per_file = get_top_n_per_group(
        cleaned_df.filter("outcome = 'valid'"),
        ["user_id", "file_path"],
        [desc("row_no")],
    )
    path_order = split("file_path", "/")
    source_name = concat(lit(IMPORT_SOURCE_PREFIX), file_name(col("file_path")))
    return latest_per_file.groupBy("user_id").agg(
        max_by("mobile_number", path_order).alias("mobile_number"),
        max_by("nick_name", when(col("nick_name") != "", path_order)).alias(
            "nick_name"
        ),
        max_by(source_name, path_order).alias("source_name"),
    )


def _compute_changes(
    target_df: DataFrame,
    incoming_df: DataFrame,
    now: datetime,
    insert_values: Sequence[Column],
) -> DataFrame:
    """Build the rows to upsert. ``insert_values`` is the nickname, ``first_seen_at`` and ``updated_at`` for new ids."""
    existing_df = target_df.selectExpr(
        "user_id",
        "nick_name AS old_nick",
        "first_seen_at AS old_seen",
        "true AS was_stored",
    )
    is_existing = col("was_stored")
    update_values = (
        expr("coalesce(nullif(nick_name, ''), old_nick)"),
        col("old_seen"),
        timestamp_literal(now),
    )
    nickname, first_seen_at, updated_at = (
        when(is_existing, on_update).otherwise(on_insert)
        for on_update, on_insert in zip(update_values, insert_values)
    )
    return incoming_df.join(existing_df, "user_id", "left").select(
        "user_id",
        "mobile_number",
        nickname.alias("nick_name"),
        "source_name",
        first_seen_at.alias("first_seen_at"),
        updated_at.alias("updated_at"),
        outcome(is_existing),
    )


def compute_contact_changes(
    target_df: DataFrame, incoming_df: DataFrame, now: datetime
) -> DataFrame:
    """Return the phone book rows to upsert, each with its ``outcome``. ``incoming_df`` must have one row per id.

    An existing contact keeps its ``first_seen_at``, and its nickname unless a new one is provided.
    """
    return _compute_changes(
        target_df,
        incoming_df,
        now,
        (expr("nullif(nick_name, '')"), timestamp_literal(now), timestamp_literal(now)),
    )


def compute_legacy_changes(
    target_df: DataFrame, legacy_df: DataFrame, now: datetime
) -> DataFrame:
    """Like :func:`compute_contact_changes`, for a legacy phone book.

    New contacts keep their original timestamps, and phone numbers are not validated.
    """
    legacy_timestamps = [
        coalesce(column, timestamp_literal(now))
        for column in ("first_seen_at", "updated_at")
    ]
    return _compute_changes(
        target_df,
        legacy_df.filter("trim(user_id) != ''"),
        now,
        (col("nick_name"), *legacy_timestamps),
    )
