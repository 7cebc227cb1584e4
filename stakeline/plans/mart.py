"""Define the lineage of the derived tables: raw -> staged -> facts -> profile -> features -> labels."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from stakeline.operators.as_of import MetricSpecs, in_aggregation_range, get_users_as_of
from stakeline.operators.facts import (
    OWN_LOGIN,
    build_facts_from_raw,
    filter_keyed_versions,
)
from stakeline.operators.features import (
    USER_ATTRIBUTES,
    get_feature_metric_specs,
    compute_recency_features,
    with_features,
)
from stakeline.operators.labels import with_labels
from stakeline.operators.overview import build_overview_table
from stakeline.operators.profile import (
    activity,
    get_bet_days,
    combine_daily_totals,
    build_daily_profile,
    compute_daily_totals,
    get_source_measures,
)
from stakeline.operators.staging import stage, stage_bonus
from stakeline.parameters import SHIPPED_PARAMETERS, Parameters
from stakeline.sources.keyed import KeyedTable
from stakeline.sources.layouts import (
    ACTIVITY_SOURCES,
    BET,
    BONUS,
    RECHARGE,
    USER,
    Source,
)
from stakeline.sources.tables import LEDGER, PROFILE, TableReader
from stakeline.sources.warehouse import Warehouse


def get_user_table(warehouse: Warehouse) -> KeyedTable:
    """Return the user fact table, keyed by id rather than date because logins affect users of any registration date."""
    return KeyedTable(warehouse, USER.fact_table, USER.record_id)


@dataclass(frozen=True)
class Mart:
    """Lazy query plans over raw tables. Nothing is persisted, and Spark reads only the required tables and columns.

    ``known_facts`` holds precomputed fact tables to reuse instead of deriving them again.
    """

    tables: TableReader
    parameters: Parameters = SHIPPED_PARAMETERS
    known_facts: Mapping[Source, DataFrame] = field(default_factory=dict)

    def raw(self, source: Source) -> DataFrame:
        return self.tables.read(source.raw_table)

    def ledger(self) -> DataFrame:
        return self.tables.read(LEDGER)

    def staged(self, source: Source) -> DataFrame:
        return (
            stage_bonus(self.raw(BONUS), self.ledger())
            if source == BONUS
            else stage(self.raw(source), source)
        )

    def fact(self, source: Source) -> DataFrame:
        if source in self.known_facts:
            return self.known_facts[source]
        return (
            self.staged(BONUS)
            if source == BONUS
            else build_facts_from_raw(self.raw(source), source)
        )

    def facts(self, sources: Iterable[Source]) -> dict[Source, DataFrame]:
        return {source: self.fact(source) for source in sources}

    def users(self) -> DataFrame:
        return self.fact(USER)

    def profile(self) -> DataFrame:
        return build_daily_profile(self.facts(ACTIVITY_SOURCES))

    def profile_for(
        self, metric_specs: MetricSpecs, dates: Collection[date]
    ) -> DataFrame:
        """Return a cheaper profile that matches the full profile for ``metric_specs`` on ``dates``.

        Only bets inside the aggregation windows are deduplicated; outside them, only a bet's existence matters.
        """
        in_range = in_aggregation_range(metric_specs, get_source_measures(BET), dates)
        facts = self.facts(ACTIVITY_SOURCES)
        facts[BET] = facts[BET].filter(in_range)
        totals = [compute_daily_totals(df, source) for source, df in facts.items()]
        return combine_daily_totals(
            [*totals, get_bet_days(self.bet_versions().filter(~in_range))]
        )

    def bet_versions(self) -> DataFrame:
        """Return at least one version of every bet, using the cheapest available input."""
        return self.known_facts.get(BET) or filter_keyed_versions(self.staged(BET), BET)

    def activity(self, order_sources: Iterable[Source] = (RECHARGE,)) -> DataFrame:
        return activity(self.bet_versions(), self.facts(order_sources))

    def churn_states(
        self, dates: Collection[date], extra: MetricSpecs | None = None
    ) -> DataFrame:
        """Return each user's columns, recency features, lifetime deposits and the three labels derived from them."""
        features_df = compute_recency_features(
            self.users(), self.activity(), dates, extra
        )
        return with_labels(
            features_df, self.parameters, ("state_4", "sub_state", "lifecycle_tag")
        )

    def features(
        self,
        dates: Collection[date],
        registered_only: bool = False,
        extra: MetricSpecs | None = None,
    ) -> DataFrame:
        """Return attributes, features and any ``extra`` metrics per user and date, in one pass over the profile."""
        metric_specs = {**get_feature_metric_specs(self.parameters), **(extra or {})}
        users_df = self.users().select("user_id", *USER_ATTRIBUTES)
        metrics_df = get_users_as_of(
            users_df,
            self.profile_for(metric_specs, dates),
            dates,
            metric_specs,
            registered_only,
        )
        return with_features(metrics_df, self.parameters)

    def labelled(
        self,
        dates: Collection[date],
        registered_only: bool = False,
        extra: MetricSpecs | None = None,
    ) -> DataFrame:
        return with_labels(
            self.features(dates, registered_only, extra), self.parameters
        )

    def overview(
        self, dates: Collection[date], registered_only: bool = False
    ) -> DataFrame:
        return build_overview_table(self.labelled(dates, registered_only))


class StoredMart(Mart):
    """A mart backed by the staged, fact and profile tables persisted by a rebuild or merge."""

    def staged(self, source: Source) -> DataFrame:
        table_name = source.fact_table if source == BONUS else source.staged_table
        return (
            self.tables.read(table_name)
            if self.tables.has(table_name)
            else super().staged(source)
        )

    def fact(self, source: Source) -> DataFrame:
        return (
            get_user_table(self.tables).read().drop(OWN_LOGIN)
            if source == USER
            else self.tables.read(source.fact_table)
        )

    def profile(self) -> DataFrame:
        return self.tables.read(PROFILE)

    def profile_for(
        self, metric_specs: MetricSpecs, dates: Collection[date]
    ) -> DataFrame:
        return self.profile()

    def bet_versions(self) -> DataFrame:
        return self.fact(BET)

    def activity(self, order_sources: Iterable[Source] = (RECHARGE,)) -> DataFrame:
        return self.profile()
