"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from stakeline.queries import audits, contacts, facts, ingest, labels, reports


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(query):
        query(spark, tiny_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        ingest.extract_windows,
        labels.overview_display,
        audits.status_drift,
        audits.load_summary,
        audits.source_coverage,
        reports.label_distribution,
        reports.threshold_sweep,
        reports.state_transition_matrix,
        reports.cohort_retention,
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_unpartitioned_windows(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Cartesian|NestedLoop|EvalPython|MapInArrow", plan)
    assert not re.search(r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan)


@pytest.mark.parametrize(
    "query", [ingest.read_export_records, contacts.read_delimited_contacts]
)
def test_files_are_chunked_in_python_and_parsed_in_spark(plan_of, query):
    tree, _, details = plan_of(query).partition("\n\n")
    assert tree.count("MapInArrow") == 1 and not re.search(
        "Cartesian|NestedLoop|EvalPython|Window", tree
    )
    assert details.count("regexp_extract_all(text") == 1


@pytest.mark.parametrize(
    "query",
    [facts.stage_user, ingest.read_export_records, contacts.read_delimited_contacts],
)
def test_parsing_does_not_shuffle(plan_of, query):
    assert "Exchange" not in plan_of(query)


@pytest.mark.parametrize(
    "query", [facts.fact_user, facts.fact_recharge, facts.fact_bet, facts.fact_withdraw]
)
def test_partial_deduplication_runs_before_shuffle(plan_of, query):
    assert "row_number(), 1, Partial" in plan_of(query)


def test_recency_prunes_bet_columns_and_skips_bet_deduplication(plan_of):
    plan = plan_of(labels.label_churn_state)
    assert "ReadSchema: struct<bet_date:string,bet_id:string,user_id:string>" in plan
    assert "hashpartitioning(bet_id" not in plan


def test_load_date_filter_is_pushed_down(plan_of):
    assert plan_of(contacts.missing_phone_ids).count("EqualTo(dt,2026-03-28)") == 2


@pytest.mark.parametrize(
    "query",
    [facts.stage_user, facts.stage_recharge, facts.stage_bet, facts.stage_withdraw],
)
def test_staging_codegen_stays_within_jit_method_size_limit(
    spark, tiny_data, capsys, query
):
    query(spark, tiny_data).explain("codegen")
    assert (
        0
        < int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1])
        <= 8000
    )
