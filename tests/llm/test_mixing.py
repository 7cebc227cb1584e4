import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stakeline.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from stakeline.llm.queries import source_mix
from tests.llm.corpora import (
    collect_multiset,
    make_document,
    create_documents_df,
    split_words,
)


def compute_reference_targets(sizes, weight_pattern, budget, max_repeats):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_pattern[i % len(weight_pattern)] for i, name in enumerate(names)
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: max_repeats * sizes[name]
            for name in uncapped
            if shares[name] > max_repeats * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_edge_case_documents_are_mixed_to_source_targets(spark, odd_folder, odd_docs):
    rows = source_mix(spark, odd_folder).collect()
    sizes = Counter()
    for doc in odd_docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = compute_reference_targets(sizes, (5, 2, 1), 1.5, 2)

    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc["doc_id"], len(split_words(doc["text"]))) for doc in odd_docs
    )
    for source, source_rows in group_by_source(rows).items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert all(
            row.copies in (0, 1, 2) and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_skewed_source_is_balanced_across_multiple_block_levels(spark, like_a_cluster):
    rng = random.Random(1)
    docs = [
        make_document(
            n, "w " * rng.randint(0, 200), source="hot" if n % 3 else f"s{n % 4}"
        )
        for n in range(600)
    ]
    docs += [make_document(7, "the same row", source="hot")] * 100
    input_dfs = [
        create_documents_df(spark, docs, partitions=4),
        create_documents_df(spark, docs[::-1], partitions=1),
    ]
    plans = [plan_mix(df, (1, 3), 0.8, block_documents=16) for df in input_dfs]

    assert collect_multiset(plans[0]) == collect_multiset(plans[1])
    for source_rows in group_by_source(plans[0].collect()).values():
        rate = source_rows[0].target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 100
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_mixing_upsamples_and_downsamples_whole_rows(spark):
    docs = [
        make_document(
            n, "a b c d", source=["rare", "common", "common", None, "unwanted"][n % 5]
        )
        for n in range(40)
    ]
    input_df = create_documents_df(spark, docs)
    mixed_df = mix_sources(input_df, {"rare": 10, "common": 1, None: 1}, budget=0.6)

    assert mixed_df.columns == input_df.columns
    assert collect_multiset(mixed_df, "source") == {
        ("rare",): 16,
        ("common",): 4,
        (None,): 4,
    }
    assert set(collect_multiset(mixed_df)) <= set(collect_multiset(input_df))


def test_double_budget_duplicates_every_edge_case_row(spark, odd_docs):
    input_df = create_documents_df(spark, odd_docs)
    assert collect_multiset(mix_sources(input_df, [1], budget=2)) == collect_multiset(
        input_df
    ) + collect_multiset(input_df)


@pytest.mark.parametrize(
    "sizes", [[900, 60, 50, 30, 20, 10, 5, 0], [7] * 8, [500] + [7] * 7]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, probabilities, rng = (
        np.array(sizes, float),
        np.linspace(0.1, 0.8, 8),
        np.random.default_rng(0),
    )
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    )

    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase(
        np.array([0.4, 1.0, 0.9]), np.array([100.0, 80.0, 50.0])
    ).tolist() == [1, 1, 0]
