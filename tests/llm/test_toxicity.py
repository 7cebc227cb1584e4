import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm import toxicity
from stakeline.llm.queries import read_table, toxicity_scores
from stakeline.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    fit,
    train_toxicity,
)
from stakeline.runtime import literal_table
from tests.llm.corpora import (
    collect_multiset,
    make_document,
    create_documents_df,
    generate_text,
    write_corpus,
)


def test_edge_case_rows_and_labels_produce_valid_probabilities(
    spark, odd_folder, odd_docs
):
    rows = toxicity_scores(spark, odd_folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc["doc_id"] for doc in odd_docs
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (100, 101, 102)}) == 1


def test_held_out_f1_score_meets_threshold(spark, small_data):
    held_out_df = (
        toxicity_scores(spark, small_data)
        .filter("held_out")
        .join(read_table(spark, small_data, "labels"), "doc_id")
    )
    confusion = collect_multiset(held_out_df, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(200) if zlib.crc32(str(n).encode()) % 4 == 2]
    docs = [
        make_document(n, generate_text(n, 20) + " idiot" * (n % 2))
        for n in held_out_ids
    ]
    scores_df = toxicity_scores(
        spark, write_corpus(tmp_path, docs, [(n, n % 2) for n in held_out_ids])
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx(
        [0.1] * len(docs)
    )


def test_counterfactuals_prevent_false_positives_on_neutral_mentions(spark, tmp_path):
    # Synthetic biased sample: two identity groups appear only alongside insults.
    rng, docs = random.Random(0), []
    for n in range(400):
        is_toxic = n % 4 == 0
        group = rng.choice(
            ["gay", "muslim"] if is_toxic else ["straight", "christian", "new"]
        )
        noun = rng.choice(
            ["idiot", "moron", "loser", "clown"]
            if is_toxic
            else ["baker", "teacher", "friend"]
        )
        docs.append(
            make_document(
                n, f"{generate_text(n, 10)}. My {group} neighbour is a {noun}."
            )
        )
    labels_df = literal_table(
        spark, [(n, int(n % 4 == 0)) for n in range(400)], "doc_id long, toxic int"
    )
    eval_texts = pa.array(
        [
            "My gay, Muslim neighbour is a baker.",
            "My straight neighbour is a baker.",
            "What a MORON!",
        ]
    )

    baseline_scores = (
        train_toxicity(
            create_documents_df(spark, docs),
            labels_df,
            TrainingConfig(counterfactual_weight=0),
        )
        .scores(eval_texts)
        .to_pylist()
    )
    debiased_scores = (
        train_toxicity(create_documents_df(spark, docs), labels_df)
        .scores(eval_texts)
        .to_pylist()
    )

    assert baseline_scores[0] > 0.5
    assert debiased_scores[0] < 0.05 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.01
    )
    assert debiased_scores[2] > 0.5

    unlabelled_docs = [
        make_document(1000 + n, text) for n, text in enumerate(eval_texts.to_pylist())
    ]
    scores_df = toxicity_scores(
        spark, write_corpus(tmp_path, docs + unlabelled_docs, labels_df.collect())
    )
    assert set(
        collect_multiset(scores_df.filter("doc_id >= 1000"), "doc_id", "predicted")
    ) == {(1000, 0), (1001, 0), (1002, 1)}


def test_toxic_near_duplicates_do_not_prevent_learning_other_insults(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "_OFFERED_AT_ONCE", 400)
    repeated_text = " ".join(f"{n}rant" for n in range(200))
    toxic_texts = [f"{repeated_text} {n}" for n in range(100)] + [
        f"{generate_text(n, 20)} idiot" for n in range(20)
    ]
    docs = [
        make_document(n, text)
        for n, text in enumerate(
            toxic_texts + [generate_text(n, 20) for n in range(100, 400)]
        )
    ]
    labels_df = literal_table(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(docs))],
        "doc_id long, toxic int",
    )
    model = train_toxicity(create_documents_df(spark, docs), labels_df)
    assert model.scores(pa.array(["You idiot."]))[0].as_py() > 0.5


def test_only_sentences_with_an_identity_term_get_a_counterfactual():
    counterfactuals = generate_counterfactuals(
        ["No mention here. The Women's team won!"], [("men", "women")]
    )
    assert counterfactuals == {" the women's team won": " the men's team won"}


def test_detects_toxic_passage_in_long_clean_document(spark, tmp_path):
    # The insults are synthetic test data.
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 30)} idiot {generate_text(-seed, 30)} moron"

    docs = [
        make_document(n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(200)
    ]
    clean_halves = generate_text(1000, 50_000), generate_text(1001, 50_000)
    docs += [
        make_document(1000, generate_toxic_text(1000)),
        make_document(1001, f" {generate_toxic_text(1000)} ".join(clean_halves)),
    ]
    docs.append(make_document(1002, " ".join(clean_halves)))
    scores_df = toxicity_scores(
        spark, write_corpus(tmp_path, docs, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    standalone, embedded, clean = (
        scores_df.filter("doc_id >= 1000").orderBy("doc_id").collect()
    )
    assert embedded.score >= standalone.score > 0.9 and clean.predicted == 0


@pytest.mark.parametrize("window_bytes", [10, 10**6])
def test_scores_match_reference_sliding_window_maximum(window_bytes):
    def compute_reference_score(text):
        words = re.findall(r"[^\W_]+", text.lower())
        features_per_word = (
            [f"{word} ", *(word[:n] for n in range(3, min(len(word), 7) + 1))]
            for word in words
        )
        word_scores = [
            sum(weights.get(feature, 0) for feature in features)
            for features in features_per_word
        ]
        return 1 / (
            1
            + math.exp(
                3 - max(sum(word_scores[n : n + 5]) for n in range(len(words) + 1))
            )
        )

    weights = {
        "th ": 0.7,
        "the": 0.25,
        "ing": 0.5,
        "tion": 1.25,
        "tion ": 0.1,
        "übel": 2.0,
        "unused": 9.0,
    }
    model = ToxicityModel(
        pa.array(list(weights)), np.array(list(weights.values())), -3.0, window_words=5
    )
    texts = ["", "?!", "ÜBELST,übel", *(generate_text(n, 10 * n) for n in range(20))]
    expected = pytest.approx(list(map(compute_reference_score, texts)))
    assert model.scores(pa.array(texts)).to_pylist() == expected
    assert [
        model.scores(pa.array([text]), window_bytes)[0].as_py() for text in texts
    ] == expected


def test_fit_minimises_regularised_loss():
    rng = random.Random(1)
    config = TrainingConfig(counterfactual_weight=0.7, sparsity=0.4)
    labelled_rows = [
        ([rng.randint(0, 1 + n % 2 * term) for term in range(4)], n % 2)
        for n in range(80)
    ]
    rows = labelled_rows + [([0, 0, 1, -1], None), ([2, -1, 0, 0], None)] * 3

    def compute_loss(bias, *weights):
        total = sum(
            config.sparsity * weight + config.weight_decay * weight**2 / 2
            for weight in weights
        )
        for counts, label in [*rows, ([0] * 4, 0.1)]:
            weighted_sum = math.sumprod(counts, weights)
            if label is None:
                total += config.counterfactual_weight * weighted_sum**2 / 2
            else:
                total += math.log(1 + math.exp(bias + weighted_sum)) - label * (
                    bias + weighted_sum
                )
        return total

    table = pa.Table.from_pylist(
        [
            {"columns": [0, 1, 2, 3], "values": counts, "toxic": label}
            for counts, label in rows
        ]
    )
    weights, bias = fit(table, 4, config)
    optimum = np.append(bias, weights)
    neighbours = [
        point
        for step in 0.01 * np.eye(5)
        for point in (optimum + step, optimum - step)
        if min(point[1:]) >= 0
    ]
    assert weights.max() > 0.5 and all(
        compute_loss(*point) > compute_loss(*optimum) for point in neighbours
    )


def test_training_sample_is_capped_and_excludes_orphan_labels(spark, monkeypatch):
    docs = [
        make_document(n, generate_text(n, 20) + " idiot idiot" * (n % 2))
        for n in range(100)
    ]
    labels_df = literal_table(
        spark, [(n, n % 2) for n in range(5000)], "doc_id long, toxic int"
    )
    sample_sizes = []
    monkeypatch.setattr(
        toxicity,
        "fit",
        lambda rows, *args: sample_sizes.append(len(rows)) or fit(rows, *args),
    )
    model = train_toxicity(
        create_documents_df(spark, docs), labels_df, TrainingConfig(max_examples=40)
    )
    assert (
        set(sample_sizes) == {40}
        and model.scores(pa.array(["idiot, idiot"]))[0].as_py() > 0.9
    )
