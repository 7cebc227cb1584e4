import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from stakeline.llm import likelihood
from stakeline.llm.gru import END_SYMBOL, GRUNetwork, pack_tokens
from stakeline.llm.likelihood import (
    ModelConfig,
    plan_training,
    score_documents,
    train_language_model,
)
from stakeline.llm.queries import document_likelihoods
from tests.llm.corpora import (
    ascii_lower,
    collect_multiset,
    make_document,
    create_documents_df,
    generate_text,
    split_words,
)


def tokens(doc):
    return [*split_words(ascii_lower(doc["text"])), None]


def assert_matches_reference_counts(rows, docs, train_docs):
    counts = Counter(token for doc in train_docs for token in tokens(doc))
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            str(doc["doc_id"]),
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 0.5) / total) for n in freqs),
        )
        for doc in docs
        for freqs in [[counts[token] for token in tokens(doc)]]
    )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert all(-math.inf < row.score < 0 for row in rows)


def compute_stepwise_likelihood(network, text):
    def unpack_token(token):
        return int(token) % 2**16, int(token) // 2**16 % 32, int(token) // 2**21

    params, state, prev_token, total = (
        network._parts(network.parameters),
        np.zeros(network.hidden),
        unpack_token(END_SYMBOL),
        0,
    )
    embeddings = [
        table
        for table in (params.embedding, params.ending_embedding, params.hash_embedding)
        if len(table)
    ]
    for symbol, ending, word_hash in map(unpack_token, text):
        input_proj = np.split(
            params.feed
            @ np.append(
                sum(table[row] for table, row in zip(embeddings, prev_token)), 1
            ),
            3,
        )
        hidden_proj = np.split(params.recur @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        start, stop = network.class_bounds[class_id : class_id + 2]
        levels = [
            (params.classes, class_id, 0),
            (params.members[start:stop], symbol - start, 0),
        ]
        if (bucket := symbol - len(params.members) + len(network.priors[0])) >= 0:
            levels.append((params.endings, ending, network.priors[0][bucket]))
            levels.append(
                (params.hash_classes, word_hash % 16, network.priors[1][bucket, ending])
            )
        for weights, target, prior in levels:
            exp_logits = np.exp(weights @ np.append(state, 1) + prior)
            total += np.log(exp_logits[target] / exp_logits.sum())
        prev_token = symbol, ending, word_hash
    return total


@pytest.fixture(scope="module")
def network():
    untrained = GRUNetwork.start(np.arange(30, 0, -1) ** 3, hidden=4, seed=0)
    return replace(
        untrained,
        parameters=np.random.default_rng(1).normal(0, 0.5, len(untrained.parameters)),
    )


def test_edge_case_documents_match_reference_counts(spark, odd_folder, odd_docs):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    rows = document_likelihoods(spark, odd_folder).collect()
    assert_matches_reference_counts(
        rows, odd_docs, [doc for doc in odd_docs if not is_held_out(doc["doc_id"])]
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)


def test_scores_are_independent_of_common_word_limit_and_partitioning(
    spark, like_a_cluster
):
    docs = [
        make_document(n, generate_text(n, 60, "de" if n % 2 else "en"))
        for n in range(60)
    ] + [make_document(60, "never seen")]
    scores = []
    for common_words, partitions in [(40, 4), (5000, 1)]:
        config = ModelConfig(
            network_words=20, common_words=common_words, phases=2, shard_tokens=500
        )
        model = train_language_model(
            create_documents_df(spark, docs[:50], partitions), config
        )
        rows = (
            score_documents(create_documents_df(spark, docs), model)
            .orderBy("doc_id")
            .collect()
        )
        assert_matches_reference_counts(rows, docs, docs[:50])
        scores.append([row.score for row in rows])
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_frequent_long_and_unseen_words_are_counted_exactly(spark, like_a_cluster):
    url = "https://example.com/" + "page/" * 20
    docs = [
        make_document(
            n, f"{url} " * 40 + generate_text(n, 5) + " unseen" * 60 * (n >= 30)
        )
        for n in range(90)
    ]
    model = train_language_model(
        create_documents_df(spark, docs[:30]), ModelConfig(phases=1)
    )
    assert_matches_reference_counts(
        score_documents(create_documents_df(spark, docs), model).collect(),
        docs,
        docs[:30],
    )


def test_word_count_join_spreads_skewed_key_across_partitions(spark, like_a_cluster):
    occurrences_df = spark.range(9000).selectExpr(
        "id AS key", "string(if(id % 3 = 0, 0, id)) AS word"
    )
    joined_df = likelihood._join_word_counts(
        occurrences_df,
        spark.range(5000).selectExpr("string(id) AS word", "id + 1 AS n"),
    )
    assert collect_multiset(joined_df, "key", "n") == {
        (n, 1 if n % 3 == 0 else n + 1 if n < 5000 else None): 1 for n in range(9000)
    }
    assert (
        max(collect_multiset(joined_df.selectExpr("spark_partition_id()")).values())
        < 1500
    )


def test_model_trained_on_empty_corpus_scores_documents(spark):
    docs = [make_document(1, "a b"), make_document(2, None)]
    model = train_language_model(create_documents_df(spark, []), ModelConfig(phases=1))
    assert_matches_reference_counts(
        score_documents(create_documents_df(spark, docs), model).collect(), docs, []
    )


def test_network_beats_unigram_baseline_on_held_out_data(spark, small_data):
    held_out_df = document_likelihoods(spark, small_data).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.3
    )


def test_batched_likelihoods_match_stepwise_reference(network):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 30, length), END_SYMBOL)
        for length in [0, 3000, 5, 0, *[700] * 12, 40]
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array([len(text) for text in texts])
    )
    assert actual == pytest.approx(
        [compute_stepwise_likelihood(network, text) for text in texts]
    )


def test_large_output_weights_do_not_overflow(network):
    fp32_network = replace(network, parameters=network.parameters.astype(np.float32))
    params = fp32_network._parts(fp32_network.parameters)
    text = np.array([3, 29, 7, 12, END_SYMBOL])
    params.classes[:] *= 100
    params.members[:] *= 100
    expected = compute_stepwise_likelihood(fp32_network, text)
    assert fp32_network.log_likelihoods(text, np.array([len(text)])) == pytest.approx(
        [expected], rel=1e-4
    )


def test_gradients_match_finite_differences(network):
    texts = [
        [3, 29, END_SYMBOL],
        [7, 7, 12, END_SYMBOL],
        [1, 2, 20, 4, 28, 9, END_SYMBOL],
    ]
    targets = np.array([texts[0] + texts[1], texts[2]])
    gradient, _ = network.gradient(
        np.roll(targets, 1).T, targets.T, np.zeros((network.hidden, 2))
    )

    def compute_loss(delta):
        perturbed = replace(network, parameters=network.parameters + delta)
        return -sum(compute_stepwise_likelihood(perturbed, text) for text in texts)

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_learns_non_adjacent_dependencies():
    def make_copy_sequence(symbol):
        return [symbol, 5, 5, symbol, END_SYMBOL]

    symbols = np.array(
        [
            make_copy_sequence(symbol)
            for symbol in np.random.default_rng(3).integers(1, 5, 8000)
        ],
        np.uint16,
    ).ravel()
    trained = GRUNetwork.start(np.bincount(symbols), hidden=16, seed=0).trained(
        symbols, updates=300, rate=0.03
    )
    match_score, mismatch_score = trained.log_likelihoods(
        np.array([*make_copy_sequence(1), 1, 5, 5, 2, END_SYMBOL]), np.array([5, 5])
    )
    assert (
        match_score == pytest.approx(math.log(1 / 4), abs=0.4)
        and mismatch_score < match_score - 3
    )


def test_rare_word_features_have_normalized_probabilities_and_correct_gradients():
    rng = np.random.default_rng(4)
    untrained = GRUNetwork.start(
        np.array([5, 9, 4, 3]), hidden=2, seed=0, masses=rng.uniform(1, 9, (2, 32, 16))
    )
    network = replace(
        untrained, parameters=rng.normal(0, 0.5, len(untrained.parameters))
    )
    all_tokens = np.append(
        [END_SYMBOL, 1], pack_tokens(*np.mgrid[2:4, :32, :16].reshape(3, -1))
    )
    assert sum(
        math.exp(compute_stepwise_likelihood(network, [token])) for token in all_tokens
    ) == pytest.approx(1)

    text = pack_tokens(
        *np.array(
            [(3, 31, 2047), (1, 0, 0), (2, 7, 18), (3, 7, 2), (END_SYMBOL, 0, 0)]
        ).T
    )
    assert network.log_likelihoods(text, np.array([5])) == pytest.approx(
        [compute_stepwise_likelihood(network, text)]
    )
    gradient, _ = network.gradient(
        np.roll(text, 1)[:, None], text[:, None], np.zeros((2, 1))
    )
    for step in rng.normal(0, 1e-6, (20, len(gradient))):
        network_minus, network_plus = (
            replace(network, parameters=network.parameters + delta)
            for delta in (-step, step)
        )
        central_diff = (
            compute_stepwise_likelihood(network_minus, text)
            - compute_stepwise_likelihood(network_plus, text)
        ) / 2
        assert gradient @ step == pytest.approx(central_diff, rel=1e-5)


def test_rare_words_with_same_prefix_are_distinguished_as_targets_and_context(spark):
    phrases = ["left prefixed_one_word up", "right prefixed_two_word down"]
    docs = [make_document(n, phrases[n % 2]) for n in range(4000)]
    model = train_language_model(
        create_documents_df(spark, docs), ModelConfig(network_words=0, phases=2)
    )
    probes = [
        *phrases,
        "left prefixed_two_word down",
        "right prefixed_one_word up",
        "left prefixed_one_word down",
    ]
    scored_df = score_documents(
        create_documents_df(
            spark, [make_document(*probe) for probe in enumerate(probes)]
        ),
        model,
    ).orderBy("doc_id")
    scores = [row.score for row in scored_df.collect()]
    assert min(scores[:2]) > max(scores[2:]) + 1

    long_text = pa.array([" ".join([generate_text(1, 300), *phrases])])
    (full_tokens, full_stats), (windowed_tokens, windowed_stats) = (
        model.vocabulary.read(long_text, size) for size in (10**6, 20)
    )
    assert (
        full_tokens.tobytes()
        == windowed_tokens.tobytes()
        == model.vocabulary.tokens(long_text, 20)[0].as_py()
    )
    for name in full_stats.type.names:
        assert windowed_stats[0][name].as_py() == pytest.approx(
            full_stats[0][name].as_py()
        )


def test_training_phases_increase_with_corpus_size():
    plans = [plan_training(n_tokens, ModelConfig()) for n_tokens in (0, 10**8, 10**13)]
    assert plans == [(4, 1), (9, 11), (424, 22493)]
