"""A toxicity classifier trained to be invariant to identity terms.

Toxic text often mentions an identity group, so a naive classifier learns to flag every mention of that group. Here each
labelled sentence with an identity term is paired with counterfactuals that mention other groups, and the squared
differences between their logits are added to the loss (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on the words and word prefixes in a sliding window, and a text's score is the maximum
over its windows. Weights are non-negative, so surrounding an insult with benign text cannot lower the score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log,
    when,
    xxhash64,
)

from stakeline.llm.rows import doc_id
from stakeline.llm.texts import (
    SLICE_BYTES,
    map_texts,
    dictionary_encode,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_slices,
    split_words,
    split_word_windows,
)
from stakeline.runtime import scratch

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    (
        "white",
        "black",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "turkish",
        "nigerian",
    ),
    (
        "americans",
        "mexicans",
        "indians",
        "germans",
        "arabs",
        "africans",
        "asians",
        "immigrants",
        "refugees",
    ),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("young", "elderly", "blind", "deaf", "disabled", "autistic"),
)

_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_MIN_ASSOCIATION = 8
_MIN_LIFT = 5
_MAX_EMPHASIS = 4
_OFFERED_AT_ONCE = 1 << 14
_NEWTON_STEPS = 200
_TOLERANCE = 1e-4

_TRAINING_ROW_SCHEMA = "draw long, toxic double, columns array<int>, values array<int>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the labelled documents, windows and sentence pairs used.

    Vocabulary size is limited only by ``sparsity``, the L1 penalty, which drives most weights to zero.
    """

    max_examples: int = 20_000
    window_words: int = 256
    counterfactual_weight: float = 1.0
    sparsity: float = 0.05
    weight_decay: float = 0.5
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


class TermMatches(NamedTuple):
    """Term occurrences in order, as parallel arrays of ``text`` index, ``word`` position and ``term`` index."""

    text: np.ndarray
    word: np.ndarray
    term: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights and a bias, the logit of a window with no matches. A term ending in a space is a whole word."""

    terms: pa.Array
    weights: np.ndarray
    bias: float
    window_words: int

    def scores(self, texts: pa.Array, max_bytes: int = SLICE_BYTES) -> pa.Array:
        max_sums, _ = self.worst_windows(
            find_term_matches(texts, self.terms, max_bytes), len(texts)
        )
        return pa.array(_sigmoid(self.bias + max_sums))

    def worst_windows(
        self, matches: TermMatches, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window weight sum and the start position of the first window with that sum."""
        positions = matches.text << 32 | matches.word
        # Use fixed-point integers (millionths) so a window's sum is unaffected by rounding error from earlier matches.
        prefix_sums = lengths_to_offsets(
            np.rint(self.weights * 1e6).astype(np.int64)[matches.term]
        )
        sums = (
            prefix_sums[np.searchsorted(positions, positions + self.window_words)]
            - prefix_sums[:-1]
        )
        order = np.lexsort((-sums, matches.text))
        max_idx = order[np.diff(matches.text, prepend=-1) > 0]
        max_sums = np.zeros(n_texts)
        starts = np.zeros(n_texts, np.int64)
        max_sums[matches.text[max_idx]], starts[matches.text[max_idx]] = (
            sums[max_idx] / 1e6,
            matches.word[max_idx],
        )
        return max_sums, starts


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a reproducible random sample of the documents in ``labels`` (``doc_id, toxic``).

    Terms associated with the label are added in batches and retained if their fitted weight is positive. A toxic text
    contributes its highest-scoring window, and a non-toxic text contributes all of its windows.

    Labels without an id, a value or a matching document are ignored, conflicting labels for an id are averaged, and
    texts are deduplicated. With no labelled documents, the model scores every text 0.1.
    """
    clean_labels = labels.select(
        doc_id(), col("toxic").cast("double").alias("toxic")
    ).dropna()
    by_id = clean_labels.unionByName(
        docs.select(doc_id()), allowMissingColumns=True
    ).groupBy("doc_id")
    matched_labels = by_id.agg(
        when(count("*") > count("toxic"), avg("toxic")).alias("toxic")
    ).dropna()
    texts = docs.select(doc_id(), coalesce("text", lit("")).alias("text"))
    model = ToxicityModel(
        pa.array([], pa.string()), np.zeros(0), 0.0, settings.window_words
    )
    with scratch(docs.sparkSession) as keep:
        labelled = texts.join(
            broadcast(_sample_rows(matched_labels, "doc_id", settings)), "doc_id"
        )
        examples = keep(labelled.groupBy("text").agg(avg("toxic").alias("toxic")))
        candidates = keep(
            _select_associated_terms(examples, settings.window_words)
        ).orderBy(desc("association"), "term")
        # End with an empty batch so the final pass selects windows using fitted weights only.
        for batch in chain(
            batched(candidates.toLocalIterator(), _OFFERED_AT_ONCE), [()]
        ):
            terms = pa.concat_arrays(
                [model.terms, pa.array([row.term for row in batch], pa.string())]
            )
            initial_weights = np.append(
                model.weights, [min(row.association / 100, 1) for row in batch]
            )
            chooser = ToxicityModel(
                terms, initial_weights, model.bias, settings.window_words
            )
            rows = keep(
                examples.mapInArrow(
                    partial(_build_training_rows, chooser, settings.identity_terms),
                    _TRAINING_ROW_SCHEMA,
                )
            )
            samples = [
                _sample_rows(rows.filter(condition), "draw", settings)
                for condition in ("toxic IS NOT NULL", "toxic IS NULL")
            ]
            weights, bias = fit(
                pa.concat_tables(sample.toArrow() for sample in samples),
                len(terms),
                settings,
            )
            model = ToxicityModel(
                terms.filter(weights > 0),
                weights[weights > 0],
                bias,
                settings.window_words,
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` with the toxicity probability of every row, without a shuffle.

    All windows are scored regardless of text length, a few megabytes at a time. Null or empty text scores the same as
    text with no matching terms. Identical texts get identical scores, and empty input gives empty output.
    """
    return docs.select(doc_id(), map_texts(model.scores, "double").alias("score"))


def find_term_matches(
    texts: pa.Array, terms: pa.Array, max_bytes: int = SLICE_BYTES
) -> TermMatches:
    matches, word_offset = [], 0
    for window in split_word_windows(texts, max_bytes):
        forms, codes, text_ids = _extract_words_and_prefixes(window)
        term_ids = (
            pc.index_in(forms, terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(1 + len(_PREFIX_LENGTHS), -1)
            .T
        )
        matched_words = np.flatnonzero((term_ids >= 0).any(axis=1)[codes])
        match_idx, form_idx = np.nonzero(term_ids[codes[matched_words]] >= 0)
        word_idx = matched_words[match_idx]
        positions = (
            word_offset + word_idx - np.searchsorted(text_ids, text_ids[word_idx])
        )
        matches.append(
            (text_ids[word_idx], positions, term_ids[codes[word_idx], form_idx])
        )
        word_offset += len(codes)
    return TermMatches(*map(np.concatenate, zip(*matches, strict=True)))


def generate_counterfactuals(
    texts: Sequence[str], groups: Sequence[Sequence[str]], variant: int = 0
) -> dict[str, str]:
    """Map each lowercased sentence containing identity terms to a counterfactual with all of them replaced.

    Successive ``variant`` values cycle through the other terms in each group.
    """
    replacements = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }

    def replace_term(match: re.Match) -> str:
        choices = replacements.get(match[0]) or [match[0]]
        return choices[variant % len(choices)]

    sentences = (
        sentence
        for text in texts
        for sentence in _SENTENCE_PATTERN.findall(text.lower())
    )
    return {
        sentence: _WORD_PATTERN.sub(replace_term, sentence)
        for sentence in sentences
        if not replacements.keys().isdisjoint(_WORD_PATTERN.findall(sentence))
    }


def fit(
    rows: pa.Table, n_terms: int, settings: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by minimising regularised log loss on the labelled rows with projected Newton steps.

    The penalties are ``counterfactual_weight`` times half the squared logit of each unlabelled row, ``sparsity`` times
    each weight (L1), and ``weight_decay`` times half of each squared weight (L2).
    """
    # Add a pseudo-example with no terms and a label of 0.1 to keep the bias finite for any set of labels.
    toxic = np.append(rows["toxic"].fill_null(0), 0.1)
    is_labelled = np.append(rows["toxic"].is_valid(), True)
    columns, values = (
        pc.list_flatten(rows[name]).to_numpy().astype(np.int64)
        for name in ("columns", "values")
    )
    row_ids = lengths_to_parent_indices(
        pc.list_value_length(rows["columns"]).to_numpy()
    )
    pair_weight = settings.counterfactual_weight
    # The parameter vector holds the weights followed by the bias.
    base_rate = toxic[is_labelled].mean()
    is_weight = np.arange(n_terms + 1) < n_terms
    params = np.append(np.zeros(n_terms), np.log(base_rate / (1 - base_rate)))

    def matvec(x: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_ids, values * x[columns], len(toxic)) + x[-1] * is_labelled
        )

    def rmatvec(y: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * y[row_ids], n_terms), y[is_labelled].sum()
        )

    def loss(x: np.ndarray) -> float:
        logits = matvec(x)
        row_losses = np.where(
            is_labelled,
            np.logaddexp(0, logits) - toxic * logits,
            pair_weight * logits**2 / 2,
        )
        return row_losses.sum() + x[:-1] @ (
            settings.sparsity + settings.weight_decay * x[:-1] / 2
        )

    def hessian_matvec(direction: np.ndarray) -> np.ndarray:
        return is_free * (
            rmatvec(curvature * matvec(direction))
            + settings.weight_decay * is_weight * direction
        )

    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(logits := matvec(params))
        curvature = np.where(is_labelled, probs * (1 - probs), pair_weight)
        gradient = rmatvec(np.where(is_labelled, probs - toxic, pair_weight * logits))
        gradient += is_weight * (settings.sparsity + settings.weight_decay * params)
        is_free = ~is_weight | (params > _TOLERANCE) | (gradient < 0)
        if np.abs(gradient[is_free]).max() < _TOLERANCE:
            break
        step, current_loss = np.where(
            is_free,
            _solve_conjugate_gradient(hessian_matvec, -gradient * is_free),
            -params,
        ), loss(params)
        trials = (
            np.maximum(params + step / 2**halvings, np.where(is_weight, 0, -np.inf))
            for halvings in range(30)
        )
        if (
            next_params := next(
                (trial for trial in trials if loss(trial) < current_loss), None
            )
        ) is None:
            break
        params = next_params
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = target`` by the conjugate gradient method."""
    solution = np.zeros_like(target)
    residual = target
    direction = target
    for _ in range(len(target)):
        if (squared_norm := residual @ residual) <= 1e-4 * (target @ target):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution


def _sample_rows(rows: DataFrame, key: str, settings: TrainingConfig) -> DataFrame:
    return rows.orderBy(xxhash64(key), *rows.columns).limit(settings.max_examples)


def _extract_words_and_prefixes(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase words followed by their prefixes by length, and each word's code and text index."""
    words, text_ids = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    vocabulary, codes = dictionary_encode(words)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    prefixes = [
        pc.if_else(lengths >= n, pc.utf8_slice_codeunits(vocabulary, 0, n), None)
        for n in _PREFIX_LENGTHS
    ]
    return (
        pa.concat_arrays([pc.binary_join_element_wise(vocabulary, "", " "), *prefixes]),
        codes,
        text_ids,
    )


def _select_associated_terms(examples: DataFrame, window_words: int) -> DataFrame:
    """Return ``term, association`` for the terms associated with the toxic label according to a G-test.

    A term's toxic rate must exceed ``_MIN_LIFT`` times the base rate, or the midpoint between the base rate and 1.
    ``texts`` weights a text up to 4x if the term is frequent relative to its length, which rarely happens by chance.
    """
    (base_rate,) = examples.agg(
        expr("(coalesce(sum(toxic), 0) + 0.5) / (count(*) + 1)")
    ).first()
    term_counts = examples.mapInArrow(
        partial(_count_terms, window_words), "term string, toxic double, texts double"
    )
    toxic = col("sum(toxic)")
    texts = col("sum(texts)")
    cells = [(toxic, texts * base_rate), (texts - toxic, texts * (1 - base_rate))]
    association = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    is_associated = (
        toxic > texts * min(_MIN_LIFT * base_rate, (1 + base_rate) / 2)
    ) & (association >= _MIN_ASSOCIATION)
    return (
        term_counts.groupBy("term")
        .sum()
        .filter(is_associated)
        .select("term", association.alias("association"))
    )


def _count_terms(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            for forms, codes, text_ids in map(
                _extract_words_and_prefixes,
                split_word_windows(batch["text"][row_slice]),
            ):
                terms = forms.drop_null().unique()
                columns = (
                    pc.index_in(forms, terms)
                    .fill_null(-1)
                    .to_numpy()
                    .reshape(1 + len(_PREFIX_LENGTHS), -1)[:, codes]
                )
                cells, counts = np.unique(
                    (text_ids << 32 | columns)[columns >= 0], return_counts=True
                )
                rows, columns = cells >> 32, cells & 0xFFFFFFFF
                normalised_counts = counts / np.sqrt(
                    1 + np.bincount(text_ids)[rows] / (2 * window_words)
                )
                # Round up to multiples of 1/64 so floating-point sums do not depend on order.
                tf_weights = (
                    np.ceil(
                        64
                        * np.minimum(np.log2(1 + normalised_counts) ** 2, _MAX_EMPHASIS)
                    )
                    / 64
                )
                weights = {
                    "toxic": tf_weights * batch["toxic"][row_slice].to_numpy()[rows],
                    "texts": tf_weights,
                }
                sums = {
                    name: np.bincount(columns, values, len(terms)).astype(float)
                    for name, values in weights.items()
                }
                yield pa.record_batch({"term": terms, **sums})


def _build_training_rows(
    chooser: ToxicityModel,
    groups: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield labelled term counts for each window and unlabelled count differences for each counterfactual pair."""
    identity_pattern = "|".join(map(re.escape, chain.from_iterable(groups)))
    max_group_size = max(map(len, groups), default=0)
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield _build_window_rows(
                chooser, batch["text"][row_slice], batch["toxic"][row_slice].to_numpy()
            )
            for texts in split_word_windows(batch["text"][row_slice]):
                mentions = texts.filter(
                    pc.match_substring_regex(texts, identity_pattern, ignore_case=True)
                )
                sentences = list(generate_counterfactuals(mentions.to_pylist(), groups))
                variants = (
                    generate_counterfactuals(sentences, groups, variant)
                    for variant in range(max_group_size - 1)
                )
                yield _build_counterfactual_rows(
                    chooser.terms,
                    sorted({pair for pairs in variants for pair in pairs.items()}),
                )


def _build_window_rows(
    chooser: ToxicityModel, texts: pa.Array, toxic: np.ndarray
) -> pa.RecordBatch:
    """Build rows for a toxic text's top window or a non-toxic text's matched windows; no matches give an empty row."""
    matches = find_term_matches(texts, chooser.terms)
    window_idx = (
        matches.word - chooser.worst_windows(matches, len(texts))[1][matches.text]
    ) // chooser.window_words
    is_selected = (window_idx == 0) | (toxic[matches.text] == 0)
    match_keys = (window_idx * len(texts) + matches.text)[is_selected]
    window_keys = np.union1d(match_keys, np.arange(len(texts)))
    window_idx, text_idx = np.divmod(window_keys, len(texts))
    sample_keys = np.array([crc32(text.as_buffer()) for text in texts], np.int64)[
        text_idx
    ] + (window_idx << 32)
    return _build_sparse_rows(
        sample_keys,
        pa.array(toxic[text_idx]),
        np.searchsorted(window_keys, match_keys),
        matches.term[is_selected],
        1,
    )


def _build_counterfactual_rows(
    terms: pa.Array, pairs: Sequence[tuple[str, str]]
) -> pa.RecordBatch:
    matches = find_term_matches(
        pa.array(list(chain.from_iterable(pairs)), pa.string()), terms
    )
    pair_idx, side = np.divmod(matches.text, 2)
    sample_keys = np.array([crc32("".join(pair).encode()) for pair in pairs], np.int64)
    rows = _build_sparse_rows(
        sample_keys,
        pa.nulls(len(pairs), pa.float64()),
        pair_idx,
        matches.term,
        1 - 2 * side,
    )
    return rows.filter(pc.greater(pc.list_value_length(rows["columns"]), 0))


def _build_sparse_rows(
    sample_keys: np.ndarray,
    toxic: pa.Array,
    rows: np.ndarray,
    columns: np.ndarray,
    signs: np.ndarray | int,
) -> pa.RecordBatch:
    cells, cell_idx = np.unique(rows << 32 | columns, return_inverse=True)
    values = np.zeros(len(cells), np.int32)
    np.add.at(values, cell_idx, signs)
    cells, values = cells[values != 0], values[values != 0]
    offsets = lengths_to_offsets(np.bincount(cells >> 32, minlength=len(sample_keys)))
    list_arrays = (
        pa.ListArray.from_arrays(offsets, data)
        for data in ((cells & 0xFFFFFFFF).astype(np.int32), values)
    )
    return pa.record_batch(
        [sample_keys, toxic, *list_arrays], ["draw", "toxic", "columns", "values"]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
