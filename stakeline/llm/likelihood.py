"""Document scoring with a recurrent language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. The network predicts symbols: one for the end
token, one for each of the most frequent words, and buckets that group all other words by prefix. For a bucketed word it
also predicts the suffix and a hash of the whole word, and uses both as inputs. Together these map the word to one of
262,144 cells, whose probability is split among its words by corpus count. Every word seen in training therefore has its
own probability.

Word counts stay in a DataFrame. Only a bounded number of common words are sent to the tasks; the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stakeline.llm.gru import (
    END_SYMBOL,
    ENDING_BITS,
    HASH_BITS,
    HASH_CLASSES,
    MAX_LANES,
    GRUNetwork,
    pack_tokens,
)
from stakeline.llm.rows import doc_id, with_random_draw
from stakeline.llm.texts import (
    flatten_bytes,
    map_texts,
    lengths_to_offsets,
    make_struct_array,
    iter_slices,
    split_words,
    split_word_windows,
)
from stakeline.runtime import materialize, scratch

NUM_BUCKETS = 512

_CELL_SHAPE = (NUM_BUCKETS, 1 << ENDING_BITS, HASH_CLASSES)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.5
_MAX_COMMON_WORD_LENGTH = 64
_WIDE_SLICE_BYTES = 16 << 20
_WINDOW_BYTES = 8 << 20
_UPDATES_PER_SHARD = 128
_BLOCK_PARAMETERS = 1 << 13
_FIXED_POINT_SCALE = 1 << 24
_NUM_SALTS = 1024
_MAX_SALTED_WORDS = 1024
_SAMPLE_FRACTION = 1 / 64


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters.

    Training runs for one epoch, with each task processing about ``shard_tokens`` tokens at a time. ``phases`` is the
    minimum number of phases; larger corpora use more. The top ``network_words`` words each get a dedicated symbol.
    """

    hidden: int = 16
    network_words: int = 3583
    common_words: int = 1 << 18
    phases: int = 4
    shard_tokens: int = 1 << 20
    rate: float = 0.06
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Common words by descending count. The first ``n_own`` map to symbols 1 and up, followed by the bucket symbols.

    For all bucketed words, ``cell_tokens`` and ``cell_words`` hold the token count and distinct word count per cell.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    cell_tokens: np.ndarray
    cell_words: np.ndarray
    documents: int

    def symbol_counts(self) -> np.ndarray:
        bucket_counts = self.cell_tokens.reshape(NUM_BUCKETS, -1).sum(axis=1)
        return np.concatenate(
            [[self.documents], self.counts[: self.n_own], bucket_counts]
        )

    def cell_masses(self) -> np.ndarray:
        """Return smoothed counts per cell, reserving mass for one unseen word in each."""
        return self.cell_tokens + _SMOOTHING * (self.cell_words + 1)

    def tokens(self, texts: pa.Array, window_bytes: int = _WINDOW_BYTES) -> pa.Array:
        """Encode each text as a byte string of uint32 tokens."""
        token_chunks, n_words = [], 0
        for window in split_word_windows(texts, window_bytes):
            words, text_indices = split_words(pc.ascii_lower(window))
            token_chunks.append(
                self._coded(
                    words,
                    pc.index_in(words, self.words[: self.n_own])
                    .fill_null(-1)
                    .to_numpy(),
                )[0]
            )
            n_words += np.bincount(text_indices, minlength=len(texts))
        stream = np.insert(np.concatenate(token_chunks), np.cumsum(n_words), END_SYMBOL)
        return pa.array(
            [
                stream[start:stop].tobytes()
                for start, stop in pairwise(lengths_to_offsets(n_words + 1))
            ]
        )

    def read(
        self, texts: pa.Array, window_bytes: int = _WINDOW_BYTES
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the token stream and, per text, its token counts, common-word and cell score terms, and rare words."""
        token_chunks, rare_words = [], []
        (n_words, n_rare), (log_counts, log_shares) = np.zeros(
            (2, len(texts)), np.int64
        ), np.zeros((2, len(texts)))
        for window in split_word_windows(texts, window_bytes):
            words, text_indices = split_words(pc.ascii_lower(window))
            ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
            tokens, bucketed_indices, cells = self._coded(words, ranks)
            word_log_counts = self._log_counts[ranks]
            n_words += np.bincount(text_indices, minlength=len(texts))
            n_rare += np.bincount(text_indices[ranks < 0], minlength=len(texts))
            log_counts += np.bincount(text_indices, word_log_counts, len(texts))
            log_shares += np.bincount(
                text_indices[bucketed_indices],
                word_log_counts[bucketed_indices] - self._log_masses[cells],
                len(texts),
            )
            token_chunks.append(tokens)
            rare_words.append(words.filter(ranks < 0))
        return np.insert(
            np.concatenate(token_chunks), np.cumsum(n_words), END_SYMBOL
        ), make_struct_array(
            n_tokens=n_words + 1,
            n_common=n_words - n_rare,
            log_counts=log_counts,
            log_shares=log_shares,
            rare_words=pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), pa.concat_arrays(rare_words)
            ),
        )

    @cached_property
    def _log_counts(self) -> np.ndarray:
        return np.append(np.log10(self.counts + _SMOOTHING), 0)

    @cached_property
    def _log_masses(self) -> np.ndarray:
        return np.log10(self.cell_masses())

    def _coded(
        self, words: pa.Array, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the encoded tokens, the indices of the bucketed words, and those words' cells."""
        tokens = (ranks + 1).astype(np.uint32)
        bucketed_indices = np.flatnonzero((ranks < 0) | (ranks >= self.n_own))
        buckets, suffixes, hashes = features = _hash_subword_features(
            words.take(bucketed_indices)
        )
        tokens[bucketed_indices] = pack_tokens(
            1 + self.n_own + buckets, suffixes, hashes
        )
        return tokens, bucketed_indices, _compute_cell_indices(*features)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``rare_counts`` holds ``word, n`` for every out-of-vocabulary training word."""

    vocabulary: Vocabulary
    network: GRUNetwork
    rare_counts: DataFrame


def train_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count every word, then train the network on every token.

    Documents are randomly assigned to shards. In each phase, every shard of that phase trains its own replica of the
    network, and the replicas' parameters are averaged. The model is independent of row order and partitioning. Null
    texts are treated as empty, duplicate rows count once per occurrence, and empty input gives an empty vocabulary.
    """
    if config.network_words + NUM_BUCKETS >= 1 << 16:
        raise ValueError("the network's symbols must fit in 16 bits")
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, cell int, n long"
    )
    counts = materialize(
        partial_counts.groupBy("word", "cell").agg(F.sum("n").alias("n"))
    )
    word_counts = counts.filter("word IS NOT NULL")
    is_common = (col("n") >= _find_min_common_count(word_counts, config)) & (
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    vocabulary = _build_vocabulary(counts, word_counts.filter(is_common), config)
    network = _train(docs, vocabulary, config)
    return LanguageModel(
        vocabulary, network, word_counts.filter(~is_common).select("word", "n")
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the unigram baseline, with additive
    smoothing of 0.5 over all known tokens plus one unknown token. ``n_known`` counts the tokens seen in training.
    A null or empty text contains only the end token. Duplicate rows and ids are scored separately, and empty input
    returns an empty result.

    Long texts are tokenized a few megabytes at a time. The hidden state must be updated sequentially in a single task,
    which takes about 30 seconds per million tokens and about 20 bytes of memory per token.
    """
    vocabulary = model.vocabulary
    fields = "n_tokens long, n_common long, log_counts double, log_shares double, rare_words array<string>"
    texts = docs.select(doc_id(), coalesce("text", lit("")).alias("text"))
    scored = texts.mapInArrow(
        partial(_score_batches, vocabulary, model.network),
        f"doc_id long, {fields}, network double",
    )
    keyed_scores = materialize(scored.withColumn("key", monotonically_increasing_id()))
    rare_stats = (
        _join_word_counts(
            keyed_scores.select("key", explode("rare_words").alias("word")),
            model.rare_counts,
        )
        .groupBy("key")
        .agg(
            count("n").alias("n_rare"),
            expr(f"sum(log10(coalesce(n, 0) + {_SMOOTHING}D)) AS log_rare"),
        )
    )
    has_end_token = int(vocabulary.documents > 0)
    train_tokens = int(vocabulary.symbol_counts().sum())
    n_distinct = has_end_token + vocabulary.n_own + int(vocabulary.cell_words.sum())
    log_end = float(np.log10(vocabulary.documents + _SMOOTHING))
    log_total = float(np.log10(train_tokens + _SMOOTHING * (n_distinct + 1)))
    joined = keyed_scores.join(rare_stats, "key", "left").fillna(
        0, ["n_rare", "log_rare"]
    )
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_common") + col("n_rare") + has_end_token).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts") + col("log_rare") + log_end - col("n_tokens") * log_total
        ).alias("base_score"),
        expr("network + log_shares + log_rare AS score"),
    )


def _join_word_counts(occurrences: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join the training count ``n`` onto each occurrence of a word in a document ``key``.

    A word that is too long for the vocabulary, or unseen in training, may still appear in most texts and skew the
    join, so hot keys are salted. They are detected by sampling, which affects only partitioning, never the result.
    """
    word_hash = xxhash64("word")
    sample_counts = (
        occurrences.sample(_SAMPLE_FRACTION, seed=0).groupBy(word_hash).count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= _NUM_SALTS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(_MAX_SALTED_WORDS)
    )
    n_salts = when(
        word_hash.isin([hash_value for hash_value, _ in hot_keys]), _NUM_SALTS
    ).otherwise(1)
    salted_counts = counts.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return (
        occurrences.withColumn("salt", pmod(F.hash("key"), n_salts))
        .join(salted_counts, ["word", "salt"], "left")
        .drop("salt")
    )


def _hash_subword_features(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashes of each word's three-byte prefix, its two-byte suffix, and all its byte bigrams combined."""

    def hash_uint32(values: np.ndarray) -> np.ndarray:
        mixed = values * _HASH_MULTIPLIER
        return (mixed ^ mixed >> 15) * _HASH_MULTIPLIER

    raw_bytes, offsets = flatten_bytes(words)
    data = raw_bytes.astype(np.uint32)
    first = offsets[:-1]
    last = offsets[1:] - 1
    bigrams = np.roll(data, 1) << 8 | data
    bigrams[first] = data[first]
    prefixes = bigrams[np.minimum(first + 2, last)] << 8 | data[first]
    word_hashes = np.add.reduceat(hash_uint32(bigrams), first, dtype=np.uint32)
    return (
        (hash_uint32(prefixes) >> 16) % NUM_BUCKETS,
        hash_uint32(bigrams[last]) >> 32 - ENDING_BITS,
        word_hashes >> 32 - HASH_BITS,
    )


def _compute_cell_indices(
    buckets: np.ndarray, suffixes: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    return (
        (buckets << ENDING_BITS | suffixes) * HASH_CLASSES + hashes % HASH_CLASSES
    ).astype(np.int32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each slice of texts. The end token is emitted as a null word in cell -1."""
    schema = pa.schema([("word", pa.string()), ("cell", pa.int32()), ("n", pa.int64())])
    for batch in batches:
        yield pa.record_batch([[None], [-1], [len(batch)]], schema)
        for rows in iter_slices(batch["text"], _WIDE_SLICE_BYTES):
            for window in split_word_windows(
                batch["text"][rows].fill_null(""), _WIDE_SLICE_BYTES
            ):
                words, counts = pc.value_counts(
                    split_words(pc.ascii_lower(window))[0]
                ).flatten()
                yield pa.record_batch(
                    [
                        words,
                        _compute_cell_indices(*_hash_subword_features(words)),
                        counts,
                    ],
                    schema,
                )


def _find_min_common_count(word_counts: DataFrame, config: ModelConfig) -> int:
    """Return the lowest count threshold that selects at most ``config.common_words`` words.

    There are few distinct counts, so their histogram is safe to collect to the driver.
    """
    histogram = (
        word_counts.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .take(config.common_words + 1)
    )
    cumulative_words = np.cumsum([row["count"] for row in histogram])
    return next(
        (
            row.n + 1
            for row, total in zip(histogram, cumulative_words, strict=True)
            if total > config.common_words
        ),
        1,
    )


def _build_vocabulary(
    counts: DataFrame, common_counts: DataFrame, config: ModelConfig
) -> Vocabulary:
    ranked = common_counts.toArrow().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    top_words = ranked[: config.network_words]
    cell_tokens, cell_words = np.zeros((2, math.prod(_CELL_SHAPE) + 1), np.int64)
    # Collects at most one row per cell to the driver.
    cells, n_tokens, n_words = (
        counts.groupBy("cell").agg(F.sum("n"), count("*")).toArrow().columns
    )
    cell_tokens[cells.to_numpy()], cell_words[cells.to_numpy()] = (
        n_tokens.to_numpy(),
        n_words.to_numpy(),
    )
    np.subtract.at(cell_tokens, top_words["cell"].to_numpy(), top_words["n"].to_numpy())
    np.subtract.at(cell_words, top_words["cell"].to_numpy(), 1)
    words = ranked["word"].combine_chunks()
    return Vocabulary(
        words,
        ranked["n"].to_numpy(),
        len(top_words),
        cell_tokens[:-1],
        cell_words[:-1],
        documents=int(cell_tokens[-1]),
    )


def plan_training(n_tokens: int, config: ModelConfig) -> tuple[int, int]:
    """Return the number of phases and of shards per phase. Both grow with the corpus size."""
    n_phases = max(config.phases, int(2 * math.cbrt(n_tokens / config.shard_tokens)))
    return n_phases, max(1, math.ceil(n_tokens / (n_phases * config.shard_tokens)))


def _train(docs: DataFrame, vocabulary: Vocabulary, config: ModelConfig) -> GRUNetwork:
    masses = vocabulary.cell_masses().reshape(_CELL_SHAPE)
    network = GRUNetwork.start(
        vocabulary.symbol_counts(), config.hidden, config.seed, masses
    )
    n_phases, n_shards = plan_training(int(vocabulary.symbol_counts().sum()), config)
    with scratch(docs.sparkSession) as keep:
        tokenized = with_random_draw(
            docs.select(map_texts(vocabulary.tokens, "binary").alias("tokens")),
            config.seed,
        )
        shard_columns = {
            "shard": pmod("draw", lit(n_phases * n_shards)),
            "phase": pmod("draw", lit(n_phases)),
        }
        sharded = keep(tokenized.withColumns(shard_columns), partition_by="phase")
        for phase in range(n_phases):
            trainer = _make_shard_trainer(
                network, config.rate * (1 - phase / n_phases), config.shard_tokens
            )
            phase_docs = sharded.filter(col("phase") == phase).repartition(
                4 * n_shards, "shard"
            )
            replicas = phase_docs.groupBy("shard").applyInArrow(
                trainer, "block long, values binary"
            )
            means = (
                replicas.groupBy("block")
                .applyInArrow(_average_parameter_block, "block long, values binary")
                .toArrow()
            )
            if len(means):
                parameters = np.frombuffer(
                    b"".join(means.sort_by("block")["values"].to_pylist()), np.float32
                )
                network = replace(network, parameters=parameters)
    return network


def _make_shard_trainer(
    network: GRUNetwork, learning_rate: float, shard_tokens: int
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(shard: pa.Table) -> pa.Table:
        tokens = np.frombuffer(
            b"".join(shard.sort_by("draw")["tokens"].to_pylist()), np.uint32
        )
        replica = network
        # Train in chunks, since a very long text can make its shard too large to process at once.
        for chunk in np.array_split(tokens, max(len(tokens) // shard_tokens, 1)):
            replica = replica.trained(chunk, _UPDATES_PER_SHARD, learning_rate)
        blocks = np.split(
            replica.parameters,
            range(_BLOCK_PARAMETERS, len(replica.parameters), _BLOCK_PARAMETERS),
        )
        return pa.table(
            {
                "block": np.arange(len(blocks)),
                "values": [block.tobytes() for block in blocks],
            }
        )

    return train_shard


def _average_parameter_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average a parameter block across replicas. Fixed-point summation makes the result independent of row order."""
    total, n_replicas = 0, 0
    for batch in batches:
        for values in batch["values"]:
            total += (
                np.frombuffer(values.as_buffer(), np.float32) * _FIXED_POINT_SCALE
            ).astype(np.int64)
        n_replicas += len(batch)
    mean = (total / (n_replicas * _FIXED_POINT_SCALE)).astype(np.float32)
    yield pa.record_batch({"block": batch["block"][:1], "values": [mean.tobytes()]})


def _batch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batch a task's long texts together, since scoring a slice takes as many steps as its longest text."""
    buffered = []
    for batch in batches:
        is_long = pc.greater(
            pc.binary_length(batch["text"]), _WIDE_SLICE_BYTES // MAX_LANES
        )
        yield batch.filter(pc.invert(is_long))
        buffered.append(batch.filter(is_long))
        if sum(part.nbytes for part in buffered) >= _WIDE_SLICE_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _score_batches(
    vocabulary: Vocabulary, network: GRUNetwork, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[rows]
        for batch in _batch_by_length(batches)
        for rows in iter_slices(batch["text"], _WIDE_SLICE_BYTES)
    ):
        texts = docs["text"]
        streams, stats_chunks = zip(
            *(
                vocabulary.read(texts[rows])
                for rows in iter_slices(texts, _WINDOW_BYTES)
            ),
            strict=True,
        )
        stats = pa.concat_arrays(stats_chunks)
        log_likelihoods = network.log_likelihoods(
            np.concatenate(streams), stats.field("n_tokens").to_numpy()
        )
        columns = [docs["doc_id"], *stats.flatten(), log_likelihoods / np.log(10)]
        yield pa.record_batch(columns, ["doc_id", *stats.type.names, "network"])
