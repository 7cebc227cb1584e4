"""Mixing sources to target weights by balanced sampling, using the cube method of Deville and Tillé (2004).

All documents in a source have the same expected number of copies, which is usually fractional. Rounding each one
independently would let a few long documents push a source far from its target. The cube method instead runs a random
walk over the fractional parts that preserves the expected word and document counts, until at most two remain to round.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from stakeline.llm.rows import doc_id, row_hash, replicate_documents, with_random_draw
from stakeline.llm.texts import map_texts, split_words, split_word_windows
from stakeline.operators.joins import lookup
from stakeline.operators.ranking import with_running_totals
from stakeline.runtime import Materializer, materialize, scratch, union_all

# Weights by source name, or a sequence assigned round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_DOCUMENTS = 512
_NUM_BALANCE_CONSTRAINTS = 2
_TOLERANCE = 1e-9
_CONTENT_COLUMNS = ("text", "source")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute an integer copy count for each document so that each ``source`` gets its target share of words.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source's word count, and the excess is redistributed to the other sources.

    Returns one row per input row: ``doc_id, row_hash, source, size, source_size, target, copies, taken``, with sizes in
    words. A source deviates from its target by at most half a document, and from its expected document count by less
    than two. The result is deterministic for a given seed, regardless of row order or partitioning. Words in long
    texts are counted a few megabytes at a time.

    Null texts have zero words, and a null source is treated as a regular source. Sources with no weight or no words
    are not sampled. Duplicate rows are sampled separately. Empty input returns an empty plan.
    """
    if block_documents < 2 * _NUM_BALANCE_CONSTRAINTS:
        raise ValueError(
            f"a block needs at least {2 * _NUM_BALANCE_CONSTRAINTS} documents"
        )
    with scratch(docs.sparkSession) as keep:
        # Wrap the source in a struct to make the join key null-safe.
        stratum = struct(col("source").cast("string").alias("source")).alias("stratum")
        doc_sizes = keep(
            docs.select(
                doc_id(),
                row_hash(_CONTENT_COLUMNS),
                stratum,
                map_texts(_count_words, "long").alias("size"),
            )
        )
        totals = doc_sizes.groupBy("stratum").agg(
            count("*").alias("documents"), F.sum("size").alias("source_size")
        )
        targets = _with_targets(
            keep(_with_weights(keep(totals), weights, keep)), budget, max_repeats, keep
        )
        sources = targets.selectExpr(
            "stratum",
            "source_size",
            "target",
            f"ceil(documents / {block_documents}) blocks",
        )
        fractional_plan = lookup(
            with_random_draw(doc_sizes, seed), keep(sources), ["stratum"]
        ).withColumns(
            {
                "copies": expr("coalesce(try_divide(target, source_size), 0)"),
                "block": pmod("draw", "blocks"),
            }
        )
        rounded_plan = _round_copies(
            fractional_plan, block_documents // _NUM_BALANCE_CONSTRAINTS, keep
        )
        metadata_columns = [
            "doc_id",
            "row_hash",
            "stratum.source",
            "size",
            "source_size",
            "target",
        ]
        return materialize(
            rounded_plan.selectExpr(
                *metadata_columns,
                "bigint(copies) AS copies",
                "bigint(copies) * size AS taken",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, replicating each row of ``docs`` by its copy count from :func:`plan_mix`."""
    return replicate_documents(
        docs,
        plan_mix(docs, weights, budget, max_repeats, seed),
        col("copies"),
        _CONTENT_COLUMNS,
    )


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        sum(
            np.bincount(split_words(window)[1], minlength=len(texts))
            for window in split_word_windows(texts)
        )
    )


def _with_weights(
    sources: DataFrame, weights: Weights, keep: Materializer
) -> DataFrame:
    source_name = col("stratum.source")
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(source_name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    flagged = sources.withColumn("is_unnamed", source_name.isNull())
    ranked = with_running_totals(
        flagged, ["is_unnamed", "stratum"], {"place": "1"}, keep
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    )


def _with_targets(
    sources: DataFrame, budget: float, max_repeats: int, keep: Materializer
) -> DataFrame:
    """Add each source's ``target`` word count using closed-form water-filling.

    Sources saturate in order of capacity per unit of weight. Assuming that all sources before a given one are saturated
    yields a candidate water level (words per unit of weight) for the rest. The actual level is the largest candidate.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sources = sources.withColumn("room", col("source_size") * max_repeats)
    weighted_sources = sources.filter("weight > 0").withColumn(
        "fills_at", expr("room / weight")
    )
    running_totals = with_running_totals(
        weighted_sources,
        ["fills_at", "stratum"],
        {"rooms": "room", "weights": "weight"},
        keep,
    )
    remaining_words = lit(budget * (total_words or 0)) - (col("rooms") - col("room"))
    remaining_weight = greatest(
        lit(total_weight or 0.0) - col("weights"), lit(0.0)
    ) + col("weight")
    (water_level,) = running_totals.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    return sources.withColumn(
        "target",
        least(col("room").cast("double"), col("weight") * (water_level or 0.0)),
    )


def _round_copies(pending: DataFrame, fan_in: int, keep: Materializer) -> DataFrame:
    """Round ``copies`` to integers.

    Each iteration balances the blocks independently, then merges the unrounded rows of ``fan_in`` blocks into one.
    """
    merged_block_columns = {
        "block": expr(f"block DIV {fan_in}"),
        "blocks": expr(f"ceil(blocks / {fan_in})"),
    }
    rounded_parts = []
    while True:
        balanced = keep(
            pending.groupBy("stratum", "block").applyInArrow(
                _balance_block, pending.schema
            )
        )
        rounded_parts.append(balanced.filter("copies = floor(copies)"))
        pending = balanced.filter("copies != floor(copies)").withColumns(
            merged_block_columns
        )
        if pending.isEmpty():
            return union_all(rounded_parts)


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    n_blocks = block["blocks"][0].as_py()
    draw = block["draw"][0].as_py()
    sizes = block["size"].to_numpy().astype(float)
    base_copies, probabilities = np.divmod(block["copies"].to_numpy(), 1)
    probabilities = run_flight_phase(
        probabilities, sizes, np.random.default_rng([draw % 2**64, n_blocks])
    )
    copies = base_copies + (
        run_landing_phase(probabilities, sizes) if n_blocks == 1 else probabilities
    )
    return block.set_column(
        block.schema.get_field_index("copies"), "copies", pa.array(copies)
    )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but at most two probabilities to 0 or 1, preserving their sum and their size-weighted sum.

    Each step randomly moves to one of the two points where a direction exits the unit cube, with zero expected change,
    so every unit keeps its inclusion probability. Directions move the first undecided unit most, so sort long documents
    first to leave short ones for the landing phase.
    """
    probabilities = probabilities.copy()
    while (
        len(undecided := np.flatnonzero((probabilities > 0) & (probabilities < 1)))
        > _NUM_BALANCE_CONSTRAINTS
    ):
        current = probabilities[undecided]
        direction = _null_space_direction(sizes[undecided])
        slack = np.where(direction > 0, 1 - current, current)
        magnitude = np.abs(direction)
        forward_step = 1 / (magnitude / slack).max()
        backward_step = 1 / (magnitude / (1 - slack)).max()
        current += direction * (
            forward_step
            if rng.random() * (forward_step + backward_step) < backward_step
            else -backward_step
        )
        probabilities[undecided] = np.where(
            np.abs(current - 0.5) > 0.5 - _TOLERANCE, current > 0.5, current
        )
    return probabilities


def _null_space_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the first basis vector onto the null space of both constraints, or the last if that yields zero."""
    centered_sizes = sizes - sizes.mean()
    centered_sizes /= np.linalg.norm(centered_sizes) or 1.0
    pivot = 0 if 1 / len(sizes) + centered_sizes[0] ** 2 < 1 - _TOLERANCE else -1
    direction = -1 / len(sizes) - centered_sizes[pivot] * centered_sizes
    direction[pivot] += 1
    return direction


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities by exhaustive search, minimizing the error in words, then in documents."""
    undecided = np.flatnonzero((probabilities > 0) & (probabilities < 1))

    def compute_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probabilities[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probabilities.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=compute_error)
    return rounded
