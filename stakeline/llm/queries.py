"""Each corpus operator with its production settings, on a folder that holds ``documents.parquet``.

The operators that learn leave a fixed part of the documents out, marked ``held_out``, so that they can be judged on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from stakeline.llm.clustering import cluster_vectors, with_cluster_metrics
from stakeline.llm.divergence import compute_source_divergences
from stakeline.llm.exact_dedup import find_exact_duplicates
from stakeline.llm.language import identify_languages, fit_language_profiles
from stakeline.llm.likelihood import score_documents, train_language_model
from stakeline.llm.mixing import plan_mix
from stakeline.llm.packing import pack_documents
from stakeline.llm.passages import find_repeated_passages
from stakeline.llm.personal_data import SEED_FORMATS, find_personal_data
from stakeline.llm.quality import METRIC_COLUMNS, evaluate_quality
from stakeline.llm.simhash import find_near_duplicates
from stakeline.llm.token_counts import count_tokens
from stakeline.llm.tokenizer import get_tokenizer_path
from stakeline.llm.toxicity import score_toxicity, train_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 2048
DIMENSIONS = 64
NUM_CLUSTERS = 16
CLUSTER_ITERATIONS = 3

# DuckDB SQL equivalent of :func:`exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
    SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
    WINDOW same AS (PARTITION BY content)
"""

# DuckDB SQL equivalent of :func:`source_divergence_audit`.
SOURCE_DIVERGENCE_AUDIT_SQL = r"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    ), uses AS (
        SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
    ), kept AS (
        SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
    ), counts AS (
        SELECT lang, source, term, count(doc)::HUGEINT AS n
        FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang)
            LEFT JOIN uses USING (lang, source, term)
        GROUP BY ALL
    ), shares AS (
        SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
            1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
                // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER own) AS q
        FROM counts WINDOW own AS (PARTITION BY lang, source)
    ), findings AS (
        SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS f
        FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
        GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
    )
    SELECT lang, source, part, item, f::BIGINT AS value,
        (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INT AS rank
    FROM findings QUALIFY part = 'pair' OR rank <= 10
"""


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC-32 of their id as a string. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read_table(spark, folder), SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 75% of the documents."""
    docs = read_table(spark, folder)
    is_held_out = held_out(4, 2)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component (Hamming distance <= 3)."""
    components = find_near_duplicates(read_table(spark, folder))
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics and flags, using ``source`` as the host. ``base_failed`` means too short or repetitive."""
    results = evaluate_quality(read_table(spark, folder), host="source")
    reason_columns = ["symbol_heavy", "host", "host_failure_rate", "host_rejected"]
    return results.selectExpr(
        "doc_id",
        *METRIC_COLUMNS,
        "too_short OR repetitive AS base_failed",
        "kept",
        *reason_columns,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a model trained on 75% of the ``labels`` table."""
    docs = read_table(spark, folder)
    is_held_out = held_out(4, 2)
    scores = score_toxicity(
        docs,
        train_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out)),
    )
    return scores.select(
        "doc_id",
        is_held_out,
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's fixed-format spans, plus all spans as ``kind:start:end`` items."""

    def format_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_spans = find_personal_data(read_table(spark, folder))
    return pii_spans.withColumn(
        "base", expr("filter(spans, span -> NOT span.is_learned)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind, _, _ in SEED_FORMATS
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_learned",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on 80% of the documents."""
    docs = read_table(spark, folder)
    is_held_out = held_out(5, 1)
    scores = score_documents(docs, train_language_model(docs.filter(~is_held_out)))
    return scores.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, folder),
        get_tokenizer_path(TOKENIZER, tokenizer_folder),
        END_ID,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, folder), get_tokenizer_path(TOKENIZER, tokenizer_folder)
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_chunks",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, folder)).drop("row_hash")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cluster and distance of each vector in ``embeddings``, with the inertias and a centroid digest."""
    vectors = read_table(spark, folder, "embeddings")
    return with_cluster_metrics(
        cluster_vectors(vectors, DIMENSIONS, NUM_CLUSTERS, CLUSTER_ITERATIONS)
    )


def repeated_passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 400-byte windows repeated in the corpus, and hash the remaining bytes."""
    return find_repeated_passages(read_table(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_divergence_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from every other source and its ten most distinctive terms, per language."""
    return compute_source_divergences(read_table(spark, folder))
