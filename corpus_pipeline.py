"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages but the last preserve
the input schema, and each result is materialized before the next stage reads it.

All stages accept null and duplicate ids, texts of any length and any extra columns. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.llm.exact_dedup import drop_exact_duplicates
from stakeline.llm.language import filter_by_language, fit_language_profiles
from stakeline.llm.mixing import mix_sources
from stakeline.llm.packing import pack_documents
from stakeline.llm.queries import (
    END_ID,
    MAX_REPEATS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TOKENIZER,
    read_table,
)
from stakeline.llm.simhash import drop_near_duplicates
from stakeline.llm.tokenizer import get_tokenizer_path
from stakeline.runtime import materialize, materializing_with, scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Null, empty and letterless texts are dropped. ``lang`` may be null; if it always is, only those texts are dropped.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, linked at Hamming distance <= 3. Texts without words share one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return their segments with token ids. Null text is treated as empty.

    The second copy of an upsampled document has ``copy_no`` 1 and is ordered after all first copies.
    """
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents.parquet`` in the given folder through all stages. Only the result stays in storage."""
    docs, (*upstream_stages, final_stage) = read_table(spark, sf_dir), [
        stage for _, stage in STAGES
    ]
    with scratch(spark) as materialize_temp:
        with materializing_with(materialize_temp):
            for stage in upstream_stages:
                docs = materialize_temp(stage(spark, docs, sf_dir))
            result = final_stage(spark, docs, sf_dir)
        return materialize(result)
