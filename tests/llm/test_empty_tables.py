from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from stakeline.llm import queries

LEADING_COLUMNS = {
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.near_duplicate_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_verdicts: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.personal_data_spans: "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint",
    queries.document_likelihoods: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint",
    queries.packed_pieces: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.exact_duplicate_groups: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.repeated_passage_removals: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256",
    queries.source_divergence_audit: "lang:string,source:string,part:string,item:string,value:bigint,rank:int",
    corpus_pipeline.run: "doc_id:bigint",
}


@pytest.fixture(scope="module")
def results(spark, empty_folder):
    """Run the queries concurrently, since planning dominates their runtime on empty input."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(query, spark, empty_folder)
            for query in reversed(LEADING_COLUMNS)
        }


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(results, query):
    result_df = results[query].result()
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    assert result_df.collect() == []
