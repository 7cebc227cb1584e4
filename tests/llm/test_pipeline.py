from collections import Counter

import corpus_pipeline
from stakeline.llm.queries import read_table
from stakeline.runtime import materialize, shared_folder
from stakeline.sources.storage import Storage
from tests.llm.corpora import (
    collect_multiset,
    make_document,
    generate_text,
    split_words,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, odd_docs, token_ids, monkeypatch
):
    original = generate_text(900, 3000)
    docs = list(odd_docs)
    docs += [
        make_document(900, original),
        make_document(901, original + " more"),
        make_document(902, original.replace(" ", "  ")),
    ]
    docs += [make_document(1000 + n, generate_text(1000 + n, 200)) for n in range(100)]
    corpus_dir = write_corpus(tmp_path, docs)

    results = [read_table(spark, corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    (
        input_df,
        lang_filtered_df,
        exact_deduped_df,
        near_deduped_df,
        mixed_df,
        pieces_df,
    ) = results
    ids = [
        {doc_id for (doc_id,) in collect_multiset(df, "doc_id")}
        for df in (input_df, lang_filtered_df, exact_deduped_df, near_deduped_df)
    ]

    assert all(df.schema == input_df.schema for df in results[:-1])
    assert {100, 101, 102, 103, 107} <= ids[0] - ids[1] <= set(range(100, 112))
    assert ids[1] - ids[2] == {3, 202, 902}
    assert {901} <= ids[2] - ids[3] <= {901, 106}

    word_counts = [
        sum(len(split_words(row.text)) for row in df.collect())
        for df in (near_deduped_df, mixed_df)
    ]
    assert abs(word_counts[1] / word_counts[0] - 1.5) < 0.02
    assert collect_multiset(
        pieces_df.filter("start = 0"), "doc_id", "doc_tokens"
    ) == Counter(
        (row.doc_id, len(token_ids(row.text)) + 1) for row in mixed_df.collect()
    )

    shared_storage = Storage(spark, shared_folder(spark, "test"))
    monkeypatch.setattr("stakeline.runtime._shared_storage", lambda _: shared_storage)
    assert collect_multiset(corpus_pipeline.run(spark, corpus_dir)) == collect_multiset(
        pieces_df
    )
    assert len(shared_storage.names(".")) == 1
