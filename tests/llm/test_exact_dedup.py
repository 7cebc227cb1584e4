import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest

from stakeline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from stakeline.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpora import collect_multiset, make_document, create_documents_df


@pytest.mark.parametrize("corpus", ["odd_folder", "small_data"])
def test_duplicate_groups_match_sql_reference(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = Counter(connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall())
    assert collect_multiset(exact_duplicate_groups(spark, data_dir)) == expected


def test_normalisation_only_collapses_ascii_whitespace(spark):
    texts = [
        "a b",
        "a \t\r\n b",
        "a\x0bb",
        " a b",
        "A b",
        "a\u00a0b",
        None,
        "",
        "\n",
        "  ",
    ]
    result_df = find_exact_duplicates(
        create_documents_df(
            spark, [make_document(n, text) for n, text in enumerate(texts)]
        )
    )
    assert [row.keep_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        6,
        8,
        8,
    ]


def test_large_group_is_merged_across_range_partitions_and_batches(
    spark, like_a_cluster, small_batches
):
    prefix = "a long opening that all these texts have in common, "
    docs = [
        make_document(n, prefix + ("copy" if n % 2 else f"text {n % 100}"))
        for n in range(400)
    ]
    result_df = find_exact_duplicates(create_documents_df(spark, docs))
    assert collect_multiset(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        (n, 1, 200, n == 1) if n % 2 else (n, n % 100, 4, n < 100) for n in range(400)
    )


def test_deduplication_keeps_one_complete_row_per_text(spark, like_a_cluster, capsys):
    rows = [
        (5, "x  y"),
        (5, "x  y"),
        (5, "x y z"),
        (9, "x y"),
        (None, "x y"),
        (None, "alone"),
        (None, "alone"),
    ]
    docs_df = create_documents_df(spark, [make_document(*row) for row in rows])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (5, "x  y"): 1,
        (5, "x y z"): 1,
        (None, "alone"): 1,
    }

    # Dropping the identified duplicates should shuffle the documents only once.
    deduplicated_df.explain()
    assert len(re.findall(r"Exchange .*\bkey#", capsys.readouterr().out)) == 1


def test_groups_and_digests_match_python_reference(spark, odd_folder, odd_docs):
    groups = defaultdict(list)
    for doc in sorted(
        odd_docs, key=lambda doc: (doc["doc_id"] is None, doc["doc_id"] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", doc["text"] or "")].append(
            doc["doc_id"]
        )
    assert collect_multiset(exact_duplicate_groups(spark, odd_folder)) == Counter(
        (doc_id, ids[0], len(ids), index == 0, sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )
