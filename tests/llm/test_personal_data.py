"""Test PII detection. All addresses, numbers and account codes are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from stakeline.llm import personal_data
from stakeline.llm.personal_data import find_personal_data
from stakeline.llm.queries import personal_data_spans
from stakeline.runtime import literal_table, materialize
from tests.llm.corpora import (
    collect_multiset,
    make_document,
    create_documents_df,
    write_corpus,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def summary(text):
    spans = sorted(
        (match.start(), format_index, kind, match.end())
        for format_index, (kind, (pattern, is_valid)) in enumerate(FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(sum(span[2] == kind for span in spans) for kind in FORMATS),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )


def detect_pii_with_model(spark, texts, **options):
    pii_df = find_personal_data(
        create_documents_df(
            spark, [make_document(n, text) for n, text in enumerate(texts)]
        ),
        **options,
    )
    spans = [
        (row.doc_id, span)
        for row in pii_df.collect()
        for span in row.spans
        if span.is_learned
    ]
    return {(span.kind, texts[n][span.start : span.end]) for n, span in spans}


def test_fixed_formats_match_reference_regexes(spark, tmp_path, odd_docs):
    fragments = [
        "a@b.example",
        "@",
        "x_",
        ".",
        "-",
        "+",
        " ",
        "(",
        ") ",
        "😀",
        "é",
        "\n",
        "0",
        "7",
        "255",
        "256",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 202 555 0143",
        "+378282246310005",
        "10.0.0.1",
    ]
    fragments += ["000000000000000000001."]
    rng = random.Random(0)
    docs = odd_docs + [
        make_document(500 + n, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for n in range(400)
    ]
    docs += [
        make_document(None, "a@b.example_c@d.example"),
        docs[-1],
        make_document(500, "same id, 10.0.0.1"),
    ]
    pii_df = personal_data_spans(spark, write_corpus(tmp_path, docs))

    expected = Counter((doc["doc_id"], *summary(doc["text"])) for doc in docs)
    assert (
        collect_multiset(
            pii_df, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )
    assert pii_df.where("n_learned = 0 AND sha2(spans, 256) != base_sha256").isEmpty()


def test_handles_very_long_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "at 10.0.0.1, " * 20_000,
    ]
    pii_df = find_personal_data(
        create_documents_df(
            spark, [make_document(n, text) for n, text in enumerate(texts)]
        ),
        iterations=0,
    )
    assert collect_multiset(pii_df.selectExpr("doc_id", "size(spans)")) == Counter(
        enumerate([0, 0, 0, 1, 20_000])
    )


def test_bootstrapping_learns_new_formats_and_contexts_from_seeds(
    spark, like_a_cluster
):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [
        f"Please ring {number} today"
        for number in [f"+1 202 555 01{n:02}" for n in range(40)] + local_numbers
    ]
    texts += [f"Fax: {number}" for number in [*local_numbers, "(020) 7946 0018"]]
    texts += [f"write to user{n}@mail.example" for n in range(10)] + [
        "write to kim [at] mail [dot] example"
    ]
    texts += ["order 1234567 has left", "Please ring again today"]

    first_iteration_pii = {("phone", number) for number in local_numbers} | {
        ("email", "kim [at] mail [dot] example")
    }
    assert detect_pii_with_model(spark, texts, iterations=1) == first_iteration_pii
    assert detect_pii_with_model(spark, texts) == first_iteration_pii | {
        ("phone", "(020) 7946 0018")
    }


def test_learns_new_pii_type_from_custom_seeds_but_not_from_single_repeated_value(
    spark,
):
    texts = (
        [f"customer code ZX{n:05}Q" for n in range(9)]
        + ["ping 10.0.0.1"] * 50
        + ["ping 1234567"]
    )
    seeds_df = literal_table(
        spark,
        [("account", f"ZX{n:05}Q") for n in range(8)],
        "kind string, value string",
    )
    assert detect_pii_with_model(spark, texts, seeds=seeds_df) == {
        ("account", f"ZX{n:05}Q") for n in range(9)
    }


def test_mention_extraction_uses_no_python_udfs(spark):
    mentions_df = personal_data._extract_mentions(
        personal_data._extract_matches(
            create_documents_df(spark, [make_document(1, "x")])
        )
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        mentions_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_duplicates_with_null_id_are_spread_across_partitions(spark, like_a_cluster):
    duplicates_df = create_documents_df(
        spark, [make_document(None, "ping 10.0.0.1")] * 400
    )
    mentions_df = personal_data._extract_mentions(
        personal_data._extract_matches(duplicates_df)
    ).where("kind = 'ip'")
    partition_sizes = collect_multiset(mentions_df.selectExpr("spark_partition_id()"))
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 100


def test_bootstrap_scores_match_reference_implementation(spark):
    rng = random.Random(2)
    edges = {
        (f"v{value}", f"p{(value + rng.randrange(16)) // 8}")
        for value in range(60)
        for _ in range(3)
    }
    seeds = [
        (f"v{value}", "phone" if value < 30 else "card")
        for value in (*range(12), *range(50, 60))
    ]
    labels = {value: (1.0, kind) for value, kind in seeds}
    for _ in range(3):
        next_labels = dict(labels)
        for pattern in {pattern for _, pattern in edges}:
            values, evidence = [
                value for value, edge_pattern in edges if edge_pattern == pattern
            ], Counter()
            for confidence, kind in (labels.get(value, (0.5, "")) for value in values):
                evidence[kind] += round(confidence, 6)
            max_weight, kind = max(
                ((weight, kind) for kind, weight in evidence.items() if kind),
                default=(0, ""),
            )
            if (confidence := max_weight / (evidence.total() + 2)) >= 0.3:
                next_labels |= {
                    value: max(next_labels.get(value, (0, "")), (confidence, kind))
                    for value in values
                }
        labels = next_labels

    edges_df = literal_table(spark, edges, "value string, pattern string")
    seeds_df = literal_table(spark, seeds, "value string, kind string")
    rows = personal_data._bootstrap(edges_df, seeds_df, 3, 0.3, materialize).collect()
    assert len(labels) > 2 * len(seeds)
    assert {
        row.value: (pytest.approx(row.confidence, abs=1e-5), row.kind) for row in rows
    } == labels


def test_query_adds_learned_spans_to_fixed_format_matches(spark, tmp_path):
    texts = [f"Please ring +1 202 555 01{n:02} today" for n in range(10)] + [
        "Please ring 555-0199 today"
    ]
    pii_df = personal_data_spans(
        spark, write_corpus(tmp_path, [make_document(*doc) for doc in enumerate(texts)])
    )
    assert collect_multiset(
        pii_df.where("n_learned > 0"), "doc_id", "n_phone", "spans"
    ) == {(10, 0, "phone:12:20"): 1}
