"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stakeline.llm.tokenizer import get_tokenizer_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing tion ly wh".split(),
    "de": "sch ung keit ein ch ver ge be pf tz ö ü ä ß".split(),
    "fr": "eau oi ment que é è ê ç aux ier elle tre la ou".split(),
    "ru": "ко ни ра то ст ов ен ль ся пр жи щу ый ая".split(),
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key doc copies copy row_hash size stratum block draw content position fingerprint first host failed kept found "
    "score value kind start end ids toxic held_out n_tokens n_bytes _position _salt _range "
    "row whole spans stop term part item"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "two\twords\n",
    "12345 !!! ???",
    "no\u00a0break\u2003em\u0085next\x1cfile",
    "İstanbul ΣΊΣΥΦΟΣ Straße e\u0301 J\u030c. 😀😀 東京タワー \x00 end",
    "<|endoftext|> <|ENDOFTEXT|> it's<|startoftext|>Done. DÉJÀ, vu!?",
    "# a * b $ c % d & e | f < g > h",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def load_reference_encoder(tokenizer_name):
    """Return a function that encodes text to token IDs with a single call to the tokenizer's own library."""
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=get_tokenizer_path(tokenizer_name)
        ).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_text(seed, n_words, language="en"):
    """Generate newline-separated sentences of synthetic words with a skewed frequency distribution."""
    vocab_rng = random.Random(language)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(SYLLABLES[language], k=vocab_rng.randint(1, 3)))
        for _ in range(400)
    ]
    words = text_rng.choices(
        vocabulary, [1 / (rank + 3) for rank in range(400)], k=n_words
    )
    return (
        "".join(word + text_rng.choice([" "] * 10 + [", ", ".\n"]) for word in words)
        .strip()
        .capitalize()
    )


def make_document(doc_id, text, lang="en", source="web"):
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_corpus():
    """Build typical documents plus nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    languages = list(SYLLABLES)
    sources = ["web", "web", "books", "Éditions", "code", None]
    docs = [
        make_document(
            n,
            generate_text(n, 25 + n * 7 % 90, languages[n % 4]),
            languages[n % 4],
            sources[n % 6],
        )
        for n in range(60)
    ]
    docs += [
        make_document(100 + n, text, None, sources[n % 6])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [
        make_document(200, generate_text(200, 30_000), source="books"),
        make_document(2**62 + 1, generate_text(201, 40)),
    ]
    docs += [
        make_document(-5, docs[3]["text"], "ru"),
        make_document(202, docs[4]["text"].replace(" ", " \t")),
    ]
    docs += [
        docs[7],
        docs[7],
        make_document(8, generate_text(203, 30)),
        make_document(None, generate_text(204, 30)),
    ]
    docs += [
        make_document(None, docs[0]["text"]),
        make_document(None, None, None, None),
        make_document(None, None, None, None),
    ]
    return docs


def to_arrow_table(docs):
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(docs, pa.schema(column_types))
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(docs), pa.string()))
    return table


def create_documents_df(spark, docs, partitions=3):
    return spark.createDataFrame(to_arrow_table(docs)).coalesce(partitions)


def write_corpus(output_dir, docs, labels=()):
    pq.write_table(to_arrow_table(docs), output_dir / "documents.parquet")
    label_rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), output_dir / "labels.parquet"
    )
    return str(output_dir)


def collect_multiset(df, *columns):
    """Collect all or selected columns into a Counter of row tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
