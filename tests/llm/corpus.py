"""Small test corpora. All texts and vectors are synthetic."""

import random

import numpy as np
import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row node cell size rows count score label ranges cut copies ids split first".split(),
    "a.b",
    "two words",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS\n",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ́x 漢字 かな 🙂🙂",
    "no break em\u0085next\x1cfile\x00nul",
    "it's we'LL 've !!!'s 12345 3.14",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "a  b   c \n d\n\n e ",
    "x" * 5000,
]


def generate_text(seed, n_words, vocab_size=2000):
    """Generate words of one to three syllables, skewed toward the start of the vocabulary."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo an el ir on ul".split()

    def make_word(index):
        return syllables[index % 13] + (make_word(index // 13) if index >= 13 else "")

    return " ".join(make_word(int(vocab_size ** rng.random())) for _ in range(n_words))


def _create_df(spark, rows, schema):
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, plus conflicting columns."""
    return _create_df(spark, rows, DOCUMENTS)


def embeddings(spark, rows):
    return _create_df(spark, rows, EMBEDDINGS)


def edge_case_rows():
    """Return all edge-case texts, a very long text, duplicate rows, a duplicate id and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS, 1000), (1100, generate_text("long", 250_000))]
    dup_text = generate_text("twice", 80)
    other_text = generate_text("other", 80)
    return rows + [
        (1101, dup_text),
        (1101, dup_text),
        (1101, other_text),
        (None, dup_text),
        (None, None),
    ]


def invalid_vectors(first_id):
    vectors = [None, [1.0, None], [np.nan, 1.0], [np.inf, 1.0], [-np.inf]]
    return list(enumerate(vectors, first_id))


def brute_force_component_ids(ids, adjacency):
    """Return the smallest id in each row's connected component, given an adjacency matrix."""
    labels = np.arange(len(ids))
    for i, j in zip(*np.nonzero(adjacency)):
        labels[labels == labels[j]] = labels[i]
    return [
        min(
            (ids[j] for j in np.flatnonzero(labels == label) if ids[j] is not None),
            default=None,
        )
        for label in labels
    ]
