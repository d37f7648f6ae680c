"""Small test corpora. All text is synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa

_FUNCTION_WORDS = "the of and to in is it for on as".split()


def make_documents_df(spark, docs, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, doc)) for doc in docs], schema)
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs_df):
    """Add columns that collide with internal column names, plus a map column and a dotted name."""
    names = "row rows shard digest salt standing size score spans copies repeat node n_words"
    extra_exprs = ["map(1, 2) AS document", "'x' AS `odd.name`"]
    return docs_df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in names.split()], *extra_exprs
    )


def words(seed, count):
    """Generate random words that are distinct with high probability."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 9))) for _ in range(count)
    ]


def prose(seed, count=120):
    """Generate sentences of random words and function words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else w
        for w in words(seed, count)
    ]
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def junk(seed, count=120):
    """Generate low-quality text by corrupting prose in one of four ways."""
    tokens = prose(seed, count).split()
    corrupted_texts = [
        " | ".join(word for word in tokens if len(word) > 3),
        " ".join(tokens).upper(),
        " ".join(word + "#$%"[i % 3] * 3 for i, word in enumerate(tokens)),
        " ".join(word for word in tokens[: count // 7] for _ in range(7)),
    ]
    return corrupted_texts[seed % 4]


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words in ``text`` with new random words."""
    rng, tokens = random.Random(seed), text.split()
    for i, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(f"edit {seed}", num_edits)
    ):
        tokens[i] = word
    return " ".join(tokens)


def make_edge_case_documents():
    """Return documents covering nulls, blanks, duplicates, ties, non-ASCII and very long text."""
    duplicate_text = prose(1)
    long_text = prose(2, 60_000)
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "One", "b"),
        (5, " oNE\n", "b"),
        (6, "Été 日本 \U0001f600 \x00 \x1c\x85 it's", ""),
        (-7, duplicate_text, "a"),
        (8, duplicate_text, "b"),
        (8, duplicate_text, "b"),
        (8, prose(3), None),
        (None, duplicate_text, "a"),
        (None, prose(4), None),
        (None, None, None),
        (9, prose(4), "c"),
        (2**62, long_text, "c"),
        (10, replace_random_words(long_text, 50, 0), "c"),
    ]


def pairs(docs):
    return [doc[:2] for doc in docs]
