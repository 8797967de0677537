"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import duckdb
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mu ra ri ho".split(),
    "or": "or el and ish est ung ber old ern ald ick omp".split(),
    "žé": "žé šo čů ňa řy dě vý lá pí zů bé só".split(),
}


def prose(seed, words=120, lang="ka"):
    """Generate text in a synthetic language with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3, 4), k=words)
    tokens = ("".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths)
    return " ".join(word + rng.choice([""] * 9 + [".", ","]) for word in tokens)


def replace_random_words(text, fraction, seed=0, lang="ka"):
    """Return the text with the given fraction of its words replaced at random."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), round(fraction * len(words))):
        words[index] = prose(rng.random(), 1, lang)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "12 345 ?!",
    "İSTANBUL Kelvin ẞ ΟΔΟΣ é   \U0001f600 中文\x00nul",
    "x" * 70_000,
    prose("long", 70_000),
]


def documents(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    rows = [
        (doc_id, text, lang, "web", 0)
        for doc_id, (text, lang) in enumerate(zip(texts, langs))
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"])


def make_edge_case_rows():
    """Return rows with edge-case texts, nulls in each column, a duplicate row and a duplicate text."""
    rows = [
        (doc_id, text, "ka", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = (100, prose("again"), None, None, None)
    return [
        *rows,
        duplicate,
        duplicate,
        (101, *duplicate[1:]),
        (None, prose("no id"), "ka", "b", 0),
    ]


def make_edge_case_documents(spark, *conflicting_columns):
    """Return the edge-case DataFrame with extra columns set to ``kept`` to test name collisions."""
    docs = spark.createDataFrame(make_edge_case_rows(), SCHEMAS["documents"])
    return docs.withColumns(
        {name: F.lit("kept") for name in ("row", "key", "a.b", *conflicting_columns)}
    )


def run_sql(data_dir, query, **tables):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()
