"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """a b anchor bucket bytes component_id copies count digest gram host ids item_id kept
    lot order others path perplexity place query_id rank row rule score section spans start terms
    token verdict weight word words""".split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, texts):
    """Build documents keyed by index in `texts`, plus rows and columns that must have no effect."""
    rows = [(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    if rows:
        rows += [rows[0], (0, None, None), (None, texts[0], None)]
    docs = make_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    return with_conflicting_columns(docs.repartition(3))


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
