"""Small synthetic corpora for tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.frames import create_local_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "id version node hash key start end digest vector label mask cell original row a.b".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate random lowercase words that are very unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 7)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, or from texts numbered from 0."""
    pairs = (
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    )
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in pairs]
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by their first column, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
