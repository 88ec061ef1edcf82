"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sirengrid.llm.queries import get_reference_sql
from sirengrid.runtime import create_small_dataframe
from tests.support import assert_same_rows

SYLLABLES = {
    "north": "th er on an ing ed st wh ly ble".split(),
    "south": "ción ña ue ll os ado rr mente ez ga".split(),
    "east": "sch ung keit ü ß ein ach pf tz ver".split(),
    "far": "ко ни ра ст ов ый же ла ть ще".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row words places score kept n_rows hub low high verdict matches removed digest host "
    "template part entry spans sha1 payload count first rank cell group id _salt _once _row _id"
).split()


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows, adding columns with conflicting names."""
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def assert_matches_corpus_reference(
    result: DataFrame, name: str, data_dir: str
) -> None:
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = conn.sql(get_reference_sql(name))
    assert_same_rows(result.select(expected.columns), expected.fetchall())
