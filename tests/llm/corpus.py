"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from taskfolio.crosscheck import get_duckdb_sql
from tests.support import make_df

SYLLABLES = "an ber cho da el fi gor hu is ka lé mo nu or pa qui ro su tä vo".split()

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    address class_id count digest first group ids item label lane length node offset place rest row
    score sequence_id shard slot spans start
""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1], k=num_words)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + sep for sep in separators
    ]
    return "".join(words).strip()


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "word"),
    (5, generate_text(60, seed=5)),
    (5, generate_text(60, seed=5)),
    (None, generate_text(60, seed=6)),
    (None, None),
    (-7, "日本語 🙂 e\u0301 \x00 İ"),
    (2**62, generate_text(40_000, seed=8)),
]


def documents(spark, rows) -> DataFrame:
    return make_df(spark, "doc_id long, text string", list(rows))


def make_edge_case_documents(spark) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with a null ``lang`` and conflicting column names."""
    extra_columns = {name: lit("x") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {"lang": lit(None).cast("string"), **extra_columns}
    )


def read_texts(corpus_dir) -> dict[int, str]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_reference_sql(corpus_dir, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against a corpus directory."""
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(get_duckdb_sql(query_name)).to_arrow_table()


def held_out_positive_rates(
    scores_df: DataFrame, corpus_dir, label_col: str
) -> dict[int, float]:
    """Return the fraction of held-out documents predicted positive for each true label."""
    labels_df = scores_df.sparkSession.read.parquet(f"{corpus_dir}/labels.parquet")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    return dict(held_out_df.groupBy(label_col).avg("predicted").collect())
