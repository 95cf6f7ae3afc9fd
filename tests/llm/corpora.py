"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from sessionveil.llm.pretokens import model_path

WORD_TOKENIZER = model_path("word_bpe_49k.json")
BYTE_TOKENIZER = model_path("byte_bpe_50k.json")
SENTENCEPIECE_MODEL = model_path("piece_bpe_32k.model")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    " leading and trailing ",
    "runs   of    spaces" + " " * 37 + "end  ",
    "no\u00a0break em\u2003 next\x85 wide\u3000 x\x1c y",
    "É e\u0301 \u0301 ΟΔΟΣ İ 日本語 \U0001f600\U0001f600 ß",
    "it's 'tis we'll 'S 3.14 1,000 #*$%&|<>",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "line\nline\n\nline \n \nline\n \n",
    "nul\x00byte a\u2581 b",
    "x" * 3_000,
    "ha " * 300,
]


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def random_words(seed, count, vocabulary=5_000):
    """Return ``count`` random words. Lists from different seeds rarely share a trigram."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_sentence(seed, count):
    return " ".join(random_words(seed, count))


def create_docs_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with their index as ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def add_conflicting_columns(df, *names):
    """Add columns set to 'mine' whose names may collide with an operator's internal columns."""
    column_names = dict.fromkeys(
        ["row", "result", "version", "_salt", "a.b", "with `tick`", *names]
    )
    return df.select("*", *(lit("mine").alias(name) for name in column_names))


def read_arrow_table(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet")


def run_duckdb_query(folder, sql):
    """Run a DuckDB query against the documents table in ``folder`` and return an Arrow table."""
    return (
        duckdb.connect()
        .register("documents", read_arrow_table(folder))
        .sql(sql)
        .to_arrow_table()
    )
