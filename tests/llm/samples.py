"""Small sample corpora with edge-case rows, and reference tokenizers."""

import base64
import random
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import tiktoken
from tokenizers import Tokenizer

from loanlens.llm.byte_bpe import SPLIT_PATTERN
from loanlens.llm.queries import TOKEN_RANKS_FILE, TOKENIZER_FILE
from loanlens.llm.tokenization import get_tokenizer_path
from loanlens.operators.lookups import create_local_df

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = """
    score guess ids block length row offset sequence_id span first row_key salt digest locator
    _metadata kept group_size fingerprint root words stratum spans start
""".split()


def generate_text(seed, num_words):
    """Generate random sentences that are unique to the seed."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(2, 8)))
        + rng.choices([" ", ". ", ".\n"], [17, 2, 1])[0]
        for _ in range(num_words)
    )


# Synthetic edge-case rows.
EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\v\f "),
    (1004, "12345 ... !!!"),
    (1005, "One"),
    (1006, "one"),
    (1007, "É two"),
    (1008, "é two"),
    (1009, "it's  we'll \n\n x   y\x1c z\x85 　 <|endoftext|> 😀 日本語 \x00 ﻿end "),
    (1010, generate_text(1, 30_000)),
    (1011, "a" * 20_000),
    (1012, generate_text(2, 80)),
    (1012, generate_text(2, 80)),
    (1013, generate_text(3, 60)),
    (1013, generate_text(4, 60)),
    (None, generate_text(5, 70)),
    (None, generate_text(3, 60)),
    (None, None),
    (-5, generate_text(6, 90)),
    (2**40, generate_text(6, 90)),
]


def make_documents_df(spark, rows, partitions=3):
    """Create a partitioned (doc_id, text) DataFrame with extra columns to expose name collisions."""
    docs_df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.selectExpr("*", *[f"'extra' AS {name}" for name in CLASHING_COLUMNS])


def load_sample_rows(data_dir):
    """Return the (doc_id, text) rows of the documents table, followed by the edge-case rows."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return [*zip(*table.to_pydict().values()), *EDGE_CASE_ROWS]


@cache
def _load_reference_tokenizer():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text):
    """Encode the full text with the ``tokenizers`` library and return its token IDs."""
    return _load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def rank_encoding():
    """Build the reference tiktoken encoding from the token ranks file."""
    lines = map(
        bytes.split,
        Path(get_tokenizer_path(TOKEN_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def run_corpus_sql(sql, data_dir):
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
