"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one, and all but the last preserve their input
columns. Every stage processes texts of any length without truncation, returns an empty result for
empty input, and accepts extra columns with any name. The stages share executors and Python workers,
so those that run Python code configure the session to use small Arrow batches.

If a run is interrupted, rerunning the same command resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from loanlens.llm.arrow_batches import configure_small_batches
from loanlens.llm.exact_dedup import drop_exact_duplicates
from loanlens.llm.language_id import LanguageModel
from loanlens.llm.packing import tokenize_and_chunk, pack_chunks
from loanlens.llm.pii import mask_pii
from loanlens.llm.queries import PACKING_END_ID, TOKENIZER_FILE, is_held_out
from loanlens.llm.simhash import drop_near_duplicates
from loanlens.llm.stages import run_stages
from loanlens.llm.tokenization import get_tokenizer_path
from loanlens.session import build_session, new_scratch_folder
from loanlens.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled rows and drop texts with no recognised language.

    This drops null and empty texts, unknown scripts and encoded data. Duplicate rows and rows with
    a null id are classified independently. If there are no labels, any text with a letter is kept.
    """
    configure_small_batches(spark)
    return LanguageModel.fit(docs.where(~is_held_out())).keep_recognised(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and null ids sort lowest. Identical rows are reduced to one.
    """
    configure_small_batches(spark)
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Null and empty texts form one cluster. Only one row is kept even if the smallest id is tied.
    """
    configure_small_batches(spark)
    return drop_near_duplicates(docs)


def mask_private_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, and recompute ``n_chars`` if present.

    All rows are kept, including duplicates, and null text stays null.
    """
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a packed sequence and its token ids.

    Null or empty text yields only the end token, and long text is split into chunks. Duplicate rows
    are packed once per occurrence. Input columns other than the id and the text are ignored.
    """
    configure_small_batches(spark)
    chunks_df = tokenize_and_chunk(
        docs, get_tokenizer_path(TOKENIZER_FILE), PACKING_END_ID
    )
    packed_df = pack_chunks(chunks_df.withColumn("ids_crc32", crc32("ids")))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_dedup", keep_one_near_copy),
    ("pii", mask_private_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to ``work_dir``.

    Rerunning with the same ``work_dir`` skips completed stages. It defaults to a new directory.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    work_dir = work_dir or new_scratch_folder(spark, "pipeline")
    return run_stages(spark, table_path(sf_dir, "documents"), stages, work_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work", help="folder for the stages' results; by default OUTPUT-stages"
    )
    arguments = parser.parse_args()
    work = arguments.work or f"{arguments.output.rstrip('/')}-stages"
    run(build_session(), arguments.data, work).write.parquet(arguments.output)
