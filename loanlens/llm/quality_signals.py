"""Document-level text quality signals, computed with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from loanlens.llm.corpus import coalesce_empty
from loanlens.llm.expressions import let, trim_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) for any text length.
    """
    last_offset = _WINDOW_WORDS - 1
    shifted_words = [
        trim_array(words, shift, last_offset - shift) for shift in range(_WINDOW_WORDS)
    ]
    ngrams = transform(
        arrays_zip(*shifted_words),
        # The hash only speeds up comparisons; collisions are resolved by comparing the words.
        lambda ngram, start: struct(
            F.hash(ngram).alias("hash"), ngram.alias("words"), start.alias("start")
        ),
    )

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        is_equal = (left["hash"] == right["hash"]) & (left["words"] == right["words"])
        return when(is_equal, array(left["start"], right["start"]))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        neighbours = trim_array(sorted_ngrams, last=1), trim_array(
            sorted_ngrams, first=1
        )
        starts = flatten(array_compact(zip_with(*neighbours, get_starts_if_equal)))
        positions = transform(
            array_distinct(starts), lambda start: sequence(start, start + last_offset)
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(ngrams), count_covered_words)


def compute_quality_signals(
    docs_df: DataFrame, stratum: Column | str = "lang"
) -> DataFrame:
    """Return ``doc_id``, ``stratum`` and counts per row. Null or blank texts have 0 words."""
    text, words = col("text"), col("words")
    stratum = col(stratum) if isinstance(stratum, str) else stratum
    texts_df = docs_df.select(
        "doc_id", stratum.alias("stratum"), coalesce_empty("text").alias("text")
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": count_duplicate_lines(text),
        "n_repeat_words": count_repeated_words(words),
        "n_lines": size(split(text, "\n")),
    }
    return texts_df.withColumn(
        "words", regexp_extract_all(text, lit(WORD_PATTERN), 0)
    ).select(
        "doc_id",
        "stratum",
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )
