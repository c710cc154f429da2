"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled excerpts. Inference covers the full text of
each document in fixed-length byte windows and requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from loanlens.llm.arrow_batches import lengths_to_offsets, get_utf8_buffers
from loanlens.llm.byte_cnn import PADDING_ID, ByteCnn
from loanlens.llm.corpus import coalesce_empty
from loanlens.llm.familiarity import NgramProfile
from loanlens.operators.lookups import collect_bounded, create_local_df
from loanlens.session import ship_package

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.4  # low enough to accept a text split evenly between two known languages
MIN_FAMILIARITY = 0.35  # n-gram coverage, relative to that of the training texts
_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 32  # small enough for the activations to fit in the CPU cache
_IS_LETTER_BYTE = np.array(
    [bytes([b]).isalpha() or b >= 128 for b in range(PADDING_ID)] + [False]
)


@dataclass(frozen=True)
class TrainingSettings:
    """Network hyperparameters and training sample limits.

    Training uses at most ``texts_per_language`` excerpts of ``excerpt_chars`` characters for each
    of up to ``MAX_LANGUAGES`` languages. Increase ``filters`` and ``steps`` for many languages.
    """

    texts_per_language: int = 1_000
    excerpt_chars: int = 512
    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 42


def _sample_excerpts(
    labelled_df: DataFrame, settings: TrainingSettings
) -> dict[str, list[bytes]]:
    """Sample excerpts for each language deterministically, regardless of partitioning."""
    sample_size = settings.texts_per_language
    max_chars = settings.excerpt_chars
    hashed_df = labelled_df.where("lang IS NOT NULL").select(
        "lang", "text", xxhash64("doc_id", "text", lit(settings.seed)).alias("draw")
    )
    lang_counts = collect_bounded(
        hashed_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    # Downsample first to avoid ranking every row of a high-volume language.
    strides = [
        (lang, math.ceil(count / (2 * sample_size))) for lang, count in lang_counts
    ]
    strides = create_local_df(
        labelled_df.sparkSession, strides, "lang string, stride long"
    )
    candidates = hashed_df.join(broadcast(strides), "lang").where(
        "pmod(draw, stride) = 0"
    )
    num_starts = greatest(F.length("text") - max_chars, lit(0)) + 1
    excerpt = substring(
        "text", (pmod(xxhash64("draw"), num_starts) + 1).cast("int"), max_chars
    )
    candidates = candidates.select("lang", "draw", excerpt.alias("text")).where(
        col("text").rlike(_LETTER_PATTERN)
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = candidates.withColumn("place", row_number).where(
        col("place") <= sample_size
    )
    excerpts: dict[str, list[bytes]] = {}
    for lang, _, text in sorted(sample_df.drop("place").collect()):
        excerpts.setdefault(lang, []).append(text.encode())
    return excerpts


def _generate_training_batches(
    excerpts: list[list[bytes]], settings: TrainingSettings, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random crops. About half are short, to mimic short texts."""
    window_size = settings.window_bytes
    while True:
        labels = rng.integers(len(excerpts), size=settings.batch_size)
        windows = np.full((len(labels), window_size), PADDING_ID)
        for window, label, (rand_text, rand_start, rand_length) in zip(
            windows, labels, rng.random((len(labels), 3))
        ):
            text = excerpts[label][int(rand_text * len(excerpts[label]))]
            length = min(len(text), window_size, 8 + int(rand_length * 2 * window_size))
            start = int(rand_start * (len(text) - length + 1))
            window[:length] = np.frombuffer(text, np.uint8, length, start)
        yield windows, labels


@dataclass(frozen=True)
class LanguageModel:
    """Document-level language classifier.

    Probabilities are averaged over a text's windows, weighted by letter count. Ties are broken
    alphabetically. Texts that are null or contain no letters are labelled ``und`` with score 0, as
    is every text if the model had no training data.
    """

    languages: tuple[str, ...]
    network: ByteCnn | None
    window_bytes: int
    known: NgramProfile

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, skipping rows with a null language or no letters."""
        excerpts = _sample_excerpts(labelled_df, settings)
        network = None
        if excerpts:
            rng = np.random.default_rng(settings.seed)
            architecture = settings.widths, settings.filters, settings.embedding_size
            network = ByteCnn.random(len(excerpts), *architecture, rng)
            lr_schedule = np.linspace(
                settings.learning_rate, 0, settings.steps, endpoint=False
            )
            network.train(
                _generate_training_batches(list(excerpts.values()), settings, rng),
                lr_schedule,
            )
        profile = NgramProfile.of(
            [text for texts in excerpts.values() for text in texts]
        )
        return cls(tuple(excerpts), network, settings.window_bytes, profile)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its probability ``score`` for each row."""
        predictions = docs.select("doc_id", self._guess(docs).alias("guess"))
        return predictions.select("doc_id", "guess.lang_pred", "guess.score")

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float = MIN_SCORE,
        min_familiar: float = MIN_FAMILIARITY,
    ) -> DataFrame:
        """Filter to rows written in a known language, preserving all columns.

        The network always predicts one of its training languages, even for an unseen script or
        encoded data, so a text must meet both ``min_score`` and the n-gram coverage threshold
        ``min_familiar``. An untrained model only drops texts that contain no letters.
        """
        if self.network is None:
            return docs.where(col("text").rlike(_LETTER_PATTERN))

        @arrow_udf("boolean")
        def is_recognised(texts: pa.Array) -> pa.Array:
            has_coverage = (
                self.known.shares(texts) >= min_familiar * self.known.usual_share
            )
            is_confident = self._probabilities(texts).max(axis=1) >= min_score
            return pc.and_(
                pc.match_substring_regex(texts, _LETTER_PATTERN),
                has_coverage & is_confident,
            )

        ship_package(docs.sparkSession)
        return docs.where(is_recognised(coalesce_empty("text")))

    def _guess(self, docs: DataFrame) -> Column:
        if self.network is None:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            probabilities = self._probabilities(texts)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            language = pa.array(self.languages).take(probabilities.argmax(axis=1))
            fields = [
                pc.if_else(has_letter, language, UNDETERMINED),
                pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
            ]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        ship_package(docs.sparkSession)
        return predict_language(coalesce_empty("text"))

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = get_utf8_buffers(texts)
        window_size = self.window_bytes
        window_counts = -(-np.diff(offsets) // window_size)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[text_indices]
            + (
                np.arange(len(text_indices))
                - lengths_to_offsets(window_counts)[text_indices]
            )
            * window_size
        )
        weighted_sums = np.full((len(texts), len(self.languages)), 1e-12)
        for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            positions = starts[batch, None] + np.arange(window_size)
            windows = data.take(positions, mode="clip").astype(np.intp)
            windows[positions >= offsets[text_indices[batch] + 1, None]] = PADDING_ID
            letter_counts = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
            np.add.at(
                weighted_sums,
                text_indices[batch],
                self.network.probabilities(windows) * letter_counts,
            )
        return weighted_sums / weighted_sums.sum(axis=1, keepdims=True)
