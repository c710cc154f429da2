"""Tests for byte-level CNN language identification: training, full-text inference and edge cases."""

import base64
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from loanlens.llm.byte_cnn import PADDING_ID, ByteCnn
from loanlens.llm.language_id import LanguageModel, TrainingSettings
from loanlens.llm.queries import document_languages
from loanlens.sources.tables import read_table
from tests.helpers import collect_by_key
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="module")
def labelled(spark, tiny_dir):
    return read_table(spark, tiny_dir, "documents")


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteCnn.random(3, (1, 3), 2, 2, rng)
    windows = rng.integers(4, size=(5, 9))
    labels = rng.integers(3, size=5)
    windows[0, 6:] = PADDING_ID
    for name in network.gradients(windows, labels):
        values = getattr(network, name).astype(float)
        setattr(
            network, name, values if values.any() else rng.normal(size=values.shape)
        )

    def compute_loss(name, delta):
        perturbed = replace(network, **{name: getattr(network, name) + delta})
        return -np.log(perturbed.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape) * (getattr(network, name) != 0)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy(spark, small_dir):
    labels_df = read_table(spark, small_dir, "documents").select("doc_id", "lang")
    rows = document_languages(spark, small_dir).join(labels_df, "doc_id").collect()
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == labels_df.count() and len(held_out_correct) > 200
    assert np.mean(held_out_correct) >= 0.98 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_prediction_uses_full_text_not_just_prefix(spark, labelled, model):
    longest_by_lang = {
        row.lang: row.text for row in labelled.orderBy("n_chars").collect()
    }
    mixed_text = longest_by_lang["en"][:2_000] + " " + longest_by_lang["de"] * 20
    assert (
        model.identify(make_documents_df(spark, [(1, mixed_text)])).first().lang_pred
        == "de"
    )


def reference_window_votes(model, text):
    """Average the class probabilities over windows, weighted by letter count, with naive loops."""
    network = model.network
    data = text.encode()
    votes = 0
    for start in range(0, len(data), 128):
        window = [*data[start : start + 128]]
        padded = window + [PADDING_ID] * 132
        patches = [
            np.concatenate(network.embedding[padded[pos : pos + 5]])
            for pos in range(128)
        ]
        pooled = (
            np.max([patch @ network.kernel for patch in patches], axis=0)
            + network.kernel_bias
        )
        exp_logits = np.exp(
            np.maximum(pooled, 0).astype(float) @ network.output + network.output_bias
        )
        votes += (
            exp_logits
            / exp_logits.sum()
            * sum(byte > 127 or chr(byte).isalpha() for byte in window)
        )
    return votes / votes.sum()


def test_predictions_match_reference_implementation(spark, labelled, model):
    texts = [
        row.text[: 9 + 7 * row.doc_id]
        for row in labelled.where("doc_id < 60").collect()
    ]
    texts = [f"é{first} {second}" for first, second in zip(texts, texts[1:])]
    for doc_id, language, score in model.identify(
        make_documents_df(spark, [*enumerate(texts)])
    ).collect():
        votes = reference_window_votes(model, texts[doc_id])
        assert language == model.languages[votes.argmax()]
        assert score == pytest.approx(votes.max(), abs=1e-4)


def test_tie_resolves_to_first_language(spark, model):
    zeroed_weights = {
        name: 0 * getattr(model.network, name) for name in ("output", "output_bias")
    }
    uniform_model = replace(model, network=replace(model.network, **zeroed_weights))
    assert uniform_model.identify(make_documents_df(spark, [(1, "words")])).first() == (
        1,
        "de",
        0.25,
    )


def test_drops_unseen_scripts_and_encoded_data_but_keeps_mixed_languages(
    spark, labelled, model
):
    longest_by_lang = {
        row.lang: row.text[:1_500] for row in labelled.orderBy("n_chars").collect()
    }
    known_texts = [
        f"{longest_by_lang['en']} {longest_by_lang['fr']}",
        longest_by_lang["de"],
        longest_by_lang["es"][:80],
    ]
    # Synthetic inputs: two unseen scripts, a repeated character and base64-encoded bytes.
    unknown_texts = [
        "Это текст на другом языке. " * 20,
        "これは日本語の文章です。" * 20,
        "a" * 2_000,
    ]
    unknown_texts.append(base64.b64encode(np.random.default_rng(0).bytes(900)).decode())
    recognised_df = model.keep_recognised(
        make_documents_df(spark, [*enumerate(known_texts + unknown_texts)])
    )
    assert sorted(row.doc_id for row in recognised_df.collect()) == [0, 1, 2]


def test_handles_edge_case_rows(spark, model):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    rows = model.identify(docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([1001, 1002, 1003, 1004, None], 0.0)
    recognised_df = model.keep_recognised(docs, min_familiar=0)
    assert recognised_df.columns == docs.columns and recognised_df.count() == sum(
        row.score >= 0.4 for row in rows
    )
    assert model.identify(docs.limit(0)).count() == 0


def test_predicts_undetermined_when_fit_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, "42")]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    untrained_model = LanguageModel.fit(docs)
    assert collect_by_key(untrained_model.identify(docs), "doc_id")[1] == (
        1,
        "und",
        0.0,
    )
    assert [row.doc_id for row in untrained_model.keep_recognised(docs).collect()] == [
        1
    ]


def test_training_sample_is_independent_of_partitioning(labelled):
    settings = TrainingSettings(texts_per_language=8, steps=5)
    model_a, model_b = (
        LanguageModel.fit(labelled.repartition(n), settings) for n in (1, 5)
    )
    assert model_a.languages == ("de", "en", "es", "fr")
    assert np.array_equal(model_a.network.kernel, model_b.network.kernel)
