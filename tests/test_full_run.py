"""End-to-end CLI tests on the smallest dataset."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pytest import approx

from loanlens import cli
from loanlens.sources.tables import read_table


def test_query_accepts_economics_options_only_if_supported(spark, tiny_dir, tmp_path):
    economics_args = ["--margin", "1", "--loss-given-default", "0"]
    command = [
        "query",
        "capacity_curve_by_method",
        tiny_dir,
        "--output",
        f"{tmp_path}/curve",
    ]
    assert cli.main([*command, *economics_args]) == 0
    for row in spark.read.parquet(f"{tmp_path}/curve").collect():
        assert row.normalized_value_per_approved == approx(1 - row.approved_bad_rate)
    assert cli.main(["query", "label_balance", tiny_dir, *economics_args]) == 1


def test_calibrating_external_scores_fails_if_output_exists(tiny_dir, tmp_path):
    command = [
        "calibrate",
        f"{tiny_dir}/model_scores.parquet",
        str(tmp_path),
        "--margin",
        "0.1",
    ]
    assert [cli.main(command), cli.main(command)] == [0, 1]
