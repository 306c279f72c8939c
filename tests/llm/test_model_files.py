"""Tests that models round-trip exactly through save and load."""

import numpy as np
import pytest

from shelfwatch.llm import model_files
from shelfwatch.llm.katz import fit_katz_model, score_texts
from shelfwatch.llm.language import BUCKETS, LanguageModel, design_codewords
from shelfwatch.llm.toxicity import ToxicityModel
from shelfwatch.llm.whitening import WhiteningModel
from tests.conftest import Stopped
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_text


def make_toxicity_model(features):
    return ToxicityModel(
        np.array(features, np.uint64), np.arange(len(features)) / 3, -7.1, 0.01
    )


@pytest.mark.parametrize("languages", [[], ["el"], ["de", "el", "en"]])
def test_language_model_round_trip(spark, tmp_path, languages):
    rng = np.random.default_rng(0)
    codewords = design_codewords(len(languages))
    weights = rng.random((codewords.shape[1], BUCKETS), np.float32)
    model = LanguageModel(languages, codewords, rng.random(codewords.shape), weights)
    model_files.save_language_model(spark, model, str(tmp_path))
    np.testing.assert_equal(
        model_files.load_language_model(spark, str(tmp_path)), model
    )


@pytest.mark.parametrize("features", [[], [3, 1 << 62, (1 << 64) - 1]])
def test_toxicity_model_round_trip(spark, tmp_path, features):
    model_files.save_toxicity_model(spark, make_toxicity_model(features), str(tmp_path))
    np.testing.assert_equal(
        model_files.load_toxicity_model(spark, str(tmp_path)),
        make_toxicity_model(features),
    )


@pytest.mark.parametrize("components", [0, 2])
def test_whitening_model_round_trip(spark, tmp_path, components):
    rng = np.random.default_rng(0)
    model = WhiteningModel(
        7, [1 << 70, -3, 0], rng.random(components), rng.random((components, 3)), 1 / 3
    )
    model_files.save_whitening(spark, model, 64, str(tmp_path))
    np.testing.assert_equal(
        model_files.load_whitening(spark, str(tmp_path)), (model, 64)
    )


def test_loaded_katz_model_scores_match_with_different_shuffle_partitions(
    spark, tmp_path
):
    texts = [*(random_text(40, seed, 60) for seed in range(20)), *EDGE_CASE_TEXTS]
    model = fit_katz_model(make_corpus(spark, texts[::2]))
    model_files.save_katz_model(spark, model, str(tmp_path))
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    scores = score_texts(
        make_corpus(new_session, texts),
        model_files.load_katz_model(new_session, str(tmp_path)),
    )
    assert sorted(scores.collect()) == sorted(
        score_texts(make_corpus(spark, texts), model).collect()
    )


def test_rejects_overwrite_and_wrong_model_type(spark, tmp_path):
    model_files.save_toxicity_model(spark, make_toxicity_model([1]), str(tmp_path))
    with pytest.raises(FileExistsError):
        model_files.save_toxicity_model(spark, make_toxicity_model([2]), str(tmp_path))
    with pytest.raises(ValueError, match="no complete language model"):
        model_files.load_language_model(spark, str(tmp_path))


def test_load_fails_after_interrupted_save(spark, tmp_path, stop_before_write):
    stop_before_write(model_files.MANIFEST)
    with pytest.raises(Stopped):
        model_files.save_toxicity_model(spark, make_toxicity_model([1]), str(tmp_path))
    with pytest.raises(ValueError, match="no complete toxicity model"):
        model_files.load_toxicity_model(spark, str(tmp_path))
