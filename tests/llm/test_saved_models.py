"""Test versioned model persistence, and that jobs can score with a saved model without labels."""

import numpy as np
import pytest

from metrolag.llm import jobs
from metrolag.llm.hashed_ngrams import NUM_BUCKETS
from metrolag.llm.pii import PiiModel
from metrolag.llm.quality_classifier import QualityClassifier
from metrolag.llm.saved_models import load_latest_model, save_model, load_or_fit_model
from tests.llm.corpus import make_dataframe, make_prose

OLDER = PiiModel({"form": 0.9}, [0.1, -2.0])
NEWER = PiiModel({"form": 0.8}, [1 / 3, 4.0])


def test_model_is_fitted_once_per_directory(spark, tmp_path):
    assert (
        load_or_fit_model(spark, str(tmp_path / "models"), PiiModel, lambda: OLDER)
        == OLDER
    )
    assert (
        load_or_fit_model(spark, str(tmp_path / "models"), PiiModel, lambda: NEWER)
        == OLDER
    )
    assert load_or_fit_model(spark, None, PiiModel, lambda: NEWER) == NEWER


def test_loads_latest_complete_version_of_model_type(spark, tmp_path):
    save_model(spark, str(tmp_path), OLDER)
    save_model(spark, str(tmp_path), NEWER)
    OLDER.save(spark, str(tmp_path / "PiiModel" / "9999-interrupted"))
    assert load_latest_model(spark, str(tmp_path), PiiModel) == NEWER
    assert load_latest_model(spark, str(tmp_path), QualityClassifier) is None


@pytest.mark.parametrize("share_used", [0, 0.1])
def test_saved_classifier_scores_documents_without_labels(spark, tmp_path, share_used):
    rng = np.random.default_rng(0)
    classifier = QualityClassifier(
        rng.normal(size=NUM_BUCKETS + 1) * (rng.random(NUM_BUCKETS + 1) < share_used)
    )
    save_model(spark, str(tmp_path / "models"), classifier)
    docs = make_dataframe(spark, [(n, make_prose(n)) for n in range(10)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scored_df = jobs.quality_classifier(spark, str(tmp_path), str(tmp_path / "models"))
    expected_df = classifier.score(docs)
    assert dict(scored_df.select("doc_id", "score").collect()) == dict(
        expected_df.select("doc_id", "score").collect()
    )
