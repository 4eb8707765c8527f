"""Tests for concurrent execution of training steps."""

from threading import Barrier

import pytest

from encore.model import boosting
from encore.plans import train
from encore.queries.common import build_feature_plan, build_trainer
from encore.settings import BoostingParams, Settings

SETTINGS = Settings(
    tenants=("OPAL",), frequency="Q", boosting=BoostingParams(max_trees=1, max_depth=1)
)


@pytest.fixture(scope="module")
def trainer(spark, data_dir):
    return build_trainer(build_feature_plan(spark, data_dir, SETTINGS))


def after(barrier: Barrier, func):
    """Wrap ``func`` so that it runs only after another thread has also reached the barrier."""

    def wrapper(*args, **kwargs):
        barrier.wait(timeout=60)
        return func(*args, **kwargs)

    return wrapper


def test_model_build_and_metrics_run_concurrently(trainer, monkeypatch):
    barrier = Barrier(2)
    version = trainer.model_folder.next_number()
    monkeypatch.setattr(boosting, "as_model", after(barrier, boosting.as_model))
    monkeypatch.setattr(
        train, "classification_metrics", after(barrier, train.classification_metrics)
    )
    trainer.train()
    assert (
        trainer.workspace.metric_history("Broadway")
        .read()
        .filter(f"model_version = {version}")
        .count()
        == 8
    )
