"""Train stage: fit a model on the stored training set and save it with its metrics and feature importances."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.columns import (
    MODEL_VERSION,
    PANEL_KEY,
    PROBABILITY,
    PRODUCT_LINE,
    SEASON,
    TARGET,
    TENANT,
)
from encore.errors import InsufficientHistoryError
from encore.model.boosting import fit_model
from encore.model.holdout import Holdout
from encore.model.importance import (
    importance_ranking,
    permutation_importance,
    top_importances,
)
from encore.model.projection import principal_components
from encore.model.renewal_model import RenewalModel
from encore.model.splits import FIT, TEST
from encore.model.tuning import candidate_settings, cross_validate
from encore.operators.cohorts import TRAIN
from encore.operators.joins import union_by_name
from encore.operators.metrics import (
    classification_metrics,
    unpivot_metrics,
    probability_auc,
    roc_curves,
    threshold_report,
    with_sample_counts,
)
from encore.parallel import run_concurrently
from encore.plans.features import read_feature_set, resolve_tenants
from encore.settings import BoostingParams, Settings
from encore.sources.scratch import materialize
from encore.sources.workspace import Workspace

log = logging.getLogger(__name__)

_MODELS_SCHEMA = "org_mnemonic string, product_line string, status string, test_season int, n_fit long, n_test long, test_auc double"


class Trainer:
    """Trains, evaluates and saves the models of one tenant and product line, using the stored training set."""

    def __init__(self, workspace: Workspace, settings: Settings, tenant: str):
        self.workspace = workspace
        self.settings = settings
        self.tenant = tenant
        self.holdout = Holdout(
            read_feature_set(workspace, settings, TRAIN, tenant), tenant
        )
        self.model_folder = workspace.model(settings.product_line, tenant)

    def train(self) -> None:
        """Fit the full and holdout models, write their metrics and the feature importances, and save one of them.

        The test season's importances, the PCA projection and the probability AUCs carry the saved model's version.
        """
        holdout = self.holdout.require_history()
        spark = self.workspace.spark
        boosting = self.tune()[0] if self.settings.trials else self.settings.boosting
        encoder = holdout.encoder
        version = F.lit(self.model_folder.next_number()).alias(MODEL_VERSION)

        def store_versioned(report: str, rows: DataFrame) -> DataFrame:
            return self._store(report, rows.select(version, "*"))

        def materialize_predictions(
            evaluation: str, model: RenewalModel, rows: DataFrame
        ) -> DataFrame:
            scored_df = model.predict(rows).select(
                TENANT, F.lit(evaluation).alias("evaluation"), PROBABILITY, TARGET
            )
            return materialize(scored_df, "judged")

        def train_full_model() -> tuple[RenewalModel, DataFrame]:
            model = fit_model(holdout.rows, encoder, boosting)
            return model, materialize_predictions("model_eval", model, holdout.rows)

        def train_holdout_model() -> tuple[RenewalModel, DataFrame]:
            model = holdout.fit(boosting)
            report_jobs = [
                lambda: materialize_predictions("test_eval", model, holdout.test_rows),
                lambda: self.store_importances(model),
                lambda: store_versioned(
                    "test_importances", self.test_importances(model)
                ),
            ]
            scored_test_df, _, importances_df = run_concurrently(spark, report_jobs)
            if self.settings.diagnostics:
                self.store_plot_tables(scored_test_df, importances_df)
            return model, scored_test_df

        jobs = [
            train_full_model,
            train_holdout_model,
            lambda: store_versioned("projection", self.projection()),
        ]
        (full_model, scored_train_df), (holdout_model, scored_test_df), _ = (
            run_concurrently(spark, jobs)
        )
        scored_df = union_by_name([scored_train_df, scored_test_df])
        selected_model = full_model if self.settings.save_full_model else holdout_model
        # The trees are converted to Spark's format on the driver, so the executors can compute metrics concurrently.
        final_jobs = [
            lambda: store_versioned(
                "probability_auc", probability_auc(scored_df, ["evaluation"])
            ),
            lambda: self.store_metrics(scored_df),
            lambda: selected_model.trees,
        ]
        _, metrics_df, _ = run_concurrently(spark, final_jobs)
        selected_model.save(self.model_folder)
        self.workspace.metric_history(self.settings.product_line).replace(
            metrics_df.select(version, "*")
        )

    def train_held_out(self, boosting: BoostingParams | None = None) -> RenewalModel:
        """Fit and save only the holdout model, which is sufficient for scoring."""
        model = self.holdout.fit(boosting or self.settings.boosting)
        model.save(self.model_folder)
        return model

    def tune(self) -> tuple[BoostingParams, DataFrame]:
        """Cross-validate ``settings.trials`` hyperparameter sets and return the best set and all stored trials."""
        candidates = candidate_settings(self.settings.trials, self.settings.boosting)
        trials_df = self._store(
            "trials",
            cross_validate(
                self.holdout, candidates, timeout=self.settings.tuning_timeout
            ),
        )
        return candidates[trials_df.filter("is_best").first().trial - 1], trials_df

    def store_metrics(self, scored_df: DataFrame) -> DataFrame:
        """Evaluate the full model in-sample ('model_eval') and the holdout model on the test season ('test_eval').

        Writes the 'evaluation' report, with the confusion matrices, and the 'metrics' report, with values named like
        'test_eval_auc'. Returns the latter.
        """
        evaluation_df = self._store(
            "evaluation", classification_metrics(scored_df, ["evaluation"])
        )
        metrics_df = unpivot_metrics(
            with_sample_counts(evaluation_df), ["evaluation", "n_rows", "positives"]
        )
        metric_name = F.concat_ws("_", "evaluation", "metric").alias("metric")
        test_season = F.lit(self.holdout.test_season).alias("test_season")
        return self._store(
            "metrics",
            metrics_df.select(metric_name, test_season, "n_rows", "positives", "value"),
        )

    def store_importances(self, model: RenewalModel) -> DataFrame:
        """Rank features by permutation importance on the full training set and write the ranking."""
        importances_df = permutation_importance(
            model, self.holdout.rows, seed=self.settings.boosting.seed
        )
        return self._store("importances", importance_ranking(importances_df))

    def store_plot_tables(self, scored_test_df: DataFrame, repeats: DataFrame) -> None:
        """Write the test season's ROC curves, threshold report and top importances for diagnostic plots."""
        self._store("roc_curves", roc_curves(scored_test_df, [TENANT]))
        self._store("thresholds", threshold_report(scored_test_df, [TENANT]))
        self._store("top_importances", top_importances(repeats))

    def test_importances(self, model: RenewalModel) -> DataFrame:
        """Return the permutation importances on the test season, per feature and repeat."""
        return permutation_importance(
            model, self.holdout.test_rows, seed=self.settings.boosting.seed
        )

    def projection(self) -> DataFrame:
        """Project the fit and test rows onto the first two principal components of the fit rows."""
        holdout = self.holdout
        if holdout.n_fit < 2:
            raise InsufficientHistoryError(
                f"tenant {self.tenant} has too few fit rows to find components in"
            )
        split = F.when(F.col(SEASON) == holdout.test_season, TEST).otherwise(FIT)
        fit_and_test_df = holdout.rows.filter(F.col(SEASON) <= holdout.test_season)
        projected_df = principal_components(
            fit_and_test_df, holdout.fit_rows, holdout.encoder
        )
        return projected_df.select(
            *PANEL_KEY, split.alias("holdout_role"), TARGET, "pc1", "pc2"
        )

    def _store(self, report: str, rows: DataFrame) -> DataFrame:
        """Overwrite the tenant's partition of a report with ``rows`` and return the stored rows."""
        table = self.workspace.report(self.settings.product_line, report)
        table.replace(
            rows.drop(TENANT).select(F.lit(self.tenant).alias(TENANT), "*"),
            covering=[self.tenant],
        )
        return table.read([self.tenant])


def run_train_stage(workspace: Workspace, settings: Settings = Settings()) -> DataFrame:
    """Train the selected tenants' models and return each tenant's in-sample and test evaluations.

    Insufficient history raises an error if the tenant was explicitly requested. Otherwise the tenant is skipped.
    """

    def train_tenant(tenant: str) -> str | None:
        trainer = Trainer(workspace, settings, tenant)
        if settings.tenants is None and trainer.holdout.shortfall:
            log.warning("skipping tenant %s: %s", tenant, trainer.holdout.shortfall)
            return None
        trainer.train()
        return tenant

    results = run_concurrently(
        workspace.spark,
        [
            partial(train_tenant, tenant)
            for tenant in resolve_tenants(workspace, settings)
        ],
    )
    trained_tenants = [tenant for tenant in results if tenant is not None]
    if not trained_tenants:
        raise InsufficientHistoryError(
            f"no tenant has enough {settings.product_line} history to train on"
        )
    return workspace.report(settings.product_line, "evaluation").read(trained_tenants)


def metric_history(workspace: Workspace, settings: Settings) -> DataFrame:
    """Return the selected tenants' metrics for every training run, each with its value from the previous run."""
    previous_value = F.lag("value").over(
        Window.partitionBy(TENANT, "metric").orderBy(MODEL_VERSION)
    )
    history_df = workspace.metric_history(settings.product_line).read(settings.tenants)
    return history_df.select(
        TENANT,
        F.lit(settings.product_line).alias(PRODUCT_LINE),
        *history_df.drop(TENANT, "value").columns,
        F.col("value").alias("metric_value"),
        previous_value.alias("previous_value"),
    )


def diagnostics_summary(
    workspace: Workspace, product_line: str, tenant: str
) -> DataFrame:
    """Return one ``item_value`` per feature, projection axis and AUC from the tenant's latest training run."""

    def read_report(report: str) -> DataFrame:
        return workspace.report(product_line, report).read([tenant])

    coordinates_df = read_report("projection").unpivot(
        ["holdout_role"], ["pc1", "pc2"], "axis", "coordinate"
    )
    by_axis = coordinates_df.groupBy(F.concat_ws("_", "holdout_role", "axis"))
    artifacts = {
        "test_importance": read_report("test_importances")
        .groupBy("feature")
        .agg(F.count("*"), F.avg("importance")),
        "projection": by_axis.agg(F.count("*"), F.stddev_samp("coordinate")),
        "probability_auc": read_report("probability_auc").selectExpr(
            "evaluation", "positives + negatives", "auc"
        ),
    }
    columns = "artifact", "item", "n_rows", "item_value"
    return union_by_name(
        df.select(F.lit(artifact), "*").toDF(*columns)
        for artifact, df in artifacts.items()
    )


def train_held_out_models(
    workspace: Workspace,
    settings: Settings,
    tenants: Sequence[str],
    product_lines: Sequence[str],
) -> DataFrame:
    """Save a holdout model per tenant and product line with enough history, and return every pair's status."""

    def train_model(tenant: str, product_line: str) -> tuple:
        trainer = Trainer(
            workspace, replace(settings, product_line=product_line), tenant
        )
        holdout = trainer.holdout
        status = "skipped"
        auc = None
        if not holdout.shortfall:
            scored_df = trainer.train_held_out().predict(holdout.test_rows)
            status = "trained"
            auc = probability_auc(scored_df, [TENANT]).first().auc
        return (
            tenant,
            product_line,
            status,
            holdout.test_season,
            holdout.n_fit,
            holdout.n_test,
            auc,
        )

    jobs = [
        partial(train_model, tenant, product_line)
        for tenant in tenants
        for product_line in product_lines
    ]
    return workspace.spark.createDataFrame(
        run_concurrently(workspace.spark, jobs), _MODELS_SCHEMA
    )
