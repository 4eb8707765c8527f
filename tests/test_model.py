"""Model tests on a synthetic panel with a known signal, checked against NumPy and brute-force references."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from encore.columns import IDENTITY, INDEX, LABEL, PANEL_KEY, SEASON, TENANT
from encore.errors import InsufficientHistoryError, MissingInputError
from encore.model import importance, splits
from encore.model.boosting import early_stop, fit_model, compute_loss_curve
from encore.model.encoding import MISSING, DesignEncoder
from encore.model.holdout import Holdout
from encore.model.projection import principal_components
from encore.model.reasons import low_score_reasons
from encore.model.renewal_model import RenewalModel
from encore.model.tree_paths import compute_permuted_margins
from encore.model.tuning import candidate_settings, cross_validate
from encore.operators.metrics import classification_metrics, probability_auc
from encore.settings import BoostingParams
from encore.sources.scratch import materialize
from tests.compare import collect_sorted, new_session

DISTANCE_FEATURE = "freq_distance_from_average_purchase_freq"
NUMERIC_FEATURES = ("attendance", "gift", "noise", "constant", DISTANCE_FEATURE)
FAST_BOOSTING = BoostingParams(max_trees=12, patience=3, learning_rate=0.3, max_depth=3)


def generate_synthetic_panel(
    customers=600, seasons=range(2019, 2025), periods=12
) -> pd.DataFrame:
    """Generate a panel where renewal odds rise with attendance and for one gender, and fall if gift is null (not 0)."""
    rng = np.random.default_rng(0)
    pdf = pd.MultiIndex.from_product(
        [range(customers), seasons], names=[IDENTITY, SEASON]
    ).to_frame(index=False)
    pdf[[TENANT, "constant"]] = "HALL", 7.0
    pdf["attendance"], pdf["noise"] = rng.random((2, len(pdf)))
    pdf["gift"] = rng.choice([np.nan, 0.0, 50.0], len(pdf))
    pdf["gender"] = rng.choice(["F", "M", "f"], len(pdf))
    log_odds = 6 * pdf.attendance - 3 * pdf.gift.isna() + 1.5 * (pdf.gender == "M")
    pdf[LABEL] = rng.logistic(size=len(pdf)) < log_odds
    pdf = pdf.loc[pdf.index.repeat(periods)].reset_index(drop=True)
    pdf[INDEX] = pdf[DISTANCE_FEATURE] = pdf.index % periods
    return pdf.astype(
        {
            IDENTITY: str,
            SEASON: "int32",
            INDEX: "int32",
            LABEL: "int32",
            DISTANCE_FEATURE: float,
        }
    )


@pytest.fixture(scope="module")
def holdout(spark):
    panel_df = materialize(
        spark.createDataFrame(pa.Table.from_pandas(generate_synthetic_panel())),
        "planted",
    )
    synthetic_holdout = Holdout(panel_df, "HALL")
    synthetic_holdout.encoder = DesignEncoder.learn(
        panel_df, NUMERIC_FEATURES, ["gender"]
    )
    return synthetic_holdout


@pytest.fixture(scope="module")
def model(holdout):
    return holdout.fit(FAST_BOOSTING)


@pytest.fixture(scope="module")
def repeats(model, holdout):
    return materialize(
        importance.permutation_importance(model, holdout.test_rows), "repeats"
    )


def collect_feature_matrix(df, encoder) -> np.ndarray:
    return np.array(
        [row[0] for row in df.orderBy(*PANEL_KEY).select(encoder.values()).collect()]
    )


def predict_probabilities(spark, model, vectors: np.ndarray) -> np.ndarray:
    """Score encoded feature vectors with Spark. The last axis of ``vectors`` holds the features."""
    features_pdf = (
        pd.DataFrame(vectors.reshape(-1, vectors.shape[-1]))
        .add_prefix("x")
        .replace(MISSING, np.nan)
    )
    flagged_columns = [
        f"x{position}" for position in model.encoder.indicators().values()
    ]
    numeric_model = RenewalModel(
        DesignEncoder(numbers=list(features_pdf), flagged=flagged_columns), model.trees
    )
    scored_df = numeric_model.predict(
        materialize(
            spark.createDataFrame(pa.Table.from_pandas(features_pdf.reset_index())),
            "vectors",
        )
    )
    return (
        scored_df.orderBy("index")
        .select("probability")
        .toArrow()[0]
        .to_numpy()
        .reshape(vectors.shape[:-1])
    )


def test_encoder_drops_baseline_category_and_distinguishes_null_from_zero(spark):
    encoder = DesignEncoder({"gender": ["f", "M", ""]}, numbers=["gift"])
    df = spark.createDataFrame(
        [(None, ""), (0, "M"), (5, "f"), (5, "unseen")], "gift int, gender string"
    )
    assert encoder.feature_names() == ["gift", "gender=M", "gender=f"]
    encoded = [list(row.features) for row in encoder.transform(df).collect()]
    assert encoded == [[MISSING, 0, 0], [0, 1, 0], [5, 0, 1], [5, 0, 0]]


def test_model_learns_signal_and_recalls_minority_class(model, holdout):
    scored_df = model.predict(holdout.test_rows)
    metrics = classification_metrics(scored_df, [TENANT]).first()
    assert probability_auc(scored_df, [TENANT]).first().auc > 0.85
    assert metrics.tp + metrics.fn > 3 * (metrics.tn + metrics.fp)
    assert metrics.recall > 0.7 and metrics.tn / (metrics.tn + metrics.fp) > 0.7


def test_fit_is_independent_of_partitioning(model, holdout):
    refitted_model = fit_model(
        holdout.fit_rows.repartition(5, "noise"), holdout.encoder, FAST_BOOSTING
    )
    scored_df = refitted_model.predict(model.predict(holdout.test_rows), "again")
    assert (
        scored_df.agg(F.max(F.abs(F.col("again") - F.col("probability")))).first()[0]
        < 1e-9
    )


def test_reloaded_model_predicts_identically_including_unseen_categories_and_nulls(
    model, holdout, workspace
):
    folder = workspace.model("Broadway", "HALL")
    with pytest.raises(MissingInputError, match="train stage"):
        RenewalModel.load(folder)
    model.save(folder)
    folder.next_version("model").make_folder()
    loaded_model = RenewalModel.load(folder)

    unseen_values = {
        "gender": F.lit("unseen"),
        **dict.fromkeys(NUMERIC_FEATURES, F.lit(None).cast("double")),
    }
    df = holdout.test_rows.unionByName(holdout.test_rows.withColumns(unseen_values))
    scored_pdf = loaded_model.predict(model.predict(df), "reloaded").toPandas()
    assert loaded_model.encoder.feature_names() == model.encoder.feature_names()
    assert (
        scored_pdf.probability == scored_pdf.reloaded
    ).all() and scored_pdf.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "losses, expected",
    [
        ([3, 2, 1], (3, None)),
        ([3, 2, 2, 2, 0], (2, 4)),
        ([3, 4, 2, 5, 5], (3, 5)),
        ([1], (1, None)),
    ],
)
def test_patience_counts_from_the_earliest_best_loss(losses, expected):
    assert early_stop(losses, patience=2) == expected


def test_model_is_truncated_at_minimum_validation_loss(holdout):
    overfitting_params = BoostingParams(
        max_trees=40, patience=2, learning_rate=0.9, max_depth=5
    )
    curve = compute_loss_curve(holdout.fit_rows, holdout.encoder, overfitting_params)
    model = holdout.fit(overfitting_params)
    assert len(curve.train) == len(curve.validation) == curve.best_length + 2
    assert (
        model.trees.getNumTrees == curve.best_length == np.argmin(curve.validation) + 1
    )

    scored_pdf = (
        model.predict(holdout.fit_rows)
        .withColumn("held_back", splits.is_validation())
        .toPandas()
    )
    scored_pdf["loss"] = -np.log(
        np.where(
            scored_pdf[LABEL] == 1, scored_pdf.probability, 1 - scored_pdf.probability
        )
    )
    losses = (
        scored_pdf.groupby(["held_back", LABEL]).loss.mean().groupby("held_back").mean()
    )
    best_index = curve.best_length - 1
    assert [curve.train[best_index], curve.validation[best_index]] == pytest.approx(
        losses.tolist()
    )


def test_fit_matches_gbt_classifier_on_unbinned_rows(holdout):
    train_df = holdout.fit_rows.withColumn("attendance", F.round("attendance", 2))
    encoder = DesignEncoder.learn(
        train_df, ["attendance", "gift", DISTANCE_FEATURE], ["gender"]
    )
    fitted_model = fit_model(
        train_df, encoder, replace(FAST_BOOSTING, max_trees=3, validation_share=0)
    )

    positive_rate = train_df.agg(F.avg(LABEL)).first()[0]
    weighted_df = train_df.withColumn(
        "weight",
        F.when(F.col(LABEL) == 1, 0.5 / positive_rate).otherwise(
            0.5 / (1 - positive_rate)
        ),
    )
    gbt_params = {
        "maxIter": 3,
        "stepSize": 0.3,
        "maxDepth": 3,
        "maxBins": 255,
        "minInstancesPerNode": 20,
    }
    gbt_model = GBTClassifier(labelCol=LABEL, weightCol="weight", **gbt_params).fit(
        encoder.transform(weighted_df)
    )
    scored_pdf = fitted_model.predict(
        RenewalModel(encoder, gbt_model).predict(holdout.test_rows), "fitted"
    ).toPandas()
    np.testing.assert_allclose(scored_pdf.fitted, scored_pdf.probability)


def test_default_params_learn_narrow_threshold_rule_and_rare_missing_value(spark):
    pdf = generate_synthetic_panel(customers=250, seasons=[2019, 2020], periods=52)
    is_rare = (pdf[DISTANCE_FEATURE] <= 2) & (pdf[IDENTITY].astype(int) % 15 == 0)
    pdf["gift"] = np.where(is_rare, np.nan, pdf.noise * (pdf[DISTANCE_FEATURE] > 10))
    pdf[LABEL] = ((pdf[DISTANCE_FEATURE] <= 2) & ~is_rare).astype("int32")
    assert is_rare.mean() < 0.004

    panel_df = materialize(spark.createDataFrame(pa.Table.from_pandas(pdf)), "planted")
    scored_df = fit_model(
        panel_df, DesignEncoder.learn(panel_df, NUMERIC_FEATURES, ["gender"])
    ).predict(panel_df)
    assert (
        probability_auc(scored_df.withColumnRenamed(LABEL, "target"), [TENANT])
        .first()
        .auc
        > 0.99
    )
    (_, null_gift_score), (_, zero_gift_score) = collect_sorted(
        scored_df.where(F.col(DISTANCE_FEATURE) <= 2).groupBy("gift").avg("probability")
    )
    assert null_gift_score < 0.1 and zero_gift_score > 0.9


def test_high_cardinality_column_is_encoded_sparsely(spark):
    df = spark.range(12_000).select(
        F.lit(1.0).alias("gift"), F.col("id").cast("string").alias("note")
    )
    vector = (
        DesignEncoder.learn(df, ["gift"], ["note"])
        .transform(df.where("note = '7'"))
        .first()
        .features
    )
    assert (vector.size, len(vector.indices)) == (12_000, 2)


def test_small_tenant_uses_fallback_validation_customer_or_is_marked_unvalidated(
    holdout, workspace, caplog
):
    no_validation_df = materialize(
        holdout.fit_rows.where(~splits.is_validation()).where(f"int({IDENTITY}) < 12"),
        "tiny",
    )
    fallback_model = fit_model(no_validation_df, holdout.encoder, FAST_BOOSTING)
    assert fallback_model.validated and not caplog.records

    two_row_df = materialize(holdout.rows.dropDuplicates([LABEL]), "pair")
    fit_model(two_row_df, holdout.encoder, replace(FAST_BOOSTING, max_trees=2)).save(
        workspace.model("Broadway", "HALL")
    )
    assert "all 2 trees are kept" in caplog.text
    assert not RenewalModel.load(workspace.model("Broadway", "HALL")).validated


def test_fallback_validation_never_selects_the_only_customer_in_a_class(spark):
    data = [
        ("HALL", str(customer_id), int(customer_id > 0)) for customer_id in range(3)
    ]
    data = spark.createDataFrame(
        data, f"{TENANT} string, {IDENTITY} string, {LABEL} int"
    )
    assert {
        tuple(
            collect_sorted(
                data.where(splits.is_fallback_validation_customer(data, seed)), LABEL
            )
        )
        for seed in range(4)
    } == {((1,),)}


def test_results_are_independent_of_cores_partitions_and_batch_size(spark, monkeypatch):
    panel = pa.Table.from_pandas(
        generate_synthetic_panel(customers=30_000, seasons=range(2019, 2023), periods=1)
    )

    def compute_scores_and_importances(cores, batch_size):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        config = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
        }
        df = materialize(
            new_session(spark, config).createDataFrame(panel).repartition(cores),
            "planted",
        )
        fitted_model = fit_model(
            df,
            DesignEncoder.learn(df, NUMERIC_FEATURES, ["gender"]),
            replace(FAST_BOOSTING, max_trees=3),
        )
        scores = (
            fitted_model.predict(df)
            .orderBy(*PANEL_KEY)
            .select("probability")
            .toArrow()[0]
            .to_numpy()
        )
        return scores, collect_sorted(
            importance.permutation_importance(fitted_model, df)
        )

    two_core_results = compute_scores_and_importances(2, 1000)
    six_core_results = compute_scores_and_importances(6, 7777)
    np.testing.assert_allclose(two_core_results[0], six_core_results[0], atol=1e-9)
    assert two_core_results[1] == six_core_results[1]


def test_insufficient_history_raises_descriptive_errors(holdout):
    with pytest.raises(InsufficientHistoryError, match="no validation rows"):
        compute_loss_curve(
            holdout.fit_rows.where(~splits.is_validation()),
            holdout.encoder,
            FAST_BOOSTING,
        )
    with pytest.raises(InsufficientHistoryError, match="both renewals and lapses"):
        fit_model(
            holdout.fit_rows.where(f"{LABEL} = 1"), holdout.encoder, FAST_BOOSTING
        )
    with pytest.raises(InsufficientHistoryError, match="no test rows in season 2022"):
        Holdout(holdout.rows.where("season <> 2022"), "HALL").fit(FAST_BOOSTING)
    with pytest.raises(InsufficientHistoryError, match="no training rows"):
        Holdout(holdout.rows, "absent").fit(FAST_BOOSTING)


def test_model_fits_on_two_rows(holdout):
    two_row_df = materialize(holdout.rows.dropDuplicates([LABEL]), "pair")
    scored_df = fit_model(
        two_row_df, holdout.encoder, replace(FAST_BOOSTING, max_trees=2)
    ).predict(two_row_df)
    (_, lapsed_score), (_, renewed_score) = collect_sorted(
        scored_df, LABEL, "probability"
    )
    assert 0 < lapsed_score <= renewed_score < 1


def test_model_without_splits_has_zero_feature_importance(holdout):
    encoder = DesignEncoder({"gender": ["F"]}, ["constant"])
    constant_model = fit_model(
        holdout.fit_rows, encoder, replace(FAST_BOOSTING, max_trees=2)
    )
    assert collect_sorted(
        importance.permutation_importance(constant_model, holdout.test_rows, repeats=1),
        "importance",
    ) == [(0,)]


def test_permuted_margins_match_spark_predictions(spark, model, holdout):
    features = collect_feature_matrix(
        holdout.test_rows.where(f"{INDEX} = int({IDENTITY}) % 12"), model.encoder
    )
    permutations = np.stack(
        [np.random.default_rng(seed).permutation(len(features)) for seed in range(2)]
    )
    margins, permuted_margins = compute_permuted_margins(
        model.plain_trees(), features, permutations
    )

    permuted_features = np.where(
        np.eye(features.shape[1], dtype=bool),
        features[permutations][:, :, None, :],
        features[None, :, None, :],
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-2 * margins)), predict_probabilities(spark, model, features)
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-2 * permuted_margins)),
        predict_probabilities(spark, model, permuted_features),
    )


def test_signal_features_rank_highest_and_constant_has_zero_importance(
    repeats, model, holdout
):
    precision = (
        classification_metrics(model.predict(holdout.test_rows), [TENANT])
        .first()
        .precision
    )
    names = sorted(model.encoder.feature_names())
    assert collect_sorted(repeats, "feature", "repeat_index") == [
        (name, repeat) for name in names for repeat in range(5)
    ]
    assert set(collect_sorted(repeats, "baseline_precision")) == {(precision,)}
    assert set(collect_sorted(repeats.where("feature = 'constant'"), "importance")) == {
        (0,)
    }
    ranking = [
        name
        for _, name in collect_sorted(
            importance.importance_ranking(repeats), "importance_rank", "feature"
        )
    ]
    assert ranking[:2] == ["attendance", "gift"] and "constant" not in ranking


def test_importances_match_full_column_permutation(spark, repeats, model, holdout):
    features = collect_feature_matrix(holdout.test_rows, model.encoder)
    labels = holdout.test_rows.orderBy(*PANEL_KEY).select(LABEL).toPandas().to_numpy()
    permuted_rows = np.stack(
        [np.random.default_rng(seed).permutation(features) for seed in range(5)]
    )
    permuted_features = np.where(
        np.eye(features.shape[1], dtype=bool),
        permuted_rows[:, :, None, :],
        features[None, :, None, :],
    )
    predictions = predict_probabilities(spark, model, permuted_features) > 0.5
    expected = dict(
        zip(
            model.encoder.feature_names(),
            (predictions * labels).sum(axis=(0, 1)) / predictions.sum(axis=(0, 1)),
        )
    )
    assert dict(
        collect_sorted(repeats.groupBy("feature").avg("shuffled_precision"))
    ) == pytest.approx(expected, abs=0.005)


def test_importances_are_independent_of_partitioning(repeats, model, holdout):
    assert collect_sorted(
        importance.permutation_importance(model, holdout.test_rows.repartition(7))
    ) == collect_sorted(repeats)


def test_features_are_ranked_by_absolute_mean_importance_then_name(spark):
    values = {
        "b": [0.5, 0.25, 0.0, 0.125, 0.375],
        "a": [-0.25] * 5,
        "even": [0.5, -0.5, 0.0, 0.0, 0.0],
        "z": [0.0] * 5,
    }
    rows = [(name, value) for name in values for value in values[name]]
    importance_df = spark.createDataFrame(rows, "feature string, importance double")
    assert collect_sorted(importance.importance_ranking(importance_df)) == [
        ("a", -0.25, 0.25, 1),
        ("b", 0.25, 0.25, 2),
    ]
    assert collect_sorted(importance.top_importances(importance_df, 3))[1:] == [
        (2, "b", 0.25, 0, 0.125, 0.25, 0.375, 0.5),
        (3, "even", 0, -0.5, 0, 0, 0, 0.5),
    ]


def test_low_score_reasons_rank_features_by_gain_from_median_substitution(
    spark, model, holdout
):
    df = holdout.test_rows.where(f"{INDEX} = 3 AND int({IDENTITY}) < 41")
    names = model.encoder.feature_names()
    features = collect_feature_matrix(df, model.encoder)
    counterfactuals = np.where(
        np.eye(len(names) + 1, len(names), dtype=bool),
        np.median(features, axis=0),
        features[:, None, :],
    )

    expected = []
    for (customer,), (*counterfactual_scores, baseline) in zip(
        collect_sorted(df, IDENTITY),
        predict_probabilities(spark, model, counterfactuals),
    ):
        deltas = sorted(
            (round(baseline - score, 12), name)
            for name, score in zip(names, counterfactual_scores)
            if score > baseline
        )
        expected += [
            (customer, rank, name, pytest.approx(-delta))
            for rank, (delta, name) in enumerate(deltas[:2], 1)
        ]
    reasons_df = low_score_reasons(model, df, reasons=2)
    assert (
        expected
        and collect_sorted(
            reasons_df, IDENTITY, "reason_rank", "feature", "probability_lost"
        )
        == expected
    )
    assert low_score_reasons(model, df.limit(0)).isEmpty()


def test_projection_matches_numpy_svd_of_training_rows(holdout):
    train, test = (
        collect_feature_matrix(df, holdout.encoder)
        for df in (holdout.fit_rows, holdout.test_rows)
    )
    train[train == MISSING] = test[test == MISSING] = 0.65
    stddev = np.where(train.std(axis=0) > 0, train.std(axis=0, ddof=1), np.inf)
    components = np.linalg.svd(
        (train - train.mean(axis=0)) / stddev, full_matrices=False
    ).Vh[:2]
    expected = (test - train.mean(axis=0)) / stddev @ components.T

    projected_df = principal_components(
        holdout.test_rows, holdout.fit_rows, holdout.encoder
    )
    actual = projected_df.orderBy(*PANEL_KEY).select("pc1", "pc2").toPandas().to_numpy()
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )


def test_cross_validation_selects_best_params_and_respects_timeout(holdout):
    candidates = [
        BoostingParams(max_trees=1, max_depth=1),
        BoostingParams(max_trees=2, max_depth=3),
    ]
    trials = collect_sorted(
        cross_validate(holdout, candidates), "trial", "n_rows", "is_best", "cv_auc"
    )
    assert [trial[:3] for trial in trials] == [
        (1, holdout.n_fit, False),
        (2, holdout.n_fit, True),
    ]
    assert 0.6 < trials[0][3] < 0.8 < trials[1][3]
    assert collect_sorted(
        cross_validate(holdout, candidates, timeout=0), "trial", "is_best"
    ) == [(1, True)]


def test_candidates_start_with_base_params_and_span_the_grid():
    pairs = [(trial.max_depth, trial.learning_rate) for trial in candidate_settings(4)]
    assert pairs == [(5, 0.1), (2, 0.4), (2, 0.05), (6, 0.4)]
    assert candidate_settings(2, FAST_BOOSTING)[0] == FAST_BOOSTING
    assert len(set(candidate_settings(20))) == 20
    with pytest.raises(ValueError, match="from 1 to 20"):
        candidate_settings(21)


def test_sampling_is_deterministic_and_applies_only_to_large_tenants(spark):
    tenant = F.when(F.col("id") < 100_000, "small").otherwise("large")
    keys = tenant, (F.col("id") / 50).cast("int"), F.lit(2020), F.col("id") % 50
    panel_df = spark.range(200_001).select(*keys).toDF(*PANEL_KEY)

    def summarize_sample(df):
        return collect_sorted(
            splits.sample_for_importance(df)
            .groupBy(TENANT)
            .agg(F.count("*"), F.avg(INDEX))
        )

    (_, large_count, mean_index), (_, small_count, _) = summary = summarize_sample(
        panel_df
    )
    assert (small_count, large_count, mean_index) == (
        100_000,
        pytest.approx(60_000, abs=1000),
        pytest.approx(24.5, abs=0.2),
    )
    assert summarize_sample(panel_df.repartition(3)) == summary
