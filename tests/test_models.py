"""Test that models beat their baselines on held-out data, avoid data leakage, and reload."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    table,
    collect_values,
)
from wastetrail.facts import AMOUNT, CLASS, SECTOR, SUBSTANCE, YEAR
from wastetrail.models import (
    jobs,
    profiles,
    retired_class,
    structure,
    transfer_amount,
    transfer_class,
)
from wastetrail.models.bayes import PRIOR_ROWS, CountClassifier
from wastetrail.models.common import load_pipeline
from wastetrail.sources.inputs import read_input

CASE = ["country", SUBSTANCE, SECTOR]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def named_facts(spark, data_dir):
    return read_input(spark, data_dir, "transfer_facts").dropna().toArrow().to_pandas()


def make_facts(spark, *rows):
    row_dicts = [dict(zip((YEAR, SUBSTANCE, CLASS, AMOUNT), row)) for row in rows]
    return table(
        spark,
        "transfer_facts",
        row_dicts,
        country="USA",
        **{SECTOR: "sector", AMOUNT: 1.0},
    )


def test_merged_classifier_follows_bayes_rule_after_reload(spark, workspace):
    train_rows = [("x", "p", "a"), ("x", "q", "a"), ("y", "q", "a"), (None, "q", "b")]
    df = create_df(spark, "f string, g string, label string", train_rows)
    partial_models = [
        CountClassifier.fit(df.where(df.g == g), ["f", "g"], "label") for g in "pq"
    ]
    partial_models[0].plus(partial_models[1]).save(workspace.table("model"))
    model = CountClassifier.load(workspace.table("model"))

    test_df = create_df(
        spark, "f string, g string", [("x", "q"), (None, "new"), ("new", "new")]
    )
    for *values, probabilities in model.with_probabilities(test_df).collect():
        scores = {"a": 0.75, "b": 0.25}
        for label, prior in list(scores.items()):
            for index, value in enumerate(values):
                count = sum(
                    row[index] == value and row[2] == label for row in train_rows
                )
                scores[label] *= (count + PRIOR_ROWS * prior) / prior
        assert probabilities == pytest.approx(
            {k: v / sum(scores.values()) for k, v in scores.items()}
        )


def test_frequent_feature_cross_outweighs_individual_features(spark):
    train_rows = [(f, g, "same" if f == g else "different") for f in "xy" for g in "xy"]
    df = create_df(spark, "f string, g string, label string", train_rows)
    model = CountClassifier.fit(
        df, ["f+g", "f", "g"], "label", weight=F.lit(9 * PRIOR_ROWS)
    )
    for row in model.with_probabilities(df).collect():
        assert row.probabilities[row.label] == pytest.approx(0.95)


def test_class_model_beats_majority_class_baseline(
    spark, data_dir, workspace, named_facts
):
    scored = (
        jobs.transfer_class_model(spark, data_dir, workspace.root).toArrow().to_pandas()
    )
    training, test = (rows for _, rows in named_facts.groupby(named_facts[YEAR] > 2016))
    assert len(scored) == test.groupby(CASE).ngroups * training[CLASS].nunique()
    assert scored.test_records.sum() == len(test)
    assert np.allclose(scored.groupby(CASE).probability.sum(), 1)
    accuracy = scored.loc[
        scored.groupby(CASE).probability.idxmax()
    ].test_records.sum() / len(test)
    baseline = (test[CLASS] == training[CLASS].mode()[0]).mean()
    assert accuracy >= baseline + 0.05
    cases = scored.groupby(CASE)
    confidence = np.average(cases.probability.max(), weights=cases.test_records.sum())
    assert confidence == pytest.approx(accuracy, abs=0.05)
    report = workspace.read(f"{transfer_class.MODEL}_report")
    assert_same_rows(collect_rows(report), [(len(test), accuracy, baseline)])


def test_retrained_models_beat_majority_class_baseline(
    spark, data_dir, workspace, named_facts
):
    scored = (
        jobs.annual_model_retraining(spark, data_dir, workspace.root)
        .toArrow()
        .to_pandas()
    )
    report = collect_rows(workspace.read(f"{transfer_class.MODEL}_yearly_report"))
    assert [row[0] for row in report] == [2017, 2018, 2019]
    for year, record_count, accuracy, _, baseline in report:
        rows = scored[scored[YEAR] == year]
        assert record_count == rows.records.sum() == (named_facts[YEAR] == year).sum()
        assert accuracy == pytest.approx(
            rows[rows.fresh_class == rows[CLASS]].records.sum() / record_count
        )
        assert accuracy >= baseline + 0.05
        assert (rows.fresh_class == rows.stale_class).all() == (year == 2017)
        model = CountClassifier.load(workspace.table(f"{transfer_class.MODEL}_{year}"))
        training = named_facts[named_facts[YEAR] < year]
        assert model.priors == pytest.approx(
            dict(training[CLASS].value_counts(normalize=True))
        )


def test_amount_model_beats_mean_baseline(spark, data_dir, workspace, named_facts):
    scored = jobs.transfer_amount_model(spark, data_dir, workspace.root)
    positive = named_facts[named_facts[AMOUNT] > 0]
    training, test = (rows for _, rows in positive.groupby(positive[YEAR] > 2016))
    joined = test.merge(scored.toArrow().to_pandas(), on=[*CASE, CLASS])
    rmse = np.sqrt(((np.log(joined[AMOUNT]) - joined.predicted_ln_kg) ** 2).mean())
    baseline = np.sqrt(
        ((np.log(test[AMOUNT]) - np.log(training[AMOUNT]).mean()) ** 2).mean()
    )
    assert len(joined) == len(test) and rmse <= 0.85 * baseline
    report = workspace.read(f"{transfer_amount.MODEL}_report")
    assert_same_rows(collect_rows(report), [(len(test), rmse, baseline)])
    model = load_pipeline(workspace, transfer_amount.MODEL)
    rescored = model.transform(scored.drop("predicted_ln_kg"))
    assert_same_rows(collect_rows(rescored, *scored.columns), collect_rows(scored))


def test_legacy_class_model_beats_majority_class_baseline(spark, data_dir, workspace):
    scored = (
        jobs.legacy_class_model(spark, data_dir, workspace.root).toArrow().to_pandas()
    )
    imputed, test = (rows for _, rows in scored.groupby("role"))
    assert scored.line_id.is_unique and scored.predicted_class.notna().all()
    assert imputed.true_class.isna().all()
    ((record_count, accuracy, baseline),) = collect_rows(
        workspace.read(f"{retired_class.MODEL_NAME}_report")
    )
    assert record_count == len(test)
    assert accuracy == pytest.approx((test.true_class == test.predicted_class).mean())
    assert accuracy >= baseline + 0.05


def test_structure_model_beats_mean_share_baseline(spark, data_dir, workspace):
    scored = (
        jobs.structure_scenario_model(spark, data_dir, workspace.root)
        .toArrow()
        .to_pandas()
    )
    unlabelled, test, training = (rows for _, rows in scored.groupby("role"))
    assert unlabelled.observed_share.isna().all()
    assert np.allclose(scored.groupby("cas_number").predicted_share.sum(), 1)
    means = training.groupby("generic_transfer_class_id").observed_share.mean()
    baseline = (
        (test.observed_share - test.generic_transfer_class_id.map(means)).abs().mean()
    )
    mae = (test.observed_share - test.predicted_share).abs().mean()
    assert mae <= 0.9 * baseline
    report = workspace.read(f"{structure.MODEL}_report")
    assert_same_rows(collect_rows(report), [(test.cas_number.nunique(), mae, baseline)])
    unseen = create_df(spark, "smiles string", [("",), ("[Xe]",)])
    model = load_pipeline(workspace, structure.MODEL)
    for row in structure.with_predicted_shares(unseen, model).collect():
        assert sum(row.predicted.values()) == pytest.approx(1)


def test_substances_are_assigned_to_nearest_centroid(spark, data_dir, workspace):
    clustered = (
        jobs.substance_profile_clusters(spark, data_dir, workspace.root)
        .toArrow()
        .to_pandas()
    )
    facts = (
        read_input(spark, data_dir, "transfer_facts").where(F.col(AMOUNT) > 0).toArrow()
    )
    masses = facts.to_pandas().pivot_table(
        AMOUNT, SUBSTANCE, CLASS, "sum", fill_value=0
    )
    assert sorted(clustered[SUBSTANCE]) == sorted(masses.index)
    shares = masses.div(masses.sum(axis=1), axis=0).loc[clustered[SUBSTANCE]]
    centroids = shares.groupby(clustered.cluster_no.to_numpy()).mean()
    distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.isclose(clustered.distance, distances.min(axis=1)).mean() >= 0.98
    assert (clustered.distance**2).sum() <= 0.55 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()
    assert workspace.read(profiles.TABLE).count() == len(centroids) <= 8


def test_held_out_labels_do_not_leak_into_predictions(spark, workspace):
    training = [(2000, "a", "Landfill", 1.0), (2016, "b", "Recycling", 50.0)]

    def get_predictions(test_class, test_amount):
        class_facts = make_facts(
            spark, *training, (2017, "a", test_class), (2017, "new", test_class)
        )
        amount_facts = make_facts(
            spark, *training, (2017, "new", "unseen class", test_amount)
        )
        return (
            collect_rows(
                transfer_class.train_and_test(class_facts, workspace).drop(
                    "test_records"
                )
            ),
            collect_rows(transfer_amount.train_and_test(amount_facts, workspace)),
        )

    assert get_predictions("Landfill", 1.0) == get_predictions("Storage", 1e6)


def test_empty_training_set_yields_no_predictions(spark, workspace):
    facts = make_facts(spark, (2017, "a", "Landfill"), (2018, "a", "Storage"))
    assert collect_rows(transfer_class.train_and_test(facts, workspace)) == []
    amounts = transfer_amount.train_and_test(facts, workspace)
    assert collect_values(amounts, "predicted_ln_kg") == [None, None]
    retrained = transfer_class.retrain_yearly(facts, workspace)
    assert collect_rows(retrained, YEAR, "fresh_class", "stale_class") == [
        (2017, None, None),
        (2018, "Landfill", None),
    ]


@pytest.mark.parametrize(
    ("second", "shares"), [("1-11-2", [0.5, 0.5]), ("1-11-9", [0.0, 1.0])]
)
def test_shares_are_constant_with_fewer_than_two_training_classes(
    spark, workspace, second, shares
):
    chemicals = create_df(
        spark, "cas_number string, smiles string", [("1-11-1", "C"), (second, "N")]
    )
    reported = [("1-11-1", "M1"), (second, "M2")]
    records = create_df(
        spark, "cas_number string, generic_transfer_class_id string", reported
    )
    predicted = structure.train_and_predict(chemicals, records, workspace)
    assert [row[-1] for row in collect_rows(predicted)] == shares * 2


def test_identical_profiles_share_a_cluster(spark, workspace):
    masses = [
        (1, "a", "Landfill", 1.0),
        (1, "b", "Landfill", 9.0),
        (1, "c", "Storage", 1.0),
    ]
    facts = make_facts(spark, *masses)
    a, b, c = collect_rows(profiles.cluster_substances(facts, workspace))
    assert a[2] == b[2] != c[2] and a[3] == b[3] == c[3] == 0


def test_models_beat_baselines_on_validation_split_of_training_years(
    spark, data_dir, workspace
):
    facts = read_input(spark, data_dir, "transfer_facts").where(F.col(YEAR) < 2017)
    records = read_input(spark, data_dir, "staged_records").where(F.col(YEAR) < 2012)
    transfer_class.train_and_test(facts, workspace, first_test_year=2014)
    transfer_amount.train_and_test(facts, workspace, first_test_year=2014)
    retired_class.train_and_impute(records, workspace, first_test_year=2008)
    for model_name in (transfer_class.MODEL, retired_class.MODEL_NAME):
        report = workspace.read(f"{model_name}_report").first()
        assert report.accuracy >= report.baseline_accuracy + 0.05
    report = workspace.read(f"{transfer_amount.MODEL}_report").first()
    assert report.error <= 0.9 * report.baseline_error
