"""Queries for preparing features and training, evaluating and applying the loan default model.

Each query that needs a model trains its own on the loans in ``data_dir``.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.risk import predicted_class
from loanrisk.ml import clusters, features, logistic, reasons, splits, validation
from loanrisk.ml.forest import DefaultModel
from loanrisk.operators.scaling import broadcast_if_small, repartition_small_scan
from loanrisk.plans import merging, modelling, promotion, rescoring
from loanrisk.queries.folder import load, get_table_path, train_and_save_model
from loanrisk.schema import FEATURES, LABEL, PROBABILITY
from loanrisk.session import new_scratch_path, create_small_dataframe
from loanrisk.sources.run_log import RunLog


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that have all seven features, with a binary risk label."""
    return features.build_training_examples(load(spark, data_dir, "loans"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled loans 80/20, preserving exact class proportions."""
    return splits.with_split(training_set(spark, data_dir)).select("id", LABEL, "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled loan a sample weight that balances the two classes."""
    examples = training_set(spark, data_dir).select("id", LABEL)
    return examples.withColumn(
        "weight", features.balanced_weight(features.class_sizes(examples))
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode loans and past scores as feature vectors, using an encoder fitted on the loans."""
    loans = features.filter_complete_loans(load(spark, data_dir, "loans"))
    loan_features, past_score_features = (
        df.select(
            F.lit(source).alias("source"), F.col(id_col).alias("source_id"), *FEATURES
        )
        for df, source, id_col in [
            (loans, "loans", "id"),
            (load(spark, data_dir, "past_scores"), "past_scores", "score_id"),
        ]
    )
    encoded = features.FeatureEncoder.fit(loans).transform(
        repartition_small_scan(loan_features.unionByName(past_score_features))
    )
    return encoded.select(
        "source", "source_id", vector_to_array(features.FEATURES_COL).alias("features")
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return its metrics on the 20% holdout set."""
    model_path = new_scratch_path(spark, "model")
    return modelling.train_model(
        spark, get_table_path(data_dir, "loans"), model_path
    ).report()


def predict_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's predicted class and default probability with its label and split."""
    model, examples = validation.fit_with_holdout(load(spark, data_dir, "loans"))
    return model.predict(examples).select(
        "id", LABEL, "split", PROBABILITY, predicted_class().alias("prediction")
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's default probability before and after saving and reloading the model."""
    model_path = new_scratch_path(spark, "model")
    trained_model, examples = modelling.train_model(
        spark, get_table_path(data_dir, "loans"), model_path
    )
    loaded_model = DefaultModel.load(spark, model_path)
    predictions_before = trained_model.predict(examples, "probability_before")
    tree_count = F.lit(loaded_model.forest.getNumTrees).alias("tree_count")
    return loaded_model.predict(predictions_before, "probability_after").select(
        "id", "probability_before", "probability_after", tree_count
    )


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the risk score and segment of each complete loan."""
    loans_path = get_table_path(data_dir, "loans")
    output_path = new_scratch_path(spark, "loan_risk_scores")
    return modelling.score_portfolio(
        spark, train_and_save_model(spark, data_dir), loans_path, output_path
    )


def rescore_changed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score table after applying all changes, rescoring only new and updated loans."""
    loans_path = get_table_path(data_dir, "loans")
    changes = load(spark, data_dir, "loan_changes")
    model_path = train_and_save_model(spark, data_dir)
    output_path = new_scratch_path(spark, "loan_risk_scores")
    return rescoring.rescore_changed_loans(
        spark, model_path, loans_path, changes, output_path
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest year's loans with the current, candidate and resulting serving models."""
    loans_path = new_scratch_path(spark, "loans")
    model_path = new_scratch_path(spark, "model")
    changes = load(spark, data_dir, "loan_changes")
    updated_loans = merging.merge_changes(
        spark, get_table_path(data_dir, "loans"), changes, loans_path
    )
    holdout_ids = broadcast_if_small(
        promotion.split_off_latest_year(updated_loans)[1].select("id")
    )
    train_df = training_set(spark, data_dir).join(holdout_ids, "id", "left_anti")
    DefaultModel.fit(train_df).save(spark, model_path)

    run_log = RunLog(spark, new_scratch_path(spark, "run_logs"))
    result = promotion.retrain_and_promote(spark, loans_path, model_path, run_log)
    predictions = DefaultModel.load(spark, model_path).predict(
        result.held_out, "served_probability"
    )
    return predictions.withColumn("promoted", F.lit(result.promoted)).select(
        "id",
        LABEL,
        promotion.CURRENT,
        promotion.CANDIDATE,
        "promoted",
        "served_probability",
    )


def portfolio_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each grade becomes high-risk under higher rates and lower incomes."""
    return modelling.run_stress_test(
        spark, train_and_save_model(spark, data_dir), get_table_path(data_dir, "loans")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's seven features by importance."""
    model = validation.fit_with_holdout(load(spark, data_dir, "loans")).model
    ranked = [
        (*item, position)
        for position, item in enumerate(model.feature_importances(), 1)
    ]
    return create_small_dataframe(
        spark, ranked, "feature string, importance double, position int"
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three top positive feature contributions, in score points, per high-risk loan."""
    loans = load(spark, data_dir, "loans")
    return reasons.high_score_reasons(validation.fit_with_holdout(loans).model, loans)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation for maximum tree depths of 4 and 8."""
    return validation.cross_validate(load(spark, data_dir, "loans"))


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on older loans and evaluate it on each month of the latest year."""
    return validation.validate_out_of_time(load(spark, data_dir, "loans"))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the odds ratios of a regularized logistic regression model of default."""
    return logistic.odds_ratios(training_set(spark, data_dir))


def borrower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to one of five clusters based on amount, rate and income."""
    return clusters.cluster_borrowers(load(spark, data_dir, "loans"))
