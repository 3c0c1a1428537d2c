"""Propensity models for deal win probability and lead engagement probability."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.functions.times import timestamp_lit
from leadloom.operators.combine import lookup
from leadloom.session import materialize
from leadloom.sources.reports import new_version_name, write_report

# Number of feature hashing buckets, fixed so that the model size does not grow with the data.
NUM_FEATURES = 2**14
# Inverse variance of the Gaussian prior on each coefficient; it shrinks the weights of rare categories towards zero.
PRIOR_PRECISION = 6.0


def score_deals(opportunities: DataFrame, train_before: date, folder: str) -> DataFrame:
    """Predict each enriched opportunity's win probability, training on deals closed before `train_before`.

    Only attributes known while a deal is open are used. The model and its test metrics are saved to `folder`.
    """
    label = first_match(
        [(F.col("deal_stage") == "Won", 1), (F.col("deal_stage") == "Lost", 0)]
    )
    split = first_match(
        [
            (label.isNull(), "open"),
            (F.col("close_date") < F.lit(train_before), "train"),
        ],
        "test",
    )
    features = [
        "sales_agent",
        "manager",
        "regional_office",
        "product",
        "product_series",
        "sector",
        "office_location",
        _log_bucket("employees").alias("company_size"),
        _log_bucket("sales_price").alias("price_class"),
    ]
    dataset = opportunities.select(
        "opportunity_id", split.alias("data_split"), label.alias("label"), *features
    )
    return _train_and_score(dataset, dataset.columns[3:], "win_probability", folder)


def score_leads(
    stitched_leads: DataFrame,
    opportunities: DataFrame,
    accounts: DataFrame,
    train_before: date,
    test_before: date,
    folder: str,
) -> DataFrame:
    """Predict each lead's engagement probability from the features known when it was created.

    Leads created on or after `test_before` are pending: their engagement window is still open, so they have no label.
    """
    created_at = F.col("lead_created_at")
    has_account = F.col("account").isNotNull()
    split = first_match(
        [
            (created_at < timestamp_lit(train_before), "train"),
            (created_at < timestamp_lit(test_before), "test"),
        ],
        "pending",
    )
    label = F.when(split != "pending", F.col("opportunity_id").isNotNull().cast("int"))
    features = [
        "utm_source",
        "match_type",
        has_account.alias("has_account"),
        _log_bucket("employees").alias("company_size"),
        F.log1p("earlier_deals").alias("earlier_deals"),
    ]
    dataset = (
        with_earlier_deals(stitched_leads, opportunities)
        .join(accounts.select("account", "employees"), "account", "left")
        .select("lead_id", split.alias("data_split"), label.alias("label"), *features)
    )
    return _train_and_score(
        dataset, dataset.columns[3:], "engagement_probability", folder
    )


def with_earlier_deals(leads: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add `earlier_deals`: the number of the account's opportunities engaged before the lead's creation date.

    Pre-aggregating limits the window to one row per account and day, however many leads and deals the account has.
    """
    leads = leads.withColumn("day", F.col("lead_created_at").cast("date"))
    daily_counts = (
        opportunities.selectExpr("account", "engage_date as day", "1 as deals")
        .unionByName(leads.selectExpr("account", "day", "0 as deals"))
        .dropna()
        .groupBy("account", "day")
        .agg(F.sum("deals").alias("deals"))
    )
    prior_deal_count = F.sum("deals").over(
        Window.partitionBy("account").orderBy("day")
    ) - F.col("deals")
    cumulative_counts = daily_counts.select(
        "account", "day", prior_deal_count.alias("earlier_deals")
    )
    return (
        lookup(leads, cumulative_counts, ["account", "day"])
        .fillna(0, ["earlier_deals"])
        .drop("day")
    )


def _log_bucket(col_name: str) -> Column:
    return F.floor(F.log(col_name)).cast("string")


def _train_and_score(
    dataset: DataFrame, feature_cols: Sequence[str], probability_col: str, folder: str
) -> DataFrame:
    """Fit a logistic regression on the 'train' split, save it, and score all rows with the saved model."""
    spark = dataset.sparkSession
    dataset = materialize(dataset)
    passthrough_cols = dataset.drop(*feature_cols).columns
    is_train = F.col("data_split") == "train"
    train_count, positive_count = (
        dataset.filter(is_train)
        .agg(F.count("*"), F.count_if(F.col("label") == 1))
        .first()
    )
    if positive_count in (0, train_count):
        write_report(
            spark, f"{folder}/quality", {"model": None, "train_rows": train_count}
        )
        return dataset.select(*passthrough_cols, F.lit(0.5).alias(probability_col))

    featurized = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=NUM_FEATURES
    ).transform(dataset)
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / train_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model_path = f"{folder}/model/{new_version_name()}"
    estimator.fit(featurized.filter(is_train)).save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(featurized)
    scored = predictions.select(
        *passthrough_cols, vector_to_array("probability")[1].alias(probability_col)
    )
    test_metrics = _evaluate_model(
        scored.filter("data_split = 'test'"), probability_col
    )
    write_report(
        spark,
        f"{folder}/quality",
        {"model": model_path, "train_rows": train_count, **test_metrics},
    )
    return scored


def _evaluate_model(test_predictions: DataFrame, probability_col: str) -> dict:
    stats = test_predictions.agg(
        F.count("*").alias("test_rows"),
        F.avg("label").alias("positive_share"),
        F.avg(probability_col).alias("mean_probability"),
    ).first()
    has_both_labels = stats.test_rows > 0 and 0 < stats.positive_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return {
        **stats.asDict(),
        "area_under_roc": (
            evaluator.evaluate(test_predictions) if has_both_labels else None
        ),
    }
