"""Logistic regression shared by the binary classification models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from forecourt.session import new_scratch_path


def train_and_score(
    train_df: DataFrame,
    df: DataFrame,
    label_col: str,
    score_col: str,
    reg_param: float = 1e-4,
) -> DataFrame:
    """Fit the boolean `label_col` on `features` and add its probability to `df` as `score_col`.

    If `train_df` does not contain both classes, no model is fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    num_examples, num_positives = train_df.agg(count("*"), count_if(label_col)).first()
    if num_positives in (0, num_examples):
        return df.withColumn(score_col, lit((num_positives + 1) / (num_examples + 2)))
    lr = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    model = lr.fit(
        train_df.select("features", col(label_col).cast("double").alias("label"))
    )
    # A newly fitted model references the session through its training summary, so it cannot always
    # be serialized to executors. Saving and reloading it drops the summary.
    model_path = new_scratch_path(train_df.sparkSession, score_col)
    model.save(model_path)
    probability = vector_to_array(col("probability"))[1].alias(score_col)
    return (
        LogisticRegressionModel.load(model_path)
        .transform(df)
        .select(*df.columns, probability)
    )
