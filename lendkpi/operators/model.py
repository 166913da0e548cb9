"""NPA propensity: the chance that a live loan is NPA, learned with Spark ML.

Features are the loan's product, customer segment and geography (one-hot,
unseen or null values in their own slot), its yearly rate, the log of its
disbursed amount and its DPD bucket (nulls imputed by the median).  A
logistic regression is fit on a seeded, key-hashed split of the live
current loans and every loan is scored; training is a distributed tree aggregate, so
no data passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkpi.functions.exprs import is_live, is_npa
from lendkpi.operators.versions import LOAN_KEY, current_loans

CATEGORICAL = ("product_type", "customer_segment", "geography")
NUMERIC = ("interest_rate", "log_disbursed", "dpd_bucket")


def model_frame(loans: DataFrame) -> DataFrame:
    """Live current loans with the label and raw feature columns."""
    cur = current_loans(loans).where(is_live("status"))
    return cur.select(
        *LOAN_KEY,
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.col("interest_rate").cast("double").alias("interest_rate"),
        F.log1p(F.greatest(F.col("disbursed_amount").cast("double"), F.lit(0.0))).alias("log_disbursed"),
        F.col("dpd_bucket").cast("double").alias("dpd_bucket"),
        is_npa("status").cast("double").alias("label"),
    )


def propensity_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    imp = Imputer(inputCols=list(NUMERIC), outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    vec = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[idx, enc, imp, vec, lr])


def fit_propensity(frame: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; return the model and all rows tagged with their split.

    The split comes from a hash of the loan key and the seed, mapped to
    [0, 1), so a row keeps its split however often the frame is recomputed.
    """
    u = F.xxhash64(*LOAN_KEY, F.lit(seed)).bitwiseAND(0x7FFFFFFF) / float(2**31)
    tagged = frame.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))
    train = tagged.where(F.col("split") == "train").persist()
    try:
        return propensity_pipeline().fit(train), tagged
    finally:
        train.unpersist()


def score(model: PipelineModel, tagged: DataFrame) -> DataFrame:
    scored = model.transform(tagged)
    return scored.select(
        *LOAN_KEY,
        "split",
        F.col("label").cast("boolean").alias("is_npa"),
        vector_to_array("probability")[1].alias("npa_probability"),
    )


def held_out_auc(scored: DataFrame) -> float:
    test = scored.where(F.col("split") == "test").select(
        F.col("is_npa").cast("double").alias("label"), F.col("npa_probability").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)


def npa_propensity(loans: DataFrame) -> DataFrame:
    """Score every live current loan: loan key, split, is_npa, npa_probability."""
    model, tagged = fit_propensity(model_frame(loans))
    return score(model, tagged)
