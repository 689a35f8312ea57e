"""A fraud score learned from labelled card history with Spark ML.

Logistic regression on the standardised anonymised features and amount: training is
distributed (each iteration is one pass of partial gradient sums over the
partitions), scoring is a per-row expression, and the result is deterministic for a
given input.  Fraud is rare, so the classes are weighted to balance.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from paysift.schemas import CARD_FEATURES

FEATURES = CARD_FEATURES + ["Amount"]


def train_fraud_model(train: DataFrame, label: str = "Class", max_iter: int = 100, reg: float = 0.001):
    """Fit the scoring pipeline on labelled rows."""
    n = train.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).alias("pos")).first()
    pos = max(int(n["pos"] or 0), 1)
    neg = max(int(n["n"]) - pos, 1)
    weighted = train.withColumn("_w", F.when(F.col(label) == 1, F.lit(neg / pos)).otherwise(F.lit(1.0)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_w",
                           maxIter=max_iter, regParam=reg, elasticNetParam=0.0),
    ])
    return pipe.fit(weighted.withColumn("_label", F.col(label).cast("double")))


def score(model, rows: DataFrame) -> DataFrame:
    """Add fraud_probability in [0, 1] to rows carrying the feature columns."""
    out = model.transform(rows)
    return out.withColumn("fraud_probability", vector_to_array(F.col("probability"))[1])


def card_fraud_classifier(indexed_cards: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Train on rows whose row_index mod `holdout_every` is not 0, score the others."""
    is_holdout = F.pmod(F.col("row_index"), F.lit(holdout_every)) == 0
    cols = ["row_index", "Class"] + FEATURES
    data = indexed_cards.select(*cols)
    model = train_fraud_model(data.filter(~is_holdout))
    return score(model, data.filter(is_holdout)).select("row_index", F.col("Class").cast("int").alias("Class"),
                                                         "fraud_probability")
