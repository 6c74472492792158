"""Fraud classifier trained on resolved disputes.

Features use only the sale's own fields (payment method, price, quantity,
currency, hour of sale).  The pipeline is a Spark ML logistic regression, so
training and scoring are distributed and the model scores a stream row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.operators.scans import global_positions

FEATURES = [
    "f_online", "f_credit", "f_price", "f_price_high", "f_quantity", "f_quantity_high", "f_gbp",
    "f_night", "f_hour_sin", "f_hour_cos", "f_missing",
]


def sale_features(rows: DataFrame) -> DataFrame:
    """Add numeric features computed from the sale's own values (no dispute fields)."""
    price = F.col("productPrice")
    price_ok = price.isNotNull() & ~F.isnan(price)
    p = F.when(price_ok, F.least(F.greatest(price, F.lit(0.0)), F.lit(1000.0))).otherwise(F.lit(0.0))
    q = F.coalesce(F.least(F.greatest(F.col("productQuantity"), F.lit(0)), F.lit(10)), F.lit(0)).cast("double")
    hour = (F.pmod(F.unix_seconds("transactionDate"), F.lit(86400)) / 3600.0)
    h = F.coalesce(hour, F.lit(12.0))
    currency = F.upper(F.trim(F.col("currency")))
    method = F.lower(F.trim(F.col("paymentMethod")))
    return rows.select(
        "*",
        (method == "online_transfer").cast("double").alias("f_online"),
        (method == "credit_card").cast("double").alias("f_credit"),
        (p / 1000.0).alias("f_price"),
        (p >= 700).cast("double").alias("f_price_high"),
        (q / 10.0).alias("f_quantity"),
        (q >= 8).cast("double").alias("f_quantity_high"),
        (currency == "GBP").cast("double").alias("f_gbp"),
        (h < 5).cast("double").alias("f_night"),
        F.sin(h * (2 * 3.141592653589793 / 24)).alias("f_hour_sin"),
        F.cos(h * (2 * 3.141592653589793 / 24)).alias("f_hour_cos"),
        (~price_ok | F.col("productQuantity").isNull() | F.col("transactionDate").isNull()).cast("double").alias("f_missing"),
    ).na.fill(0.0, subset=FEATURES)


def labelled_examples(current: DataFrame, disputes: DataFrame) -> DataFrame:
    """Sales with a resolved dispute (label = any fraud) plus undisputed sales (label 0)."""
    resolved = disputes.where(F.col("is_fraud").isNotNull()).groupBy("transactionId").agg(
        F.max(F.col("is_fraud").cast("double")).alias("_y")
    )
    disputed = disputes.select("transactionId").distinct().withColumn("_d", F.lit(True))
    joined = current.join(resolved, "transactionId", "left").join(disputed, "transactionId", "left")
    kept = joined.where(F.col("_y").isNotNull() | F.col("_d").isNull())
    return kept.withColumn("label", F.coalesce("_y", F.lit(0.0))).drop("_y", "_d")


def held_out(seed: int, share: float = 0.2) -> F.Column:
    """True for the repeatable ``share`` of examples held out, by a seeded hash of transactionId."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("transactionId")), F.lit(10_000)) < F.lit(int(share * 10_000))


def fraud_pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001, weightCol="weight")
    return Pipeline(stages=[assembler, lr])


def train_fraud_model(current: DataFrame, disputes: DataFrame, seed: int = 42):
    """Fit the classifier on the training split; returns (model, examples with split flag)."""
    examples = sale_features(labelled_examples(current, disputes)).withColumn("is_test", held_out(seed))
    train = examples.where(~F.col("is_test"))
    pos = train.agg(F.avg("label")).first()[0] or 0.0
    # Classes are weighted to equal total weight; the rare positives would otherwise barely move the fit.
    w_pos = 0.5 / pos if pos > 0 else 1.0
    w_neg = 0.5 / (1 - pos) if pos < 1 else 1.0
    weighted = train.withColumn("weight", F.when(F.col("label") > 0, F.lit(w_pos)).otherwise(F.lit(w_neg)))
    model = fraud_pipeline().fit(weighted)
    return model, examples


def score(model, rows: DataFrame) -> DataFrame:
    """Add ``fraud_score`` = modelled probability of fraud, in [0, 1]."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(sale_features(rows))
    keep = [c for c in rows.columns]
    return scored.select(*keep, vector_to_array("probability")[1].alias("fraud_score"))


def scores_by_payment_method(scores: DataFrame, high_percent: int = 5) -> DataFrame:
    """Scored messages, mean score and share of high scores per payment method.

    A score is high from the greatest score on that at least ``high_percent``
    of all messages reach.  It is found exactly, ties included, by counting the
    messages of each score and adding the counts up from the highest score down.
    """
    counts = scores.groupBy("fraud_score").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_positions(counts, [F.desc("fraud_score")], sums={"reached": "n"})
    cut = ranked.where(100 * F.col("reached") >= high_percent * F.col("total_reached")).agg(F.max("fraud_score")).first()[0]
    return scores.groupBy("paymentMethod").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("fraud_score").alias("mean_score"),
        F.avg((F.col("fraud_score") >= F.lit(cut)).cast("double")).alias("high_share"),
    )


def evaluate(model, examples: DataFrame) -> DataFrame:
    """One row: training examples and positives, and ROC AUC on the held-out split."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = examples.where(F.col("is_test"))
    scored = model.transform(test.withColumn("weight", F.lit(1.0)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    train = examples.where(~F.col("is_test")).agg(
        F.count(F.lit(1)).alias("examples"), F.sum(F.col("label").cast("long")).alias("positives")
    )
    return train.select("examples", F.coalesce("positives", F.lit(0)).cast("long").alias("positives"), F.lit(float(auc)).alias("test_auc"))
