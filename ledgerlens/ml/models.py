"""The two classifiers: a weighted logistic baseline and a balanced random forest.

Both read the 13 model features (missing values replaced by -1) through a
``VectorAssembler`` and use per-row balanced class weights. The forest is
the main model; the baseline is evaluated for comparison only.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.functions.risk import predicted_class, risk_category
from ledgerlens.ml.encoding import model_inputs

# Forest settings: 100 trees, 3 features tried per split, as deep as Spark
# allows (30), balanced weights through the weight column, seed 42. Deep
# trees grow many nodes per level: a larger per-pass node budget and cached
# node ids cut the number of passes over the data.
FOREST_PARAMS = dict(numTrees=100, maxDepth=30, featureSubsetStrategy="3", maxBins=128,
                     minInstancesPerNode=1, subsamplingRate=1.0, bootstrap=True,
                     seed=config.SEED, maxMemoryInMB=1024, cacheNodeIds=True,
                     checkpointInterval=10)

# Training rows per partition. The layout is a function of the row count
# only, so the seeded bootstrap draws the same rows whatever the input's
# partitioning or the cluster's size.
FOREST_ROWS_PER_PARTITION = 250_000
FOREST_MIN_PARTITIONS = 8
LOGISTIC_ROWS_PER_PARTITION = 1_000_000


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(config.FEATURE_COLUMNS), outputCol="features",
                           handleInvalid="error")


def training_partitions(n_rows: int, rows_per_partition: int, minimum: int = 1) -> int:
    return max(minimum, math.ceil(n_rows / rows_per_partition))


def training_layout(train: DataFrame, partitions: int) -> DataFrame:
    """Rows hash-partitioned by txn_id into ``partitions`` and sorted inside each."""
    return train.repartition(partitions, "txn_id").sortWithinPartitions("txn_id")


def fitting_shares(class_counts: dict[int, int], limit: int) -> dict[int, float]:
    """Share of each class's rows to fit on: rare classes first, the places left go to the others."""
    shares, places = {}, limit
    for left, label in zip(range(len(class_counts), 0, -1), sorted(class_counts, key=class_counts.get)):
        taken = min(class_counts[label], places // left)
        shares[label] = taken / class_counts[label] if class_counts[label] else 1.0
        places -= taken
    return shares


def draw_fitting_rows(rows: DataFrame, class_counts: dict[int, int], limit: int) -> DataFrame:
    """At most about ``limit`` of the weighted training rows, drawn per class by a hash of the id.

    Weights grow by what their class lost, so the classes stay balanced.
    """
    shares = fitting_shares(class_counts, limit)
    if all(share == 1 for share in shares.values()):
        return rows
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("is_fraud").cast("int")]
    place = F.pmod(F.xxhash64(F.lit("fit"), "txn_id"), F.lit(1_000_000)) / 1_000_000
    return rows.where(place < share).withColumn("weight", F.col("weight") / share)


def weighted_rows(features: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows labelled 0 or 1 with balanced class weights, laid out for fitting the forest.

    All of them, unless a trial fit asks for about ``limit`` rows.
    """
    labelled = model_inputs(features).where(F.col("is_fraud").isin(0, 1))
    counts = {r["is_fraud"]: r["count"] for r in labelled.groupBy("is_fraud").count().collect()}
    total = sum(counts.values())
    weight = F.lit(0.0)
    for label, n in counts.items():
        weight = F.when(F.col("is_fraud") == label, total / (len(counts) * n)).otherwise(weight)
    rows = labelled.withColumn("weight", weight).withColumn("label", F.col("is_fraud").cast("double"))
    if limit is not None:
        rows, total = draw_fitting_rows(rows, counts, limit), min(total, limit)
    partitions = training_partitions(total, FOREST_ROWS_PER_PARTITION, FOREST_MIN_PARTITIONS)
    return training_layout(rows, partitions)


def boosting_pipeline() -> Pipeline:
    """Gradient-boosted trees: shallow trees, each fitted to what the earlier ones miss."""
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=40,
                          maxDepth=5, stepSize=0.2, maxBins=128, seed=config.SEED, maxMemoryInMB=1024)
    return Pipeline(stages=[_assembler(), trees])


def forest_pipeline(**overrides) -> Pipeline:
    params = {**FOREST_PARAMS, **overrides}
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                probabilityCol="probability", **params)
    return Pipeline(stages=[_assembler(), rf])


def logistic_pipeline(total_weight: float) -> Pipeline:
    """L2 penalty of inverse strength 1 against the weighted loss sum.

    Spark averages the weighted loss, so the same objective needs
    regParam = 1 / (sum of weights). At most 1000 iterations with a
    convergence tolerance of 1e-4, the usual default for this baseline.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=1000, tol=1e-4, regParam=1.0 / max(total_weight, 1.0),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return Pipeline(stages=[_assembler(), lr])


def with_training_columns(features: DataFrame, split: DataFrame, weights: DataFrame) -> DataFrame:
    """Training rows with a double label and their class weight."""
    train = model_inputs(features).join(
        split.where(~F.col("in_test")).select("txn_id"), "txn_id", "left_semi")
    w = weights.select(F.col("label").alias("is_fraud"), "weight")
    return (train.join(F.broadcast(w), "is_fraud")
            .withColumn("label", F.col("is_fraud").cast("double")))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Fraud probability, predicted class and risk band for every row.

    Missing features are read as -1, the same rule the model was fitted with.
    """
    scored = model.transform(model_inputs(features))
    prob = vector_to_array(F.col("probability"))[1]
    keep = [c for c in features.columns if c not in config.FEATURE_COLUMNS]
    return scored.select(*keep, prob.alias("fraud_probability")).withColumns({
        "predicted_fraud": predicted_class(F.col("fraud_probability")),
        "risk_category": risk_category(F.col("fraud_probability")),
    })
