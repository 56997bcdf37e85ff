"""The fraud model job: encode, split, fit, evaluate, explain and score.

A run is tied to its input: everything it produces (category codes, feature
matrix, split, both fitted models, test-row scores, contributions) is stored
under a folder named by a fingerprint of the input files. Later jobs on the
same input load these instead of fitting again; fitting is deterministic
(fixed seed, fixed partition layout), so a reload gives the same forest a
refit would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config
from ledgerlens.ml import calibration, encoding, explain, models, split
from ledgerlens.operators import evaluation
from ledgerlens.plans.warehouse import PaymentWarehouse
from ledgerlens.sources.store import TableStore, is_committed, mark_committed

TEST_COLUMNS = ("txn_id", "actual_fraud", "fraud_probability", "predicted_fraud")


class FraudModelRun:
    """Trained models and their stored outputs for one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = PaymentWarehouse(spark, data_dir)

    @cached_property
    def input_tag(self) -> str:
        return self.warehouse.input_tag

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, f"{self.warehouse.store.root}/model_{self.input_tag}")

    # ------------------------------------------------------------- inputs

    def mart(self) -> DataFrame:
        """The mart the run is fitted on, stored once so later steps read it back."""
        return self._stored("mart", lambda: self.warehouse.mart)

    def codes(self) -> DataFrame:
        return self._stored("category_codes", lambda: encoding.category_codes(self.mart()))

    def matrix(self) -> DataFrame:
        """txn_id, 13 features, label and the mart columns the predictions carry."""
        def build():
            m = self.mart()
            enc = encoding.encode_features(m, self.codes())
            extra = m.select("txn_id", "sender_id", F.col("amount").alias("mart_amount"),
                             "transaction_type")
            return enc.join(extra, "txn_id")
        return self._stored("feature_matrix", build)

    def split(self) -> DataFrame:
        return self._stored("split", lambda: split.stratified_split(self.matrix()))

    def weights(self) -> DataFrame:
        return self._stored("class_weights", lambda: split.class_weights(self.split()))

    def _stored(self, name: str, build) -> DataFrame:
        existing = self.store.read_or_none(name)
        return existing if existing is not None else self.store.publish(build(), name)

    def _stored_for(self, model_path: str, name: str, build) -> DataFrame:
        """A table that belongs to one fitted model; another fit has its own."""
        return self._stored(f"{name}-{model_path.rsplit('/', 1)[-1]}", build)

    # ------------------------------------------------------------- models

    def _model_path(self, name: str) -> str | None:
        folder = self.store.table_path(name)
        ready = [v for v in self._listed(folder) if is_committed(self.spark, f"{folder}/{v}")]
        return f"{folder}/{ready[-1]}" if ready else None

    def _listed(self, folder: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())

    def fit_and_save(self, name: str, pipeline, train: DataFrame) -> str:
        model = pipeline.fit(train)
        target = self.store.new_version_path(name)
        model.write().save(target)
        mark_committed(self.spark, target)
        return target

    def _training_totals(self) -> tuple[int, float]:
        """Training rows and the sum of their weights."""
        row = self.weights().agg(F.sum("n_train"), F.sum(F.col("weight") * F.col("n_train")))
        n, total = row.first()
        return int(n or 0), float(total or 0.0)

    def _training_rows(self, partitions: int) -> DataFrame:
        rows = models.with_training_columns(self.matrix(), self.split(), self.weights())
        return models.training_layout(rows, partitions)

    def forest_path(self, refit: bool = False) -> str:
        path = None if refit else self._model_path("forest")
        if path is None:
            n, _ = self._training_totals()
            parts = models.training_partitions(n, models.FOREST_ROWS_PER_PARTITION,
                                               models.FOREST_MIN_PARTITIONS)
            path = self.fit_and_save("forest", models.forest_pipeline(),
                                      self._training_rows(parts))
        return path

    def logistic_path(self, refit: bool = False) -> str:
        path = None if refit else self._model_path("logistic")
        if path is None:
            n, total = self._training_totals()
            parts = models.training_partitions(n, models.LOGISTIC_ROWS_PER_PARTITION)
            path = self.fit_and_save("logistic", models.logistic_pipeline(total),
                                      self._training_rows(parts))
        return path

    def ensure_models(self) -> None:
        """Fit both models if needed, as two concurrent Spark jobs.

        The baseline's optimizer is bound by per-iteration latency rather
        than by cores, so it overlaps well with the forest's heavy passes.
        The shared inputs are stored first, so the two fits only read them.
        """
        self.weights()
        with ThreadPoolExecutor(max_workers=2) as pool:
            fits = [pool.submit(self.forest_path), pool.submit(self.logistic_path)]
            for fit in fits:
                fit.result()

    def forest(self) -> PipelineModel:
        return PipelineModel.load(self.forest_path())

    def saved_forest(self) -> tuple[PipelineModel, DataFrame]:
        """The newest fitted forest with its category codes, however the payments have changed.

        Fits one only if there is none yet.
        """
        root = self.warehouse.store.root
        fitted = [(version, folder) for folder in self._listed(root) if folder.startswith("model_")
                  for version in self._listed(f"{root}/{folder}/forest")
                  if is_committed(self.spark, f"{root}/{folder}/forest/{version}")]
        if not fitted:
            return self.forest(), self.codes()
        version, folder = max(fitted)
        codes = TableStore(self.spark, f"{root}/{folder}").read("category_codes")
        return PipelineModel.load(f"{root}/{folder}/forest/{version}"), codes

    def publish_predictions(self, rows: DataFrame) -> DataFrame:
        """Replace the predictions table and note which payments it covers."""
        written = self.warehouse.store.publish(rows, "fraud_predictions")
        self.warehouse.store.publish(
            self.spark.createDataFrame([(self.input_tag,)], "input string"), "predictions_input")
        return written

    def current_predictions(self) -> DataFrame | None:
        """The predictions table if it covers the payments as they are now."""
        noted = self.warehouse.store.read_or_none("predictions_input")
        if noted is None or noted.first().input != self.input_tag:
            return None
        return self.warehouse.store.read_or_none("fraud_predictions")

    def logistic(self) -> PipelineModel:
        return PipelineModel.load(self.logistic_path())

    # ------------------------------------------------------------- outputs

    def _test_rows(self) -> DataFrame:
        return self.matrix().join(self.split().where(F.col("in_test")).select("txn_id"),
                                  "txn_id", "left_semi")

    def _test_scores(self, model: PipelineModel) -> DataFrame:
        scored = models.score(model, self._test_rows())
        return scored.select("txn_id", F.col("is_fraud").alias("actual_fraud"),
                             "fraud_probability", "predicted_fraud")

    def forest_test_scores(self) -> DataFrame:
        path = self.forest_path()
        return self._stored_for(path, "forest_test_scores",
                                lambda: self._test_scores(PipelineModel.load(path)))

    def logistic_test_scores(self) -> DataFrame:
        path = self.logistic_path()
        return self._stored_for(path, "logistic_test_scores",
                                lambda: self._test_scores(PipelineModel.load(path)))

    def compare(self) -> DataFrame:
        """Ten rows: class-1 precision, recall and F1, accuracy and ROC-AUC per model."""
        parts = []
        for name, scores in (("logistic", self.logistic_test_scores()),
                             ("forest", self.forest_test_scores())):
            report = evaluation.classification_report(scores)
            per_class = report.where(F.col("label") == "1").select(
                F.array(F.struct(F.lit("precision_fraud").alias("metric"),
                                 F.col("precision").alias("value")),
                        F.struct(F.lit("recall_fraud").alias("metric"),
                                 F.col("recall").alias("value")),
                        F.struct(F.lit("f1_fraud").alias("metric"),
                                 F.col("f1").alias("value"))).alias("m"))
            acc = report.where(F.col("label") == "accuracy").select(
                F.array(F.struct(F.lit("accuracy").alias("metric"),
                                 F.col("f1").alias("value"))).alias("m"))
            auc = evaluation.roc_auc(scores).select(
                F.array(F.struct(F.lit("roc_auc").alias("metric"),
                                 F.col("auc").alias("value"))).alias("m"))
            for p in (per_class, acc, auc):
                parts.append(p.select(F.lit(name).alias("model"), F.inline("m")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def shap_values(self) -> DataFrame:
        """Contributions for every test row and feature, stored once per forest."""
        path = self.forest_path()

        def build():
            trees = explain.forest_trees(self.spark, explain.forest_stage_path(path, self.spark))
            test = self._test_rows().withColumn("feature_values", F.array(*config.FEATURE_COLUMNS))
            return explain.shap_long(explain.shap_wide(self.spark, trees, encoding.model_inputs(test)))
        return self._stored_for(path, "shap_values", build)

    def calibrated_test_scores(self) -> DataFrame:
        """Labelled test rows with calibrated probabilities; saves a curve of all of them for new payments."""
        scores = self.forest_test_scores().where(F.col("actual_fraud").isin(0, 1))
        if scores.head(1):
            self.fit_and_save("calibration", calibration.curve(), calibration.observed_rates(scores))
        return calibration.cross_calibrated(scores)

    def predictions(self) -> DataFrame:
        """Every mart row scored by the forest: the predictions table."""
        scored = models.score(self.forest(), self.matrix())
        return scored.select(
            "txn_id", "sender_id", F.col("mart_amount").alias("amount"), "transaction_type",
            F.col("is_fraud").alias("actual_fraud"), "predicted_fraud", "fraud_probability",
            "risk_category")

    def score_with_saved_codes(self, mart: DataFrame) -> DataFrame:
        """Score mart rows with the saved forest and the codes stored with it."""
        return self.score_rows(*self.saved_forest(), mart)

    @staticmethod
    def score_rows(model: PipelineModel, codes: DataFrame, rows: DataFrame) -> DataFrame:
        """Score rows carrying the mart's feature columns with a loaded model.

        A category value the codes have not seen gets the next code after
        the known ones, so no row is dropped.
        """
        enc = encoding.encode_features(rows, codes, unseen_code=True)
        return models.score(model, enc).select(
            "txn_id", "fraud_probability", "predicted_fraud", "risk_category")
