"""Risk models on the account feature table: a label classifier and behaviour segments (Spark ML).

The holdout is a fixed fifth of the key space, chosen by hashing
(ACCT_NBR, CUST_ID), so the same accounts are held out on every run and at any
scale without sampling or collecting anything. Trained models are saved below
the work root; a small pointer file names the latest one for batch scoring.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.features import build_raw_features
from ledgerlens.session import job_dir, run_id, work_root
from ledgerlens.sources import files

NUMERIC_INPUTS = [
    "CANCEL_NO_CONTACT", "IS_DIGITAL", "ACCT_OPEN_DT", "AUM_AMT", "DATE_OF_BIRTH", "YEARLYINCOMELEVEL",
    "CNTY_CD", "TXN_COUNT", "TXN_AMT_SUM", "TXN_AMT_MEAN", "EB_CHECK_SUM", "MB_CHECK_SUM", "IP_RATE",
    "UUID_RATE", "VIRTUAL_ID", "DRCR_OUT", "DRCR_IN", "TX_TIME", "CHANNEL_CODE", "TRN_CODE",
]
BEHAVIOUR_INPUTS = [
    "TXN_COUNT", "TXN_AMT_SUM", "TXN_AMT_MEAN", "EB_CHECK_SUM", "MB_CHECK_SUM", "IP_RATE", "UUID_RATE",
    "VIRTUAL_ID", "DRCR_OUT", "DRCR_IN", "TX_TIME",
]
HOLDOUT_BUCKETS = 5
LATEST_POINTER = "LATEST"
# Version of the model inputs and pipeline; a change gets a new folder, never an old model.
MODEL_VERSION = "v1"


def holdout_flag(keys: tuple[str, str] = ("ACCT_NBR", "CUST_ID")) -> Column:
    """True for the fixed fifth of the key space held out from training."""
    return F.pmod(F.xxhash64(*keys), F.lit(HOLDOUT_BUCKETS)) == 0


def model_inputs(table: DataFrame) -> DataFrame:
    """Numeric model inputs: every input as a double with null as 0, plus a 'has transactions' flag."""
    return table.select(
        "*",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x_{c}") for c in NUMERIC_INPUTS],
        F.col("TXN_COUNT").isNotNull().cast("double").alias("x_HAS_TXN"),
    )


def _input_names() -> list[str]:
    return [f"x_{c}" for c in NUMERIC_INPUTS] + ["x_HAS_TXN"]


def risk_pipeline(seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=_input_names(), outputCol="features", handleInvalid="keep")
    classifier = GBTClassifier(labelCol="y", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, classifier])


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where models trained on one set of tables are kept (one folder per source folder)."""
    source = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return job_dir(spark, "models", "risk_classifier", MODEL_VERSION, source)


def train_and_save(spark: SparkSession, table: DataFrame, out_root: str) -> tuple[DataFrame, str]:
    """Train on the non-holdout rows, save the model, point LATEST at it; return the summary row and path."""
    work_root(spark)
    data = model_inputs(table).withColumn("HOLDOUT", holdout_flag()).checkpoint(eager=True)
    train = data.where(~F.col("HOLDOUT"))
    holdout = data.where(F.col("HOLDOUT"))
    model = risk_pipeline().fit(train)
    path = f"{out_root}/{run_id()}"
    model.write().save(path)
    files.write_text(spark, f"{out_root}/{LATEST_POINTER}", path)
    counts = data.groupBy("HOLDOUT").agg(
        F.count(F.lit(1)).alias("N"), F.sum("y").alias("POS")
    ).collect()
    by_flag = {r.HOLDOUT: (r.N, r.POS or 0) for r in counts}
    train_rows, _ = by_flag.get(False, (0, 0))
    holdout_rows, holdout_pos = by_flag.get(True, (0, 0))
    auc = None
    if 0 < holdout_pos < holdout_rows:
        evaluator = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
        auc = float(evaluator.evaluate(model.transform(holdout)))
    summary = spark.createDataFrame(
        [(int(train_rows), int(holdout_rows), auc)], "TRAIN_ROWS bigint, HOLDOUT_ROWS bigint, HOLDOUT_AUC double"
    )
    return summary, path


def train_risk_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the risk classifier on the raw feature table and report its holdout AUC; the model is saved."""
    summary, _ = train_and_save(spark, build_raw_features(spark, tables_dir), models_dir(spark, tables_dir))
    return summary


def latest_model(spark: SparkSession, out_root: str) -> PipelineModel | None:
    pointer = f"{out_root}/{LATEST_POINTER}"
    if not files.exists(spark, pointer):
        return None
    return PipelineModel.load(files.read_text(spark, pointer).strip())


def score_with_model(model: PipelineModel, table: DataFrame) -> DataFrame:
    """ACCT_NBR, CUST_ID, y and P_RISK (probability of y = 1) for every row, multiplicity kept."""
    scored = model.transform(model_inputs(table))
    return scored.select("ACCT_NBR", "CUST_ID", "y", vector_to_array("probability")[1].alias("P_RISK"))


def score_accounts_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every feature-table row with the latest saved risk classifier (trained first if none is saved)."""
    table = build_raw_features(spark, tables_dir)
    folder = models_dir(spark, tables_dir)
    model = latest_model(spark, folder)
    if model is None:
        train_and_save(spark, table, folder)
        model = latest_model(spark, folder)
    return score_with_model(model, table)


def account_behaviour_clusters(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 11) -> DataFrame:
    """Segment accounts with transactions by standardized behaviour (k-means on log-scaled features).

    Returns ACCT_NBR, CUST_ID, y, CLUSTER and DISTANCE (to the cluster centre,
    in standardized units), so analysts can look at the far members of each segment.
    """
    work_root(spark)
    table = build_raw_features(spark, tables_dir).where(F.col("TXN_COUNT").isNotNull())
    logged = table.select(
        "ACCT_NBR", "CUST_ID", "y",
        *[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"b_{c}")
          for c in BEHAVIOUR_INPUTS],
    ).checkpoint(eager=True)
    assembler = VectorAssembler(inputCols=[f"b_{c}" for c in BEHAVIOUR_INPUTS], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="CLUSTER")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(logged)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    vec = vector_to_array("features")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(centre_col, F.col("CLUSTER") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.select("ACCT_NBR", "CUST_ID", "y", F.col("CLUSTER").cast("int"), distance.alias("DISTANCE"))
