"""Learned specifications: fuel-economy imputation, body-type prediction and market segments.

All models are Spark MLlib pipelines, so feature preparation, training and
scoring run distributed over the vehicles; nothing is collected to the Spark driver.
Missing numeric inputs are imputed with training medians plus a missing-value
indicator; categorical inputs are indexed with an extra bucket for unseen or
null values, and the tree models split on them directly.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    Imputer,
    IndexToString,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import fold
from tierline.plans.common import vehicles

HOLDOUT_MODULUS = 5  # vehicles with record_id % 5 == 0 are held out for evaluation
SEED = 42
EQUIPMENT_SLOTS = 128  # equipment names are hashed, so none is left out and no vocabulary is collected


def _numeric_stages(columns: list[str]) -> tuple[list, list[str]]:
    """Impute numeric columns with medians and add 0/1 missing indicators."""
    imputed = [f"{c}_filled" for c in columns]
    imputer = Imputer(inputCols=columns, outputCols=imputed, strategy="median")
    return [imputer], imputed + [f"{c}_missing" for c in columns]


def _with_missing_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({f"{c}_missing": F.col(c).isNull().cast("double") for c in columns}).withColumns(
        {c: F.col(c).cast("double") for c in columns}
    )


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    stages = [
        StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in columns
    ]
    return stages, [f"{c}_index" for c in columns]


def _car_vehicles(spark: SparkSession, data_dir: str, extra: tuple[str, ...]) -> DataFrame:
    v = vehicles(spark, data_dir, extra=extra, feeds=("car",))
    return v.withColumn("type_folded", fold("type"))


def _bins(prepared: PipelineModel) -> int:
    """Split candidates per input: a tree needs one for every category, unknown ones included."""
    return max([64, *(len(s.labels) + 1 for s in prepared.stages if isinstance(s, StringIndexerModel))])


def mileage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict car fuel economy from engine size, power, body type, seats, fuel and transmission.

    Trained on vehicles with a known mileage outside the hold-out; returns the
    hold-out (for evaluation) and every vehicle with unknown mileage.
    """
    numeric = ["cc", "power", "seats", "power_per_cc"]
    categorical = ["type_folded", "fuel_folded", "transmission"]
    v = _car_vehicles(spark, data_dir, ("seats", "fuel_type", "transmission"))
    v = v.withColumns({"power_per_cc": F.try_divide("power", "cc"), "fuel_folded": fold("fuel_type")})
    v = _with_missing_flags(v, numeric)
    holdout = (F.col("record_id") % HOLDOUT_MODULUS) == 0
    known = F.col("mileage").isNotNull()
    train = v.where(known & ~holdout).withColumn("label", F.col("mileage").cast("double"))
    score = v.where((known & holdout) | ~known)

    num_stages, num_features = _numeric_stages(numeric)
    cat_stages, cat_features = _categorical_stages(categorical)
    assembler = VectorAssembler(inputCols=num_features + cat_features, outputCol="features")
    model = GBTRegressor(
        labelCol="label", featuresCol="features", lossType="absolute",
        maxIter=40, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, seed=SEED,
    )
    prepared = Pipeline(stages=[*num_stages, *cat_stages, assembler]).fit(train)
    fitted = model.setMaxBins(_bins(prepared)).fit(prepared.transform(train))
    return fitted.transform(prepared.transform(score)).select(
        "name", "record_id", F.col("mileage").alias("actual"), F.col("prediction").cast("double").alias("predicted")
    )


def type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a car's body type from its measures, seats, fuel, transmission and equipment list.

    The label is the type folded to NFC, case-folded and trimmed; cars without
    a type cannot be labelled and are left out.  The model learns from the
    vehicles outside the hold-out and returns the hold-out with its actual and
    predicted labels.  Equipment lists enter as binary feature-presence
    vectors; the forest splits on them with the numeric and categorical inputs.
    """
    v = vehicles(spark, data_dir, extra=("seats", "fuel_type", "transmission", "features"), feeds=("car",))
    v = v.withColumn("label_text", fold("type", collapse_spaces=False)).where(
        F.col("label_text").isNotNull() & (F.col("label_text") != "")
    )
    v = v.withColumn("features_list", F.coalesce(F.col("features"), F.array().cast("array<string>")))
    numeric = ["cc", "power", "mileage", "seats"]
    categorical = ["fuel_type", "transmission"]
    v = _with_missing_flags(v, numeric)
    holdout = (F.col("record_id") % HOLDOUT_MODULUS) == 0
    train = v.where(~holdout)
    test = v.where(holdout)

    label = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep")
    num_stages, num_features = _numeric_stages(numeric)
    cat_stages, cat_features = _categorical_stages(categorical)
    equipment = HashingTF(inputCol="features_list", outputCol="equipment", binary=True, numFeatures=EQUIPMENT_SLOTS)
    assembler = VectorAssembler(inputCols=num_features + cat_features + ["equipment"], outputCol="vector")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="vector", numTrees=40, maxDepth=10, featureSubsetStrategy="onethird", seed=SEED
    )
    prepared = Pipeline(stages=[label, *num_stages, *cat_stages, equipment, assembler]).fit(train)
    fitted = forest.setMaxBins(_bins(prepared)).fit(prepared.transform(train))
    # A type that training never saw has an index of its own, which no tree predicts.
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=prepared.stages[0].labels)
    scored = to_text.transform(fitted.transform(prepared.transform(test)))
    return scored.select("name", "record_id", F.col("label_text").alias("actual"), "predicted")


def kmeans_spec_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Segment vehicles of both feeds by standardised cc, power and mileage with k-means.

    Vehicles missing any of the three measures are not clustered.  Returns each
    clustered vehicle with its segment and distance-free standardised inputs.
    """
    v = vehicles(spark, data_dir).where(
        F.col("cc").isNotNull() & F.col("power").isNotNull() & F.col("mileage").isNotNull()
    )
    assembler = VectorAssembler(inputCols=["cc", "power", "mileage"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment", maxIter=40)
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(v)
    scaled = vector_to_array("features")
    return fitted.transform(v).select(
        "feed",
        "name",
        "record_id",
        F.col("segment").cast("int").alias("segment"),
        "cc",
        "power",
        "mileage",
        scaled[0].alias("cc_z"),
        scaled[1].alias("power_z"),
        scaled[2].alias("mileage_z"),
    )


def mileage_imputation_quality(predictions: DataFrame, vehicles_df: DataFrame) -> DataFrame:
    """MAE of the model on the hold-out against a per-type training-median baseline."""
    holdout = (F.col("record_id") % HOLDOUT_MODULUS) == 0
    train = vehicles_df.where(F.col("mileage").isNotNull() & ~holdout)
    medians = train.groupBy("type_folded").agg(F.percentile(F.col("mileage").cast("double"), 0.5).alias("median"))
    overall = train.agg(F.percentile(F.col("mileage").cast("double"), 0.5)).first()[0]
    test = predictions.where(F.col("actual").isNotNull()).join(
        vehicles_df.select("name", "type_folded"), "name"
    ).join(medians, "type_folded", "left")
    return test.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.coalesce(F.col("median"), F.lit(overall)) - F.col("actual"))).alias("baseline_mae"),
    )
