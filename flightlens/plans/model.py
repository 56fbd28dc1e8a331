"""Model jobs: training set, splits, features, training, tuning, scoring and metrics."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.ml import dataset, features, metrics, train
from flightlens.operators import enrich
from flightlens.plans import inputs
from flightlens.session import scratch_path
from flightlens.sources import tables


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flights with identity columns, the 76 inputs, the label and the split.

    The split is taken from a hash of the identity before the projection drops it.  The
    result is written once to the shared folder and read back, which cuts the lineage of
    the enrichment plan before several model jobs reuse it.
    """
    enriched = enrich.enrich_flights(inputs.staged_flights(spark, root), inputs.staged_weather(spark, root))
    split = dataset.with_split(enriched)
    cols = dataset.IDENTITY_COLUMNS + ["file_period"] + [c for c in dataset.MODEL_INPUTS if c not in dataset.IDENTITY_COLUMNS]
    rows = split.select(*cols, F.col(dataset.LABEL).cast("int").alias(dataset.LABEL), "split")
    path = scratch_path(spark, "training-rows")
    dataset.write_splits(rows, path)
    return spark.read.parquet(path)


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The 76 model inputs, the integer label and the split, per enriched flight."""
    return training_rows(spark, root).select(*dataset.MODEL_INPUTS, dataset.LABEL, "split")


def training_split_counts(spark: SparkSession, root: str) -> DataFrame:
    return dataset.split_counts(training_rows(spark, root))


def training_split(spark: SparkSession, root: str) -> DataFrame:
    return dataset.with_split(inputs.matched_flights(spark, root))


def stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return dataset.stratified_sample(inputs.matched_flights(spark, root))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return dataset.class_weights(inputs.matched_flights(spark, root))


def schedule_buckets(spark: SparkSession, root: str) -> DataFrame:
    keys = inputs.staged_flights(spark, root).select(
        "DayOfMonth", "ScheduledDepartureTime", "ScheduledArrivalTime").distinct()
    return features.schedule_buckets(keys)


def category_index(spark: SparkSession, root: str) -> DataFrame:
    return features.category_index(inputs.dashboard(spark, root))


def target_encoding_fit(spark: SparkSession, root: str) -> DataFrame:
    return features.target_encoding_fit(inputs.dashboard(spark, root))


def target_encoding_apply(spark: SparkSession, root: str) -> DataFrame:
    fitted = features.target_encoding_fit(inputs.dashboard(spark, root)).cache()
    requests = tables.read_table(spark, root, "delay_requests")
    keys = {"OriginAirport": F.upper(F.col("originAirport")),
            "DestinationAirport": F.upper(F.col("destAirport"))}
    out = features.target_encoding_apply(requests, fitted, keys)
    return out.select(F.col("request_id").cast("long"), "OriginAirportTargetEncoded",
                      "DestinationAirportTargetEncoded")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The 80-slot feature vector per training row, with the indexers fitted on train."""
    rows = features.prepare_inputs(training_rows(spark, root))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}Index", handleInvalid="keep")
                for c in features.CATEGORICAL_INPUTS]
    assembler = VectorAssembler(inputCols=features.vector_slots(), outputCol="features",
                                handleInvalid="keep")
    fitted = Pipeline(stages=[*indexers, assembler]).fit(rows.filter(F.col("split") == "train"))
    return fitted.transform(rows).select(*dataset.IDENTITY_COLUMNS, "features", dataset.LABEL, "split")


def fit_on_train(spark: SparkSession, root: str):
    rows = training_rows(spark, root)
    model = train.fit_classifier(rows.filter(F.col("split") == "train"))
    return rows, model


def train_and_evaluate(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit on the train split; metrics on train and validation.

    The fitted pipeline is saved at ``model_path`` (by default a new one in the shared folder)
    with the target-encoding table and the input schema, and the trial's parameters and metrics
    are written beside it.
    """
    rows, model = fit_on_train(spark, root)
    path = model_path or scratch_path(spark, "delay-model")
    enc = features.target_encoding_fit(rows.filter(F.col("split") == "train"))
    train.save_model(model, path, enc, rows.schema)
    result = (train.evaluate(model, rows.filter(F.col("split") == "train"), "train")
              .unionByName(train.evaluate(model, rows.filter(F.col("split") == "val"), "val")))
    params = {**train.DEFAULT_PARAMS}
    trial = result.select(F.lit(0).alias("trial"), *[F.lit(v).alias(k) for k, v in params.items()], "*")
    trial.write.mode("overwrite").parquet(f"{path}/trials")
    return spark.read.parquet(f"{path}/trials").select(*result.columns)


def tune_classifier(spark: SparkSession, root: str) -> DataFrame:
    rows = training_rows(spark, root)
    return train.tune(rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "val"))


def score_flights(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Scores of the held-out flights by the model saved at ``model_path``, or by one fitted now."""
    if model_path:
        rows, model = training_rows(spark, root), train.load_model(spark, model_path)[0]
    else:
        rows, model = fit_on_train(spark, root)
    scored = train.score(model, rows.filter(F.col("split") == "test"))
    return scored.select(*dataset.IDENTITY_COLUMNS, F.col(dataset.LABEL).cast("int").alias("label"),
                         "probability", "prediction")


def fit_before(rows: DataFrame, month: int, path: str, params: dict | None = None) -> None:
    """Fit a classifier on the flights before ``month`` and save it; airport delay rates are inputs too."""
    earlier = rows.filter(F.col("file_period") < month)
    encodings = features.target_encoding_fit(earlier).checkpoint()
    model = train.fit_classifier(features.encode_airports(earlier, encodings), params,
                                 more_inputs=features.ENCODED_AIRPORTS)
    train.save_model(model, path, encodings, earlier.schema)


def score_saved(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Scores of flights by a saved model and its saved airport delay rates."""
    model, encodings, schema = train.load_model(spark, path)
    scored = train.score(model, features.encode_airports(rows.select(*schema.names), encodings))
    return scored.select(*dataset.IDENTITY_COLUMNS, F.col(dataset.LABEL).cast("int").alias("label"),
                         *features.ENCODED_AIRPORTS, "probability", "prediction")


def score_latest_month(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the latest month's flights by a model that was trained on all earlier months.

    The model is saved and loaded again, as one in service is.  Without a delayed flight in the
    earlier months there is nothing to learn, and the job fails.
    """
    rows = training_rows(spark, root)
    latest = rows.agg(F.max("file_period")).first()[0]
    path = scratch_path(spark, "service-model")
    fit_before(rows, latest, path)
    return score_saved(spark, path, rows.filter(F.col("file_period") == latest))


def retrain(rows: DataFrame, folder: str, params: dict | None = None) -> DataFrame:
    """Train with and without the newest full month, compare on the latest one, and promote the better.

    The champion learns from the months before the last two, the challenger from all but the last.
    Both are saved in a new folder below ``folder``; the challenger serves if its area under the
    precision-recall curve on the last month is larger, else the champion does.  Promotions are
    only ever added, in one step each, so :func:`serving_model` finds a whole model at any time.
    """
    spark = rows.sparkSession
    months = [r[0] for r in rows.select("file_period").distinct().orderBy("file_period").collect()]
    if len(months) < 3:
        raise ValueError(f"retraining needs three months of flights, found {len(months)}")
    latest = rows.filter(F.col("file_period") == months[-1])
    base, results = f"{folder}/{months[-1]}-{uuid.uuid4().hex[:12]}", []
    for name, known in (("champion", months[:-2]), ("challenger", months[:-1])):
        fit_before(rows, known[-1] + 1, f"{base}/{name}", params)
        scored = score_saved(spark, f"{base}/{name}", latest).select("label", "prediction", "probability").checkpoint()
        found = metrics.classification_metrics(scored).first()
        results.append((name, known[0], known[-1], rows.filter(F.col("file_period") <= known[-1]).count(), found["rows"],
                        found["precision"], found["recall"], found["f2"], metrics.area_under_pr(scored, "probability")))
    champion, challenger = (r[-1] or 0.0 for r in results)
    serving = "challenger" if challenger > champion else "champion"
    (spark.range(1).select(F.lit(f"{base}/{serving}").alias("path"), F.current_timestamp().alias("promoted_at"))
     .write.mode("append").parquet(f"{folder}/promotions"))
    return spark.createDataFrame(
        [(*r, r[0] == serving) for r in results],
        "model string, first_period int, last_period int, train_rows long, test_rows long, precision double, "
        "recall double, f2 double, pr_area double, serving boolean")


def serving_model(spark: SparkSession, folder: str) -> str:
    """Path of the model promoted last by :func:`retrain`."""
    return spark.read.parquet(f"{folder}/promotions").agg(F.max_by("path", "promoted_at")).first()[0]


def retrain_and_promote(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retraining on all flights, with both models in a new folder."""
    return retrain(training_rows(spark, root), scratch_path(spark, "retrained"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(inputs.stand_in_prediction(inputs.dashboard(spark, root)))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(inputs.stand_in_prediction(inputs.dashboard(spark, root)))


def area_under_pr(spark: SparkSession, root: str) -> DataFrame:
    return metrics.area_under_pr_frame(inputs.stand_in_prediction(inputs.dashboard(spark, root)))


def recent_delay_rates(spark: SparkSession, root: str) -> DataFrame:
    """Delay rates of each flight's airports, airline and route over the four weeks before it."""
    return features.recent_delay_rates(inputs.matched_flights(spark, root))
