"""Training, tuning, validating and applying the grade classifier.

Training rows are distinct 'train' samples with all 11 measurements present
and a usable grade; validation and test rows are chosen the same way from
their datasets. Fits run on the canonical layout of their input (see
:func:`cellar.ml.forest.canonical_input`), so a fit depends on its rows
only. Evaluation and scoring load the model train_job saved, also from an
earlier application, and fail when there is none.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.grades import is_complete
from cellar.ml.features import fit_standardiser, standardise
from cellar.ml.forest import (
    REPORTED_PARAMS, canonical_input, fit_grade_model, forest_stage, logistic_pipeline)
from cellar.ml.scoring import evaluate, score, score_any
from cellar.ml.tuning import (
    FoldScore, best_point, cross_validate, default_grid, hash_fold, random_folds)
from cellar.operators.classification import class_counts, confusion_cells, weighted_metrics
from cellar.operators.corrections import corrected_samples
from cellar.operators.dedup import distinct_samples, trainable_samples
from cellar.schema import MEASUREMENTS, SAMPLE_COLUMNS
from cellar.session import dataset_path, path_exists
from cellar.sources import tables
from cellar.sources.models import load_model, save_model
from cellar.sources.sinks import metrics_text, write_report, write_texts


def training_rows(samples: DataFrame) -> DataFrame:
    return trainable_samples(samples, "train")


def validation_rows(samples: DataFrame) -> DataFrame:
    return trainable_samples(samples, "validation")


def complete_rows(samples: DataFrame, dataset: str) -> DataFrame:
    """Distinct samples of a dataset with all measurements, graded or not."""
    return distinct_samples(samples.where((F.col("dataset") == dataset) & is_complete(MEASUREMENTS)),
                            ["sample_id", *MEASUREMENTS])


# ---------------------------------------------------------------- features


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each measurement over the training rows."""
    train = training_rows(tables.wine_samples(spark, tables_dir))
    n = train.count()
    _, model = fit_standardiser(train)
    means, stds = model.mean.toArray().tolist(), model.std.toArray().tolist()
    rows = [(i + 1, f, n, float(means[i]), float(stds[i]) if n > 1 else None)
            for i, f in enumerate(MEASUREMENTS)]
    return spark.createDataFrame(rows, "position int, feature string, n bigint, mean double, std double")


def scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete sample standardised with the training statistics."""
    samples = tables.wine_samples(spark, tables_dir)
    asm, model = fit_standardiser(training_rows(samples))
    rows = distinct_samples(samples.where(is_complete(MEASUREMENTS)), ["sample_id", *MEASUREMENTS])
    return standardise(rows, asm, model).select("sample_id", "scaled")


def assemble_features(spark: SparkSession, tables_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """The chosen measurements of each complete sample as one ordered list."""
    cols = list(columns or MEASUREMENTS)
    rows = distinct_samples(tables.wine_samples(spark, tables_dir).where(is_complete(cols)),
                            ["sample_id", *cols])
    return rows.select("sample_id", F.array(*[F.col(c) for c in cols]).alias("features"))


# ---------------------------------------------------------------- models


def forest_fit(spark: SparkSession, tables_dir: str, num_trees: int = 100,
               max_depth: int = 8) -> DataFrame:
    """Fit the forest on standardised training rows and describe each tree."""
    model = fit_grade_model(training_rows(tables.wine_samples(spark, tables_dir)),
                            num_trees, max_depth)
    trees = forest_stage(model).trees
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int")


def _default_model(spark: SparkSession, tables_dir: str, num_trees: int = 100, max_depth: int = 8):
    """A model fitted to the training rows the table holds now."""
    return fit_grade_model(training_rows(tables.wine_samples(spark, tables_dir)),
                           num_trees, max_depth)


def model_fit(spark: SparkSession, tables_dir: str, num_trees: int = 100,
              max_depth: int = 8) -> DataFrame:
    """Fit the three-stage model on training rows and score the validation rows."""
    model = _default_model(spark, tables_dir, num_trees, max_depth)
    val = validation_rows(tables.wine_samples(spark, tables_dir))
    return score(model, val, ["sample_id", "label"]).select(
        "sample_id", "label", "prediction", "probability")


def describe_stages(spark: SparkSession, model) -> DataFrame:
    """One row per fitted stage: position, class, output column and what it learned."""
    rows = []
    for i, st in enumerate(model.stages):
        kind = type(st).__name__
        if hasattr(st, "trees"):
            learned = (f"{st.getNumTrees} trees, {st.numClasses} classes, "
                       f"{st.totalNumNodes} nodes")
        elif hasattr(st, "mean"):
            learned = f"mean and deviation of {len(st.mean)} features"
        else:
            learned = f"{len(st.getInputCols())} input columns"
        out = st.getOrDefault(st.getParam("predictionCol" if hasattr(st, "trees") else "outputCol"))
        rows.append((i, kind, st.uid, out, learned))
    return spark.createDataFrame(rows, "stage int, kind string, uid string, output string, learned string")


def pipeline_fit(spark: SparkSession, tables_dir: str, num_trees: int = 100,
                 max_depth: int = 8) -> DataFrame:
    """Fit assembler, standardiser and forest in order on the training rows; describe each stage."""
    return describe_stages(spark, _default_model(spark, tables_dir, num_trees, max_depth))


def model_save(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted model, replacing any model at the path; list the stages written.

    The listing is read back from the saved stage metadata with Spark's JSON
    reader, so it shows what storage holds.
    """
    path = model_path or dataset_path(spark, tables_dir, "models", "saved")
    save_model(_default_model(spark, tables_dir), path)
    meta = spark.read.json(f"{path}/stages/*/metadata")
    stage_dir = F.regexp_extract(F.col("_metadata.file_path"), r"/stages/([^/]+)/", 1)
    return meta.select(stage_dir.alias("stage_dir"),
                       F.col("class").alias("kind"), "uid", F.col("sparkVersion").alias("spark_version"))


def model_load(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Load the model that model_save saved and describe its stages."""
    path = model_path or dataset_path(spark, tables_dir, "models", "saved")
    return describe_stages(spark, saved_grade_model(spark, tables_dir, path))


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes, probabilities and prediction for complete validation, test and unlabelled samples."""
    model = _default_model(spark, tables_dir)
    s = tables.wine_samples(spark, tables_dir).where(
        F.col("dataset").isin("validation", "test", "unlabelled") & is_complete(MEASUREMENTS))
    rows = distinct_samples(s, ["sample_id", *MEASUREMENTS])
    return score(model, rows, ["sample_id"]).select("sample_id", "votes", "probability", "prediction")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 measurements ranked by the forest's impurity-decrease importance."""
    model = _default_model(spark, tables_dir)
    imp = forest_stage(model).featureImportances.toArray().tolist()
    order = sorted(range(len(MEASUREMENTS)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(MEASUREMENTS[i], float(imp[i]), rank[i]) for i in range(len(MEASUREMENTS))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def holdout_confusion(spark: SparkSession, tables_dir: str, num_trees: int = 20,
                      max_depth: int = 8) -> DataFrame:
    """Confusion matrix of a forest trained on samples whose id is not a multiple of 5."""
    rows = trainable_samples(tables.wine_samples(spark, tables_dir))
    held = (F.col("sample_id") % 5) == 0
    model = fit_grade_model(rows.where(~held), num_trees, max_depth)
    scored = score(model, rows.where(held), ["label"])
    return confusion_cells(scored)


def logistic_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation quality of the multinomial logistic baseline beside the forest."""
    samples = tables.wine_samples(spark, tables_dir)
    train, val = training_rows(samples), validation_rows(samples)
    n_val = val.count()
    lr = logistic_pipeline().fit(canonical_input(train))
    rf = fit_grade_model(train, 100, 8)
    out = []
    for name, model in [("logistic", lr), ("forest", rf)]:
        m = evaluate(model.transform(val).select("label", "prediction"))
        out.append((name, n_val, m["accuracy"], m["weighted_f1"]))
    return spark.createDataFrame(
        out, "model string, validation_rows bigint, validation_accuracy double, validation_f1 double")


# ---------------------------------------------------------------- folds and tuning


def hash_fold_assign(spark: SparkSession, tables_dir: str, k: int = 3, salt: str = "42") -> DataFrame:
    """Fold of every distinct training sample from a hash of its id."""
    s = distinct_samples(tables.wine_samples(spark, tables_dir).where(F.col("dataset") == "train"),
                         ["sample_id"])
    return s.select("sample_id", hash_fold("sample_id", k, salt).alias("fold"))


def random_fold_split(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Sizes of k seeded random folds of the training rows."""
    folded = random_folds(training_rows(tables.wine_samples(spark, tables_dir)), k, seed)
    sizes = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("rows"))
    return spark.range(k).select(F.col("id").cast("int").alias("fold")).join(
        sizes, "fold", "left").select("fold", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _folded_training(samples: DataFrame, fold_of: str) -> DataFrame:
    train = training_rows(samples)
    if fold_of == "hash":
        return train.withColumn("fold", hash_fold("sample_id"))
    return random_folds(train, 3, 42)


def cv_scores(spark: SparkSession, tables_dir: str, fold_of: str = "random",
              grid: list[tuple[int, int]] | None = None, parallelism: int = 4,
              samples: DataFrame | None = None) -> list[FoldScore]:
    """Fold scores of the grid over ``samples``, by default the sample table."""
    src = samples if samples is not None else tables.wine_samples(spark, tables_dir)
    return cross_validate(_folded_training(src, fold_of), grid or default_grid(), parallelism)


def grid_cross_validate(spark: SparkSession, tables_dir: str, fold_of: str = "random") -> DataFrame:
    """Weighted F1 of every (trees, depth) grid point on each of three folds."""
    scores = cv_scores(spark, tables_dir, fold_of)
    return spark.createDataFrame([s.__dict__ for s in scores],
                                 "num_trees int, max_depth int, fold int, test_rows bigint, f1 double")


def select_and_refit(train: DataFrame, grid: list[tuple[int, int]] | None = None):
    """Cross-validate the grid on ``train`` and refit its best point on all of it.

    Returns (fold scores, trees, depth, fitted model).
    """
    scores = cross_validate(random_folds(train, 3, 42), grid or default_grid())
    trees, depth, _ = best_point(scores)
    return scores, trees, depth, fit_grade_model(train, trees, depth)


def best_model_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the best grid point on all training rows; report its validation quality."""
    samples = tables.wine_samples(spark, tables_dir)
    train = training_rows(samples)
    _, trees, depth, model = select_and_refit(train)
    m = evaluate(score(model, validation_rows(samples), ["label"]))
    return spark.createDataFrame(
        [(trees, depth, train.count(), m["n"], m["accuracy"], m["weighted_f1"])],
        "num_trees int, max_depth int, training_rows bigint, validation_rows bigint, "
        "validation_accuracy double, validation_f1 double")


def params_table(spark: SparkSession, model) -> DataFrame:
    """The fitted forest's hyperparameters as (param, value) text."""
    rf = forest_stage(model)

    def text(v):
        return str(v).lower() if isinstance(v, bool) else str(v)
    rows = [(p, text(rf.getOrDefault(rf.getParam(p)))) for p in REPORTED_PARAMS]
    return spark.createDataFrame(rows, "param string, value string")


def best_params(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Hyperparameters of the forest that train_job selected and saved, one row per parameter."""
    return params_table(spark, saved_grade_model(spark, tables_dir, model_path))


# ---------------------------------------------------------------- jobs


def save_with_reports(spark: SparkSession, path: str, model, train: DataFrame, val: DataFrame,
                      trees: int, depth: int) -> dict:
    """Save a refitted model with its reports and return its validation metrics.

    Beside the model: the class distribution of training and validation
    rows, the validation confusion matrix, and the three-line metrics note at
    ``<path>_metrics``. The model itself is written last, so that whoever
    finds it also finds its reports.
    """
    labelled = (train.select(F.lit("train").alias("dataset"), "label")
                .unionByName(val.select(F.lit("validation").alias("dataset"), "label")))
    distribution = labelled.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("samples"))
    # Scored once: the written confusion matrix and the metrics both read it.
    scored_val = score(model, val, ["label"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_report(spark, {"class_distribution": distribution,
                             "validation_confusion": confusion_cells(scored_val)}, f"{path}_report")
        m = evaluate(scored_val)
    finally:
        scored_val.unpersist()
    note = spark.createDataFrame(
        [("grade", m["weighted_f1"], m["accuracy"], f"numTrees={trees}, maxDepth={depth}")],
        "model string, f1 double, acc double, identity string")
    write_texts(spark, note.select("model", metrics_text(F.col("f1"), F.col("acc"),
                                                         F.col("identity")).alias("text")),
                "model", f"{path}_metrics")
    save_model(model, path)
    return m


def grade_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where train_job saves the model of a table folder unless told otherwise."""
    return dataset_path(spark, tables_dir, "models", "grade")


def train_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
              samples: DataFrame | None = None,
              grid: list[tuple[int, int]] | None = None) -> DataFrame:
    """Tune, refit, validate and save the grade model with its reports.

    See :func:`save_with_reports` for what is written. Returns one row per
    grid point.
    """
    src = samples if samples is not None else tables.wine_samples(spark, tables_dir)
    train = training_rows(src)
    scores, trees, depth, model = select_and_refit(train, grid)
    m = save_with_reports(spark, model_path or grade_model_path(spark, tables_dir), model,
                          train, validation_rows(src), trees, depth)
    means: dict[tuple[int, int], list[float]] = {}
    for s in scores:
        means.setdefault((s.num_trees, s.max_depth), []).append(s.f1 or 0.0)
    rows = []
    for (t, d), v in sorted(means.items()):
        best = (t, d) == (trees, depth)
        rows.append((t, d, sum(v) / len(v), best, m["weighted_f1"] if best else None,
                     m["accuracy"] if best else None))
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, mean_cv_f1 double, is_best boolean, "
              "validation_f1 double, validation_accuracy double")


def saved_grade_model(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """The model at ``model_path``, by default the one train_job saved; fails when there is none."""
    path = model_path or grade_model_path(spark, tables_dir)
    if not path_exists(spark, f"{path}/metadata"):
        raise FileNotFoundError(f"no saved model at {path}: train one first or pass model_path")
    return load_model(path)


def metric_rows(cells: DataFrame) -> list[tuple[str, float | None]]:
    """Row count, correct count and percentage, and the weighted metrics of confusion cells."""
    row = weighted_metrics(class_counts(cells)).first()
    n = 0 if row is None else row["n"]
    correct = 0 if row is None else row["correct"]
    return [("row_count", float(n)), ("correct_count", float(correct)),
            ("correct_percent", None if n == 0 else 100.0 * correct / n),
            *[(k, None if row is None else row[k])
              for k in ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]]]


def evaluate_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                 report_path: str | None = None) -> DataFrame:
    """Load the saved model, score the test rows and write the evaluation report.

    Returns one row per metric. Every metric and the written confusion matrix
    come from the same scored rows, reduced to confusion cells once.
    """
    out = report_path or dataset_path(spark, tables_dir, "evaluate_job")
    model = saved_grade_model(spark, tables_dir, model_path)
    samples = tables.wine_samples(spark, tables_dir)
    test = trainable_samples(samples, "test")
    # Scored once: the confusion cells and the listed sample both read it.
    scored = score(model, test, ["sample_id", "quality", "label"]).persist(
        StorageLevel.MEMORY_AND_DISK)
    cells = confusion_cells(scored).persist()
    try:
        metrics = metric_rows(cells)
        imp = forest_stage(model).featureImportances.toArray().tolist()
        sections = {
            "class_distribution": cells.groupBy("label").agg(F.sum("count").alias("count")),
            "sample_predictions": scored.orderBy("sample_id").limit(15)
                                        .select("sample_id", "quality", "prediction"),
            "confusion_matrix": cells,
            "metrics": spark.createDataFrame(metrics, "metric string, value double"),
            "feature_importances": spark.createDataFrame(
                [(f, float(v)) for f, v in zip(MEASUREMENTS, imp)], "feature string, importance double"),
        }
        write_report(spark, sections, out)
        return spark.createDataFrame(metrics, "metric string, value double")
    finally:
        cells.unpersist()
        scored.unpersist()


def batch_score_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                    output_path: str | None = None) -> DataFrame:
    """Score every distinct sample with the saved model and write the scored table."""
    out = output_path or dataset_path(spark, tables_dir, "scored_samples")
    model = saved_grade_model(spark, tables_dir, model_path)
    rows = distinct_samples(tables.wine_samples(spark, tables_dir), ["sample_id", *MEASUREMENTS])
    scored = score_any(model, rows, ["sample_id"]).select("sample_id", "valid", "prediction",
                                                          "probability")
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def model_roundtrip(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Save a model over an earlier one, load it, and compare scores before and after."""
    path = model_path or dataset_path(spark, tables_dir, "models", "roundtrip")
    samples = tables.wine_samples(spark, tables_dir)
    train = training_rows(samples)
    earlier = fit_grade_model(train, 2, 2)
    save_model(earlier, path)
    model = fit_grade_model(train, 20, 5)
    save_model(model, path)
    loaded = load_model(path)
    val = complete_rows(samples, "validation")
    a = score(model, val).select("sample_id", F.col("prediction").alias("prediction_before"),
                                 F.col("probability").alias("p_before"))
    b = score(loaded, val).select("sample_id", F.col("prediction").alias("prediction_after"),
                                  F.col("probability").alias("p_after"))
    j = a.join(b, "sample_id")
    same = (F.col("prediction_before") == F.col("prediction_after")) & (F.col("p_before") == F.col("p_after"))
    return j.select("sample_id", "prediction_before", "prediction_after", same.alias("same"))


def reproducible_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit twice from differently partitioned and ordered input; compare test scores."""
    samples = tables.wine_samples(spark, tables_dir)
    train = training_rows(samples)
    shuffled = train.repartition(13).orderBy(F.col("sample_id").desc())
    a_model = fit_grade_model(train, 20, 5)
    b_model = fit_grade_model(shuffled, 20, 5)
    test = complete_rows(samples, "test")
    a = score(a_model, test).select("sample_id", F.col("prediction").alias("prediction_a"),
                                    F.col("probability").alias("pa"))
    b = score(b_model, test).select("sample_id", F.col("prediction").alias("prediction_b"),
                                    F.col("probability").alias("pb"))
    same = (F.col("prediction_a") == F.col("prediction_b")) & (F.col("pa") == F.col("pb"))
    return a.join(b, "sample_id").select("sample_id", "prediction_a", "prediction_b",
                                         same.alias("same"))


def retrain_on_corrected(spark: SparkSession, tables_dir: str, num_trees: int = 50,
                         max_depth: int = 10, original_model_path: str | None = None,
                         corrected_model_path: str | None = None) -> DataFrame:
    """Validation quality of the selected setting on the original and the corrected table.

    The corrected table is built as apply_corrections builds it and written
    once; both models are saved (at the given paths, or under the work
    folder).
    """
    samples = tables.wine_samples(spark, tables_dir)
    corrected_path = dataset_path(spark, tables_dir, "samples_corrected_for_training")
    corrected_samples(samples, tables.sample_corrections(spark, tables_dir)).select(
        *SAMPLE_COLUMNS).write.mode("overwrite").parquet(corrected_path)
    corrected = spark.read.parquet(corrected_path)
    out = []
    for name, src in [("original", samples), ("corrected", corrected)]:
        train, val = training_rows(src), validation_rows(src)
        model = fit_grade_model(train, num_trees, max_depth)
        given = original_model_path if name == "original" else corrected_model_path
        save_model(model, given or dataset_path(spark, tables_dir, "models", f"retrain-{name}"))
        m = evaluate(score(model, val, ["label"]))
        out.append((name, train.count(), m["n"], m["accuracy"], m["weighted_f1"]))
    return spark.createDataFrame(
        out, "input string, training_rows bigint, validation_rows bigint, "
             "validation_accuracy double, validation_f1 double")


# The same results as SQL for DuckDB (tables registered as views), used by the tests as an oracle.
_COMPLETE = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASUREMENTS)

HASH_FOLD_ASSIGN_SQL = """
SELECT DISTINCT sample_id,
       CAST(CAST(('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS BIGINT) % 3
            AS INTEGER) AS fold
FROM wine_samples WHERE dataset = 'train'
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT DISTINCT sample_id, [{', '.join(MEASUREMENTS)}] AS features
FROM wine_samples WHERE {_COMPLETE}
"""

SCALER_FIT_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM wine_samples
           WHERE dataset = 'train' AND isfinite(quality) AND quality >= 0 AND {_COMPLETE})
""" + "\n UNION ALL \n".join(
    f"SELECT {i + 1} AS position, '{m}' AS feature, CAST(count(*) AS BIGINT) AS n, avg({m}) AS mean, "
    f"stddev_samp({m}) AS std FROM t" for i, m in enumerate(MEASUREMENTS))

SCALER_TRANSFORM_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM wine_samples
           WHERE dataset = 'train' AND isfinite(quality) AND quality >= 0 AND {_COMPLETE}),
st AS (SELECT {', '.join(f'avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_std' for m in MEASUREMENTS)} FROM t),
s AS (SELECT DISTINCT sample_id, {', '.join(MEASUREMENTS)} FROM wine_samples WHERE {_COMPLETE})
SELECT sample_id, [{', '.join(f'CASE WHEN st.{m}_std = 0 THEN 0.0 ELSE (s.{m} - st.{m}_mean) / st.{m}_std END' for m in MEASUREMENTS)}] AS scaled
FROM s, st
"""
