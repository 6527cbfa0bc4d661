"""Training and scoring straight from delivered ``;``-delimited files.

Each delivered line is a sample of its own: repeated lines count each time.
The files are given as a path or pattern of text files; without one, the
lines come from the ``sample_lines`` table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.grades import is_complete, is_finite
from cellar.ml.scoring import evaluate, score, score_any
from cellar.operators.classification import confusion_cells
from cellar.plans.modeling import metric_rows, saved_grade_model, save_with_reports, select_and_refit
from cellar.schema import MEASUREMENTS, QUALITY
from cellar.session import dataset_path
from cellar.sources import tables
from cellar.sources.delimited import parse_lines, read_delivered_files
from cellar.sources.sinks import write_report

# Grades run from 0 to 9.
GRADES = 10


def delivered_samples(lines: DataFrame) -> DataFrame:
    """One row per delivered data line: its place, measurements and label.

    A measurement that is no finite number is null, and so is the label of a
    grade outside 0 to 9. ``sample_id`` is the line's place.
    """
    grade = F.col(QUALITY)
    label = F.when(is_finite(grade) & (grade >= 0) & (grade < GRADES), grade.cast("int"))
    return parse_lines(lines).select(
        F.struct("file_name", "line_no").alias("sample_id"), "file_name", "line_no",
        *[F.when(is_finite(m), F.col(m)).alias(m) for m in MEASUREMENTS], label.alias("label"))


def delivered_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where train_files_job saves its model unless told otherwise."""
    return dataset_path(spark, tables_dir, "models", "grade-from-files")


def train_files_job(spark: SparkSession, tables_dir: str, training_files: str | None = None,
                    validation_files: str | None = None, model_path: str | None = None,
                    grid: list[tuple[int, int]] | None = None) -> DataFrame:
    """Tune, refit, validate and save the grade model from delivered files alone.

    A side without files takes its lines from ``sample_lines``, where files
    of 2026 validate and the others train. Rows need all measurements and a
    grade to be usable. The reports are those of train_job. Returns one row
    per input with its files, rows, usable rows and the model's quality there.
    """
    table = tables.sample_lines(spark, tables_dir)
    of_2026 = F.contains(F.col("file_name"), F.lit("/2026/"))
    lines = {
        "training": (read_delivered_files(spark, training_files) if training_files
                     else table.where(~of_2026)),
        "validation": (read_delivered_files(spark, validation_files) if validation_files
                       else table.where(of_2026)),
    }
    # Parsed once; tuning, the refit and the reports all read these rows.
    rows = {name: delivered_samples(part).persist(StorageLevel.MEMORY_AND_DISK)
            for name, part in lines.items()}
    try:
        usable = {name: part.where(is_complete() & F.col("label").isNotNull())
                  for name, part in rows.items()}
        _, trees, depth, model = select_and_refit(usable["training"], grid)
        on_validation = save_with_reports(
            spark, model_path or delivered_model_path(spark, tables_dir), model,
            usable["training"], usable["validation"], trees, depth)
        quality = {"training": evaluate(score(model, usable["training"], ["label"])),
                   "validation": on_validation}
        out = [(name, lines[name].select("file_name").distinct().count(), rows[name].count(),
                quality[name]["n"], quality[name]["accuracy"], quality[name]["weighted_f1"])
               for name in lines]
        return spark.createDataFrame(out, "input string, files bigint, rows bigint, usable bigint, "
                                          "accuracy double, weighted_f1 double")
    finally:
        for part in rows.values():
            part.unpersist()


def score_files_job(spark: SparkSession, tables_dir: str, files: str | None = None,
                    model_path: str | None = None, output_path: str | None = None) -> DataFrame:
    """Score every delivered line with the saved model; report the quality on graded ones.

    Without ``files`` all of ``sample_lines`` is scored. Lines with a missing
    measurement get no prediction. The scored table, and beside it
    (``<output>_report``) the class distribution, confusion matrix and
    metrics, are written. Fails when no model was saved.
    """
    model = saved_grade_model(spark, tables_dir,
                              model_path or delivered_model_path(spark, tables_dir))
    out = output_path or dataset_path(spark, tables_dir, "scored_files")
    lines = (read_delivered_files(spark, files) if files
             else tables.sample_lines(spark, tables_dir))
    scored = score_any(model, delivered_samples(lines), ["file_name", "line_no", "label"])
    scored.select("file_name", "line_no", "valid", "label", "prediction", "probability").write.mode(
        "overwrite").parquet(out)
    written = spark.read.parquet(out)
    cells = confusion_cells(written.where("label IS NOT NULL AND prediction IS NOT NULL")).persist()
    try:
        write_report(spark, {
            "class_distribution": cells.groupBy("label").agg(F.sum("count").alias("count")),
            "confusion_matrix": cells,
            "metrics": spark.createDataFrame(metric_rows(cells), "metric string, value double"),
        }, f"{out.rstrip('/')}_report")
    finally:
        cells.unpersist()
    return written
