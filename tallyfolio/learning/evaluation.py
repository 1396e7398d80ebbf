"""Publish model predictions and evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, lit

from tallyfolio.sources.book import Book, Replace
from tallyfolio.sources.schemas import COUNT, TEXT, Table
from tallyfolio.sources.scratch import cached
from tallyfolio.sources.updates import Upsert

# One row per predictions table, with the evaluation metric for the model and its baseline.
MODEL_REPORT = Table(
    "model_report",
    {
        "predictions": TEXT,
        "measure": TEXT,
        "judged_rows": COUNT,
        "model": "double",
        "baseline": "double",
    },
    key=("predictions",),
)


def publish_predictions(
    book: Book,
    table: Table,
    predictions_df: DataFrame,
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> DataFrame:
    """Overwrite ``table`` with the predictions and upsert the mean model and baseline metrics into ``model_report``."""
    with cached(predictions_df):
        report_df = predictions_df.agg(
            lit(table.name).alias("predictions"),
            lit(metric_name).alias("measure"),
            count(model_metric).alias("judged_rows"),
            avg(model_metric).alias("model"),
            avg(baseline_metric).alias("baseline"),
        )
        book.commit(Replace(table, predictions_df), Upsert(MODEL_REPORT, report_df))
    return book.read(table)
