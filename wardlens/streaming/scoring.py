"""Streaming inference for prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlens.models.scoring import Scorer
from wardlens.operators.predictions import PREDICTED_COLUMNS
from wardlens.streaming.sinks import start_parquet_sink


def score_requests(
    requests_df: DataFrame,
    model_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the models once, then score valid requests and append the predictions to a table."""
    scored_df = Scorer.load(requests_df.sparkSession, model_dir).answer_requests(
        requests_df
    )
    predictions_df = scored_df.select("request_id", "route", *PREDICTED_COLUMNS)
    return start_parquet_sink(predictions_df, table_dir, checkpoint_dir, interval)
