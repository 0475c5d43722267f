"""Streaming jobs over arriving prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig
from demandcast.operators.serve import parse_requests, score_requests


def answer_stream(requests_stream: DataFrame, models: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answers to requests as they arrive: a stateless stream-static join with the current models."""
    return score_requests(parse_requests(requests_stream), models, config)


def first_copies_stream(requests_stream: DataFrame) -> DataFrame:
    """Per request id: the copy received first (raw fields) and how many copies arrived so far."""
    first = F.min_by(F.struct("sent_at", "received_at", "date", "store", "item"), F.col("received_at"))
    return (
        requests_stream.groupBy("request_id")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("n_copies"))
        .select("request_id", "_f.sent_at", "_f.received_at", "_f.date", "_f.store", "_f.item", "n_copies")
    )
