"""Persistence for the linear challenger model: its Spark ML pipeline and feature extraction settings."""

import json
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tonegauge.filesystem import Location
from tonegauge.operators.naive_bayes import Settings


def save_challenger(
    spark: SparkSession, challenger: PipelineModel, settings: Settings, path: str
) -> None:
    """Save a challenger model to a new directory. Fails if the directory exists."""
    with Location(spark, path).staged() as staging_dir:
        challenger.save((staging_dir / "pipeline").uri)
        (staging_dir / "settings.json").create_text(json.dumps(asdict(settings)))


def load_challenger(spark: SparkSession, path: str) -> tuple[PipelineModel, Settings]:
    """Load a saved challenger model and its training settings. Fails if the model is missing."""
    model_dir = Location(spark, path)
    model_dir.require("Challenger")
    settings = Settings(**json.loads((model_dir / "settings.json").read_text()))
    return PipelineModel.load((model_dir / "pipeline").uri), settings
