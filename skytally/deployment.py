"""Deployment configuration for the three pipeline stages, loaded from a TOML file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from skytally.jobs.cities import build_cities_from_lines
from skytally.operators.windows import Windows
from skytally.schemas import FEEDS, RESPONSE_SCHEMA, TABLE_SCHEMAS
from skytally.session import materialize
from skytally.sinks.database import DatabaseConfig
from skytally.sources.city_files import read_city_lines
from skytally.sources.endpoints import Endpoints
from skytally.sources.topics import FolderTopic, KafkaConfig, Topic
from skytally.workspace import Workspace


@dataclass(frozen=True)
class Inputs:
    """Input settings: the city list (Parquet or `.csv`) and the response landing directories."""

    cities: str
    weather: str
    air: str
    format: str = "parquet"
    files_per_batch: int | None = None
    patience: str | None = None


@dataclass(frozen=True)
class Deployment:
    workspace: Workspace
    inputs: Inputs
    windows: Windows
    endpoints: Endpoints | None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Deployment":
        """Load the TOML config, expanding `${NAME}` environment variables in its values."""
        settings = _expand_env_vars(tomllib.loads(Path(path).read_text()))
        inputs = Inputs(**settings.pop("inputs"))
        windows = Windows(**settings.pop("windows", {}))
        for section, config_cls in {
            "kafka": KafkaConfig,
            "database": DatabaseConfig,
            "endpoints": Endpoints,
        }.items():
            if section in settings:
                settings[section] = config_cls(**settings[section])
        endpoints = settings.pop("endpoints", None)
        return cls(Workspace(spark, **settings), inputs, windows, endpoints)

    def cities(self) -> DataFrame:
        spark = self.workspace.spark
        path = self.inputs.cities
        if path.endswith(".csv"):
            return materialize(build_cities_from_lines(read_city_lines(spark, path)))
        return spark.read.schema(TABLE_SCHEMAS["cities"]).parquet(path)

    def responses(self) -> dict[str, Topic]:
        spark, inputs = self.workspace.spark, self.inputs
        return {
            feed: FolderTopic(
                spark,
                landing_dir,
                RESPONSE_SCHEMA,
                inputs.files_per_batch,
                inputs.format,
            )
            for feed, landing_dir in zip(FEEDS, (inputs.weather, inputs.air))
        }


def _expand_env_vars(value: object) -> object:
    if isinstance(value, Mapping):
        return {key: _expand_env_vars(child) for key, child in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
