"""Siltline: configuration-driven loading of files into RAW, STAGING and CURATED tables on Spark."""

from siltline.config import ConfigError, Dataset, load_config, parse_config
from siltline.plans.refresh import Layers, refresh
from siltline.sources.bucket import Bucket
from siltline.storage.lake import Lake

__all__ = [
    "Bucket",
    "ConfigError",
    "Dataset",
    "Lake",
    "Layers",
    "load_config",
    "parse_config",
    "refresh",
]
