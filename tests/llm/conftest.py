"""Fixture for checking that an operator uses only native DataFrame functions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import physical_plan


@pytest.fixture
def without_python(spark, monkeypatch) -> None:
    """Fail if a collect or Parquet write would run Python code on the executors."""
    dataframe_cls = type(spark.range(0))
    real_collect = dataframe_cls.collect
    real_parquet = DataFrameWriter.parquet

    def check_plan(df: DataFrame) -> DataFrame:
        assert not re.search(
            "EvalPython|InPandas|InArrow|ExistingRDD", physical_plan(df)
        )
        return df

    monkeypatch.setattr(
        dataframe_cls, "collect", lambda df: real_collect(check_plan(df))
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: real_parquet(check_plan(writer._df).write, path),
    )
