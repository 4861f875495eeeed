"""Shared fixtures for the Spark session and test data directories."""

import pytest

from loanrisk.ml.forest import DefaultModel
from tests import odd_tables, support


@pytest.fixture(scope="session")
def spark():
    return support.create_spark_session()


@pytest.fixture(scope="session")
def small_dir():
    return support.get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return support.get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def forest_inputs(monkeypatch):
    """Record the DataFrames passed to ``DefaultModel.predict_binned``, which scores every row."""
    inputs = []
    original_predict = DefaultModel.predict_binned

    def predict_spy(self, df, *args, **kwargs):
        inputs.append(df)
        return original_predict(self, df, *args, **kwargs)

    monkeypatch.setattr(DefaultModel, "predict_binned", predict_spy)
    return inputs
