from __future__ import annotations

import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parent))

import corpus


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(corpus.documents(), corpus.SCHEMA).repartition(3).cache()
