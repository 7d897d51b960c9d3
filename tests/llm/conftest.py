from __future__ import annotations

import pytest

from fleetlens.session import build_session, work_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", app_name="fleetlens-tests", shuffle_partitions=8,
                            **{"spark.driver.memory": "8g"})
    work_dir(session)
    yield session


@pytest.fixture
def documents(spark):
    """Rows of (doc_id, text, lang, source) as a table with clashing extra columns."""

    def make(rows):
        schema = ("doc_id long, text string, lang string, source string, fingerprint string, component_id long, "
                  "size long, id long, score double, piece int")
        return spark.createDataFrame([(*r, "x", 1, 2, 3, 0.5, 4) for r in rows], schema)

    return make
