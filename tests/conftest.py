"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import duckdb
import pytest

from freshet.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", shuffle_partitions=8, driver_memory="8g", checkpoint_dir=ckpt)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def _duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("graph_edges", "graph_nodes", "responses", "run_history", "attempt_logs", "catalog_entries",
                 "agent_answers", "model_answers", "downloads", "file_cells", "period_labels", "triple_exports",
                 "followup_responses", "release_cadences"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf):
    return _duck_over(sf)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return _duck_over(odd)


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def rows(df):
    return [tuple(r) for r in df.collect()]
