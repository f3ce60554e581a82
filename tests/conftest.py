"""Shared fixtures: one local Spark session and the data folders.

The folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy
with nulls, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest

from mailledger.session import build_session
from tests import bruteforce as bf


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="mailledger-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_dir) -> str:
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def world(folder):
    facts = {m: bf.derive(r) for m, r in bf.first_rows(bf.load(folder, "mail_messages")).items()}
    pairs = bf.directory_pairs(bf.load(folder, "sender_directory"))
    ledger = bf.ledger(folder)
    return {"facts": facts, "pairs": pairs, "ledger": ledger, "seasons": bf.load(folder, "fishing_seasons"),
            "directory": bf.load(folder, "sender_directory"), "blobs": bf.load(folder, "mail_attachments"),
            "messages": bf.load(folder, "mail_messages")}
