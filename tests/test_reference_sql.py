"""Every job of ``wardflow.plans.queries`` against its reference SQL, on two extracts:
the smallest scale and a copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

import wardflow.plans.expected_sql as E
import wardflow.plans.queries as Q
from tests.compare import assert_same, duck

NAMES = sorted(n.lower() for n in dir(E) if n.isupper() and not n.startswith("_"))
FOLDERS = ("odd", "sf0.001")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference(spark, folder, con, name):
    assert_same(getattr(Q, name)(spark, folder), con, getattr(E, name.upper()))
