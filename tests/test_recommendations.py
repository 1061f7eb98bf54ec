"""Recommendations are the best by score, leave out what a customer has and follow a customer's taste."""

import numpy as np
import pandas as pd

from starmart.operators.keys import dense_ids
from starmart.plans.warehouse import facts, shared_warehouse
from starmart.sources.store import Warehouse


def test_dense_ids_have_no_gaps(spark, tmp_path):
    ids = dense_ids(spark.range(1000).selectExpr("id * 7 % 500 AS code"), "code", "number", str(tmp_path / "ids")).collect()
    assert sorted(r.number for r in ids) == list(range(500)) and len({r.code for r in ids}) == 500
