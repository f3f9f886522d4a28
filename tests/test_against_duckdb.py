"""Every product with a DuckDB statement gives the same rows as that statement.

Run on the smallest data set and on the odd copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import re

import pytest

from comparison import compare
from promotally import jobs
from promotally.plans import duckdb_sql

PRODUCTS = sorted(n[:-4].lower() for n in re.findall(r"^([A-Z_]+_SQL) = ", open(duckdb_sql.__file__).read(), re.M)
                  if hasattr(jobs, n[:-4].lower()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("product", PRODUCTS)
def test_matches_duckdb(spark, data_dir, folder, product):
    root = f"{data_dir}/{folder}"
    problems = compare(getattr(jobs, product)(spark, root), root, getattr(duckdb_sql, product.upper() + "_SQL"))
    assert not problems, "\n".join(problems)
