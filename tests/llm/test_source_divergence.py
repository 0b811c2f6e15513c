"""The divergence of sources against DuckDB SQL that states the same result."""

import os

import duckdb
import pandas as pd
import pytest

from pitlane.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.compare import assert_same_rows


def stated(documents: pd.DataFrame) -> pd.DataFrame:
    with duckdb.connect() as con:
        con.register("documents", documents)
        return con.sql(SOURCE_DIVERGENCE_SQL).df()


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_equals_sql(spark, request, which):
    documents = spark.read.parquet(os.path.join(request.getfixturevalue(which), "documents.parquet"))
    assert_same_rows(source_divergence(documents).toPandas(), stated(documents.toPandas()))


def test_odd_rows(spark):
    """Nulls, sources without terms, a language without kept terms, ties, repeated rows and a long text."""
    rows = [
        ("en", "a", "Zoë's mill 12 mill"), ("en", "a", "mill river"), ("en", "b", "MILL river zoë"), ("en", "b", "MILL river zoë"), ("en", None, None),
        ("en", "c", "river " * 60_000), ("en", "d", "12 -- 7"), ("de", "a", "nur einmal"), ("de", "b", ""), (None, None, "mill"), (None, "a", "mill mill"),
        (None, "a", "mill"),
    ]
    table = spark.createDataFrame([(*row, 5, "x") for row in rows], "lang string, source string, text string, n int, term string").repartition(3)
    result = source_divergence(table).toPandas()
    assert_same_rows(result, stated(pd.DataFrame(rows, columns=["lang", "source", "text"])))
    assert set(result.query("lang == 'de'").value) == {0}
    assert source_divergence(table.limit(0)).count() == 0


def test_terms_in_several_slabs(spark, small_root, monkeypatch):
    documents = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    monkeypatch.setattr("pitlane.llm.source_divergence.SLAB_ROWS", 500)
    assert_same_rows(source_divergence(documents).toPandas(), stated(documents.toPandas()))
