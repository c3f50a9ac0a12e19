"""Small document tables, with odd rows, for the corpus operators."""

from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark, tmp_path):
    """Write documents given as (doc_id, text, source) and return the folder that holds them."""
    def write(rows, columns=COLUMNS, parts=3):
        folder = str(tmp_path / f"tables{len(os.listdir(tmp_path))}")
        full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
        if columns != COLUMNS:
            full = [r + tuple(f"own {r[0]}" for _ in columns.split(", ")[5:]) for r in full]
        spark.createDataFrame(full, columns).repartition(parts).write.parquet(f"{folder}/documents.parquet")
        return folder

    return write
