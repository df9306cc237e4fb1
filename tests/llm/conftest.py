"""Tables that the corpus tests build themselves."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, kept int, shard string"


@pytest.fixture()
def documents(spark):
    """Makes a documents table of (doc_id, text) rows, with further columns whose names operators use too."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", len(t or ""), "x", 1, "y") for i, t in rows], COLUMNS)

    return make
