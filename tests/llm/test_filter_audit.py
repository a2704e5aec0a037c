"""The filter audit against its reference SQL, and on odd rows made up for the test."""

from __future__ import annotations

import pytest

from marketlake.llm import filter_audit, filter_audit_sql
from tests import compare

DOCS = "doc_id long, text string, lang string, mask int, part string, first string"
LABELS = "doc_id long, quality int, toxic int, part string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_effects_equal_every_document_in_every_order(spark, scale):
    source = compare.data_dir(scale)
    got = filter_audit.document_filter_effects(spark, source)
    assert compare.diff(got, compare.duck(source), filter_audit_sql.DOCUMENT_FILTER_EFFECTS_SQL) is None


def test_odd_documents(spark):
    long = " ".join(f"w{n}" for n in range(60_000))
    rows = [(1, None, None, 0, "x", "y"), (2, "", "", 0, "x", "y"), (None, " \n", "", 0, "x", "y"), (4, long, "", 0, "x", "y"),
            (4, long, "", 0, "x", "y"), (5, "A#", "en", 0, "x", "y")]
    labels = spark.createDataFrame([(2, 1, None, "p"), (2, 0, 1, "p"), (None, 1, 1, "p")], LABELS)
    found = filter_audit.filter_effects(filter_audit.failures(spark, spark.createDataFrame(rows, DOCS), labels)).collect()
    assert len(found) == 2 * 600
    step = {(r.part, r.filter_order, r.step): r for r in found}
    # Short texts go first; of the two long rows with one id neither is a copy of the other.
    assert step["", "ABCDE", 1][4:10] == (2, 3, 0, 2, 1, 1)
    assert step["", "ABCDE", 5][4:10] == (2, 0, 1, 0, 0, 0)
    assert step["", "EABCD", 1][4:10] == (4, 1, 0, 0, 1, 1)
    assert step["en", "DABCE", 1][4:10] == (0, 1, 0, 0, 0, 0)
    assert {r.shapley for r in found if r.part == "en" and r.filter == "D"} == {40}


def test_no_documents(spark):
    cells = filter_audit.failures(spark, spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.filter_effects(cells).collect() == []
