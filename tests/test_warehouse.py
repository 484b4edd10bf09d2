"""The warehouse writer: segments, replaces over a base, retried segments."""

from __future__ import annotations

import os
import tempfile

from courtside.sources.tables import Warehouse


def test_append_replace_and_retried_segment(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    wh.append(spark.createDataFrame([(1,)], "x int"), "t")
    wh.append(spark.createDataFrame([(2,)], "x int"), "t")
    assert sorted(r.x for r in wh.read("t").collect()) == [1, 2]

    wh.replace(spark.createDataFrame([(10,)], "x int"), "t")
    assert [r.x for r in wh.read("t").collect()] == [10]
    assert sorted(r.x for r in wh.read("t", before=2).collect()) == [1, 2]

    # a stream batch retried with the same index: a second attempt, nothing removed
    first = wh.write_segment(spark.createDataFrame([(20,)], "x int"), "s", "replace", 0)
    second = wh.write_segment(spark.createDataFrame([(21,)], "x int"), "s", "replace", 0)
    assert first != second and os.path.exists(first) and os.path.exists(second)
    assert [r.x for r in wh.read("s").collect()] == [21]
    wh.write_segment(spark.createDataFrame([(30,)], "x int"), "s", "replace", 1)
    assert [r.x for r in wh.read("s").collect()] == [30]
    assert [r.x for r in wh.read("s", before=1).collect()] == [21]


def test_uncommitted_attempt_is_not_read(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    wh = Warehouse(spark, root)
    wh.write_segment(spark.createDataFrame([(1,)], "x int"), "s", "replace", 0)
    os.makedirs(f"{root}/s/000000000.replace.1")  # an attempt that never committed
    assert [r.x for r in wh.read("s").collect()] == [1]
    third = wh.write_segment(spark.createDataFrame([(2,)], "x int"), "s", "replace", 0)
    assert third.endswith(".replace.2")
    assert [r.x for r in wh.read("s").collect()] == [2]
