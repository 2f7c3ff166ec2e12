"""Chart numbers and note tables against plain loops over the same rows, and drawn symbols against their places."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter
from pathlib import Path

from featurelab.plans import explorer
from featurelab.session import materialize


def test_shuffle_files_go_once_a_table_is_written(spark):
    def kept():
        folder = Path(os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))
        return {f.name for f in folder.glob("**/blockmgr-*/*/shuffle_*")}

    before = kept()
    table = materialize(spark.range(10_000).repartition(5, "id"), "numbers")
    until = time.time() + 20
    while kept() - before and time.time() < until:
        time.sleep(0.2)
    assert not kept() - before and table.count() == 10_000


def test_chart_numbers_equal_a_plain_count(spark):
    rows = [(k, k * 0.37 if k % 9 else None, k % 3, ["a", "b ", None][k % 3], f"t{k}", k % 5 == 0, int(k % 4 == 0)) for k in range(101)]
    df = spark.createDataFrame(rows, "id long, x double, few int, text string, free string, flag boolean, target int")
    catalog = explorer.feature_catalog(df, "id", "target", "classification")
    got = {(r.feature, r.chart, r.level, r.lo, r.hi, r.target): r["count"] for r in explorer.chart_data(df, catalog, "target").collect()}
    want = Counter()
    values = [r[1] for r in rows if r[1] is not None]
    low, high = min(values), max(values)
    cuts = [low + b * (high - low) / 10 for b in range(10)] + [high]
    for b in range(10):
        for k in (0, 1):
            want["x", "histogram", None, cuts[b], cuts[b + 1], k] = sum(
                r[6] == k and r[1] is not None and cuts[b] <= r[1] and (r[1] < cuts[b + 1] or b == 9) for r in rows)
    for r in rows:
        want["few", "counts", None, float(r[2]), float(r[2]), r[6]] += 1
        want["text", "counts", r[3] or "Null", None, None, r[6]] += 1
        want["flag", "counts", str(r[5]), None, None, r[6]] += 1
    assert got == dict(want)  # a text that differs in every row has no chart


def _symbols(spark, drawn):
    rows = [(n, 1, ord(tag), cx, cy, cx - w // 2, cy - h // 2, w, h) for n, (tag, cx, cy, w, h) in enumerate(drawn, 1)]
    params = spark.createDataFrame([(1, 10, 2, 1, 5, 140, 1000)],
                                   "image_id long, line_sep int, n_lines int, line_thickness int, margin int, line_height int, width int")
    return spark.createDataFrame(rows, "symbol_id long, image_id long, tag int, cx int, cy int, x int, y int, w int, h int"), params
