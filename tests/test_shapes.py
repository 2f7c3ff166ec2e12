"""Shapes of pages against a flood fill, hand-worked measures, and small drawn pages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from featurelab.operators import shapes as S
from featurelab.operators.pixels import connected_components

PIXEL = "image_id long, y int, x int"


def _flood(mask, diagonal):
    """The smallest y * width + x of the shape of every true cell, by a plain flood fill."""
    height, width = mask.shape
    found = {}
    near = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (diagonal or a == 0 or b == 0) and (a or b)]
    for y in range(height):
        for x in range(width):
            if mask[y, x] and (y, x) not in found:
                todo = [(y, x)]
                found[y, x] = y * width + x
                while todo:
                    a, b = todo.pop()
                    for c, d in near:
                        at = (a + c, b + d)
                        if 0 <= at[0] < height and 0 <= at[1] < width and mask[at] and at not in found:
                            found[at] = y * width + x
                            todo.append(at)
    return found


@pytest.mark.parametrize("diagonal", [True, False])
def test_labels_equal_a_flood_fill(diagonal):
    rng = np.random.default_rng(3)
    for share in (0.2, 0.45, 0.6, 0.9):
        mask = rng.random((40, 31)) < share
        y, x0, x1, label = S.label_runs(mask, diagonal)
        got = {(int(a), x): int(y[k] * 31 + x0[k]) for a, b, c, k in zip(y, x0, x1, label, strict=True) for x in range(b, c)}
        assert got == _flood(mask, diagonal)


def _page(spark, drawn: dict[int, list[str]]):
    """Ink and pages from drawings with # for ink."""
    ink = [(k, y, x) for k, rows in drawn.items() for y, row in enumerate(rows) for x, sign in enumerate(row) if sign == "#"]
    pages = [(k, len(rows), len(rows[0])) for k, rows in drawn.items()]
    return spark.createDataFrame(ink * 2, PIXEL), spark.createDataFrame(pages, "image_id long, height int, width int")


def test_measures_of_hand_worked_shapes(spark):
    ink, pages = _page(spark, {1: ["####....#", "####.....", "....#....", ".....#...", "......#.#"], 2: ["##.", "#..", "..."], 3: ["#"]})
    params = spark.createDataFrame([(1, 2), (2, 1), (3, None)], "image_id long, line_sep int")
    got = {(r.image_id, r.shape_id): r for r in S.measure_shapes(S.connected_runs(ink, pages), params).collect()}
    assert set(got) == {(1, 0), (1, 8), (1, 44), (2, 0)}
    flag = got[1, 0]  # a bar of 4 by 2 with a tail of three steps down to the right
    assert (flag.x, flag.y, flag.w, flag.h, flag.pixels) == (0, 0, 7, 5, 11)
    assert (flag.area, flag.width, flag.height, flag.aspectratio) == (11 / 4, 3.5, 2.5, 7 / 5)
    assert flag.extent == 11 / 35 and 30 < flag.angle < 45 and flag.faults == 0
    dot = got[1, 8]  # one pixel has no long axis
    assert (dot.solidity, dot.extent, dot.angle, dot.faults) == (1.0, 1.0, None, 1.0)
    corner = got[2, 0]  # three pixels of a square of four; the outline cuts half of the fourth off
    assert corner.solidity == 3 / 3.5 and corner.angle == 135.0


def test_holes_are_closed_white_without_the_edge(spark):
    ink, pages = _page(spark, {1: ["#####.", "#.#.#.", "##.##.", "#####.", "......"]})
    got = S.connected_runs(ink, pages, diagonal=False, holes=True).collect()
    assert sorted((r.shape_id, r.y, r.x0, r.x1) for r in got) == [(7, 1, 1, 2), (9, 1, 3, 4), (14, 2, 2, 3)]


def test_snapping_equals_a_search_of_all_staves(spark):
    rng = random.Random(2)
    bands = [(p, k, 40 + 90 * k + rng.randint(-9, 9)) for p in (1, 2) for k in range(4)]
    frame = spark.createDataFrame([(p, k, top, top + 33) for p, k, top in bands], "image_id long, staff int, top int, bottom int")
    shapes = [(rng.choice((1, 2)), k, 0, rng.randint(0, 400), 5, rng.randint(1, 30)) for k in range(200)]
    shapes.append((1, 999, 0, (bands[0][2] + bands[1][2] + 33) // 2, 5, 1))
    params = spark.createDataFrame([(1, 80), (2, 80)], "image_id long, line_height int")
    expected = {}
    for page, key, _, y, _, h in shapes:
        centres = [(top + top + 33) // 2 for p, _, top in bands if p == page]
        near = min(range(4), key=lambda k: (abs(centres[k] - (y + h // 2)), k))
        moved = y - centres[near] + int((near + 0.5) * 80)
        if moved >= 0 and moved + h <= 320:
            expected[key] = (near, moved)
    table = spark.createDataFrame(shapes, "image_id long, shape_id long, x int, y int, w int, h int")
    assert {r.shape_id: (r.staff, r.snapped_y) for r in S.snap_to_nearest(table, frame, params).collect()} == expected


def test_labelling_a_long_spiral_takes_one_pass_over_the_ink(spark, monkeypatch):
    page = np.zeros((41, 41), bool)
    y, x, dy, dx = 0, -1, 0, 1
    for steps in [41, *[n for k in range(40, 0, -2) for n in (k, k)]]:
        for _ in range(steps):
            y, x = y + dy, x + dx
            page[y, x] = True
        dy, dx = dx, -dy
    ink = spark.createDataFrame([(1, int(a), int(b)) for a, b in np.argwhere(page)] + [(2, 5, 7)], "image_id long, y int, x int")
    pages = spark.createDataFrame([(1, 41, 41), (2, 41, 41)], "image_id long, height int, width int")

    def written(*_):
        raise AssertionError("labelling wrote a table")

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    found = connected_components(ink, pages).collect()
    assert len(found) == page.sum() + 1
    assert {(r["image_id"], r["component_id"]) for r in found} == {(1, 0), (2, 5 * 41 + 7)}
