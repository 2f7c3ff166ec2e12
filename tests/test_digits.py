"""Digit samples: ink kept by resizing, turned copies, and what the classifier reads."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from featurelab.operators import pixels, samples
from featurelab.operators import shapes as shapes_of


def test_resizing_keeps_ink_up_to_the_scale(spark):
    # A bar of 3 by 20 pixels: the square around it has sides of 22, so 16 cells stand for 22 pixels.
    bar = [(1, y, x) for y in range(5, 25) for x in range(7, 10)]
    dot = [(2, 3, 3)]
    frame = spark.createDataFrame(bar + dot, "shape long, y int, x int")
    got = {r.shape: np.array(r.cells).reshape(16, 16) for r in samples.crop_and_resize(frame, ["shape"]).collect()}
    assert got[1].shape == (16, 16) and abs(got[1].sum() - 60 * (16 / 22) ** 2) < 1e-9
    assert got[1].max() <= 1 and got[1][:, :6].sum() == 0
    assert abs(got[2].sum() - 64) < 1e-9 and got[2][8:, 8:].min() == 1  # one pixel fills a quarter of its square


def test_runs_give_the_image_of_their_pixels(spark):
    runs = [(1, y, 3 + y % 4, 9 + 2 * y) for y in range(12)] + [(1, 20, 0, 1), (2, 5, 5, 6)]
    single = [(shape, y, x) for shape, y, x0, x1 in runs for x in range(x0, x1)]
    found = [{r.shape: r.cells for r in samples.crop_and_resize(frame, ["shape"]).collect()} for frame in (
        spark.createDataFrame(runs, "shape long, y int, x0 int, x1 int"), spark.createDataFrame(single, "shape long, y int, x int"))]
    assert found[0].keys() == {1, 2} and all(np.allclose(found[0][k], found[1][k]) for k in (1, 2))


def test_shapes_are_cut_at_grid_lines(spark):
    page = np.full((12, 15), 255)
    page[4:7, 3:6] = page[4, 6:9] = 0  # crosses from the first column of cells into the second
    page[9, 1] = page[10, 2] = 0  # joined at a corner, in the second row of cells
    page[0, 0] = 0  # outside of the grid
    scans = spark.createDataFrame([(7, 12, 15, page.ravel().tolist())], "image_id long, height int, width int, pixels array<int>")
    lines = spark.createDataFrame([(7, [2, 8, 12], [1, 6, 14])], "image_id long, rows array<int>, cols array<int>")
    packed = pixels.packed_ink(scans)
    shapes = {}
    for r in shapes_of.cell_runs(packed, lines).collect():
        shapes.setdefault((r.cell_row, r.cell_col, r.shape_id), set()).add((r.y, r.x0, r.x1, r.edge))
    assert sorted((row, col, sorted(runs)) for (row, col, _), runs in shapes.items()) == [
        (1, 1, [(4, 3, 6, True), (5, 3, 6, True), (6, 3, 6, True)]), (1, 2, [(4, 6, 9, True)]),
        (2, 1, [(9, 1, 2, True), (10, 2, 3, False)])]
    whole = shapes_of.scanned_runs(packed).collect()
    assert len({r.shape_id for r in whole}) == 3 and sum(r.x1 - r.x0 for r in whole) == 15


def test_sixteen_copies_with_the_original_first(spark):
    rng = np.random.default_rng(1)
    image = rng.random((16, 16))
    frame = spark.createDataFrame([("a", image.ravel().tolist()), ("b", [0.0] * 256)], "name string, cells array<double>")
    rows = samples.augment(frame).collect()
    made = {(r.name, r.variant): np.array(r.cells).reshape(16, 16) for r in rows}
    assert len(rows) == 32 and {v for _, v in made} == set(range(16))
    assert np.allclose(made["a", 0], image) and np.allclose(made["a", 8], image)  # angle 0, shift 0
    assert np.allclose(made["a", 9][:, 1:], image[:, :-1]) and not made["a", 9][:, 0].any()
    assert np.allclose(made["a", 7][:, :-1], image[:, 1:]) and not made["a", 7][:, -1].any()
    assert not any(made["b", v].any() for v in range(16))
    assert samples.augment(frame.where(F.lit(False))).count() == 0
