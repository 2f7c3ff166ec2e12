"""Connected shapes of scanned pages, as rows of pixels that lie side by side, and what can be measured on them.

A shape is a set of runs: ``image_id``, ``shape_id``, ``y`` and the columns ``x0`` to ``x1`` (exclusive). Its id
is the smallest ``y * width + x`` of its pixels. Pages are spread over the cluster; one page, which paper
bounds, is labelled in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUNS = "image_id long, shape_id long, y int, x0 int, x1 int"
MEASURES = ("area", "width", "height", "aspectratio", "extent", "solidity", "angle", "faults")


def label_runs(mask: np.ndarray, diagonal: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs (y, x0, x1) of the true cells of a page, and for each the number of its shape's first run."""
    steps = np.diff(np.pad(mask, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    y, x0 = np.nonzero(steps == 1)
    x1 = np.nonzero(steps == -1)[1]
    row, reach = mask.shape[1] + 2, int(diagonal)
    first = np.searchsorted(y * row + x1, (y + 1) * row + x0 - reach, side="right")
    last = np.searchsorted(y * row + x0, (y + 1) * row + x1 + reach, side="left")
    count = np.maximum(last - first, 0)
    above = np.repeat(np.arange(len(y)), count)
    below = np.arange(len(above)) - np.repeat(count.cumsum() - count, count) + np.repeat(first, count)
    label = np.arange(len(y))
    while True:
        a, b = label[above], label[below]
        apart = a != b
        if not apart.any():
            return y, x0, x1, label
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label != label[label]).any():
            label = label[label]


def connected_runs(ink: DataFrame, pages: DataFrame, diagonal: bool = True, holes: bool = False) -> DataFrame:
    """The shapes of the ink of each page (see the module), joined at sides and, with ``diagonal``, corners.

    With ``holes`` they are the shapes of the white instead, without those that reach the edge of the page.
    Repeated pixels count once, and pixels outside the page are ignored.
    """
    def label(page: pa.Table) -> pa.Table:
        image, height, width = (page.column(c)[0].as_py() for c in ("image_id", "height", "width"))
        at, across = page.column("y").to_numpy(), page.column("x").to_numpy()
        inside = (at >= 0) & (at < height) & (across >= 0) & (across < width)
        mask = np.zeros((height, width), bool)
        mask[at[inside], across[inside]] = True
        y, x0, x1, shape = label_runs(~mask if holes else mask, diagonal)
        if holes:
            outer = np.zeros(len(y), bool)
            outer[shape[(y == 0) | (y == height - 1) | (x0 == 0) | (x1 == width)]] = True
            inner = ~outer[shape]
            ids = (y * width + x0)[shape][inner]
            y, x0, x1 = y[inner], x0[inner], x1[inner]
        else:
            ids = (y * width + x0)[shape]
        return pa.table({"image_id": np.full(len(y), image, np.int64), "shape_id": ids.astype(np.int64),
                         "y": y.astype(np.int32), "x0": x0.astype(np.int32), "x1": x1.astype(np.int32)})

    # A merge puts each page together, as the grouping needs it anyway.
    sized = ink.select("image_id", "y", "x").hint("merge").join(pages.select("image_id", "height", "width"), "image_id")
    return sized.groupBy("image_id").applyInArrow(label, RUNS)


def _page_mask(page: pa.Table) -> np.ndarray:
    """The ink of one page from its packed scans; several scans of a page lie on top of each other."""
    mask = np.zeros((max(page.column("height").to_pylist()), max(page.column("width").to_pylist())), bool)
    for height, width, ink in zip(*(page.column(c).to_pylist() for c in ("height", "width", "ink")), strict=True):
        bits = np.unpackbits(np.frombuffer(ink, np.uint8), count=height * width)
        mask[:height, :width] |= bits.reshape(height, width).astype(bool)
    return mask


def scanned_runs(packed: DataFrame) -> DataFrame:
    """The shapes of packed scans (see the module), joined at sides and corners."""
    def label(page: pa.Table) -> pa.Table:
        mask = _page_mask(page)
        y, x0, x1, shape = label_runs(mask, True)
        return pa.table({"image_id": np.full(len(y), page.column("image_id")[0].as_py(), np.int64),
                         "shape_id": (y * mask.shape[1] + x0)[shape].astype(np.int64),
                         "y": y.astype(np.int32), "x0": x0.astype(np.int32), "x1": x1.astype(np.int32)})

    return packed.where("image_id IS NOT NULL").groupBy("image_id").applyInArrow(label, RUNS)


def cell_runs(packed: DataFrame, lines: DataFrame) -> DataFrame:
    """The shapes within each cell of the grids of packed scans, cut where they cross into the next cell.

    ``lines`` has the grid lines of each page, sorted, as ``rows`` and ``cols``. Cells count from 1, ``shape_id``
    tells the shapes of a page apart, and ``edge`` marks runs that touch the edge of their cell.
    """
    def label(page: pa.Table) -> pa.Table:
        rows, cols = (np.array(page.column(c)[0].as_py(), np.int64) for c in ("rows", "cols"))
        mask = _page_mask(page)[rows[0]: rows[-1], cols[0]: cols[-1]]
        # An empty line between cells keeps their shapes apart.
        for axis, edges in enumerate((rows, cols)):
            mask = np.insert(mask, edges[1:-1] - edges[0], False, axis=axis)
        at, across = (np.insert(np.arange(e[0], e[-1]), e[1:-1] - e[0], -1) for e in (rows, cols))
        y, x0, x1, shape = label_runs(mask, True)
        y, x0, x1 = at[y], across[x0], across[x1 - 1] + 1
        row, col = np.searchsorted(rows, y, side="right"), np.searchsorted(cols, x0, side="right")
        edge = (y == rows[row - 1]) | (y == rows[row] - 1) | (x0 == cols[col - 1]) | (x1 == cols[col])
        whole = {"cell_row": row, "cell_col": col, "shape_id": shape, "y": y, "x0": x0, "x1": x1}
        return pa.table({"image_id": np.full(len(y), page.column("image_id")[0].as_py(), np.int64),
                         **{name: values.astype(np.int32) for name, values in whole.items()}, "edge": edge})

    gridded = packed.join(lines.where((F.size("rows") > 1) & (F.size("cols") > 1)), "image_id")
    return gridded.groupBy("image_id").applyInArrow(
        label, "image_id long, cell_row int, cell_col int, shape_id int, y int, x0 int, x1 int, edge boolean")


def connected_pixels(runs: DataFrame) -> DataFrame:
    return runs.select("image_id", "shape_id", "y", F.explode(F.sequence("x0", F.col("x1") - 1)).alias("x"))


def pixels_of(runs: DataFrame) -> DataFrame:
    return connected_pixels(runs).drop("shape_id")


def hull_area(y: np.ndarray, x0: np.ndarray, x1: np.ndarray) -> float:
    """The area of the smallest convex outline around runs, whose pixels are unit squares."""
    rows = np.unique(y)
    left, right = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
    place = np.searchsorted(rows, y)
    np.minimum.at(left, place, x0)
    np.maximum.at(right, place, x1)
    area = 0.0
    for edge, side in ((left, 1), (right, -1)):
        chain: list[tuple[int, int]] = []
        for x, row in zip(edge.tolist(), rows.tolist(), strict=True):
            for point in ((x, row), (x, row + 1)):
                while len(chain) > 1 and side * ((chain[-1][0] - chain[-2][0]) * (point[1] - chain[-2][1])
                                                 - (chain[-1][1] - chain[-2][1]) * (point[0] - chain[-2][0])) >= 0:
                    chain.pop()
                chain.append(point)
        area -= side * sum((a[0] + b[0]) * (b[1] - a[1]) / 2 for a, b in zip(chain, chain[1:], strict=False))
    return area


def _measure(runs: pa.Table) -> pa.Table:
    image = runs.column("image_id")[0].as_py()
    ids, y, x0, x1 = (runs.column(c).to_numpy().astype(np.int64) for c in ("shape_id", "y", "x0", "x1"))
    order = np.lexsort((x0, y, ids))
    ids, y, x0, x1 = ids[order], y[order], x0[order], x1[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts)

    n = x1 - x0
    pixels, sum_x, sum_y = total(n), total(n * (x0 + x1 - 1)) / 2, total(n * y)
    squares = total(((x1 - 1) * x1 * (2 * x1 - 1) - (x0 - 1) * x0 * (2 * x0 - 1)) // 6)
    cx, cy = sum_x / pixels, sum_y / pixels
    across, down = squares - cx * sum_x, total(n * y * y) - cy * sum_y
    both = total(n * (x0 + x1 - 1) * y) / 2 - cx * sum_y
    left, top = np.minimum.reduceat(x0, starts), np.minimum.reduceat(y, starts)
    w, h = np.maximum.reduceat(x1, starts) - left, np.maximum.reduceat(y, starts) - top + 1
    ends = np.r_[starts[1:], len(ids)]
    hull = np.array([hull_area(y[a:b], x0[a:b], x1[a:b]) for a, b in zip(starts, ends, strict=True)])
    round_ = (np.abs(both) < 1e-6) & (np.abs(across - down) < 1e-6)
    angle = np.degrees(np.arctan2(2 * both, across - down)) / 2 % 180
    return pa.table({
        "image_id": np.full(len(starts), image, np.int64), "shape_id": ids[starts],
        "cx": cx.astype(np.int32), "cy": cy.astype(np.int32), "x": left.astype(np.int32), "y": top.astype(np.int32),
        "w": w.astype(np.int32), "h": h.astype(np.int32), "pixels": pixels, "solidity": pixels / hull,
        "angle": pa.array(angle, mask=round_), "faults": round_.astype(float)})


def measure_shapes(runs: DataFrame, params: DataFrame) -> DataFrame:
    """One row for each shape: whole centroid, box, pixels, and eight measures in units of the staff spacing.

    ``area`` is in squares of the spacing ``line_sep`` of ``params``, ``width`` and ``height`` in spacings.
    ``extent`` is the share of the box that is filled, ``solidity`` that of the convex outline. ``angle`` is that
    of the long axis by second moments, in degrees from 0 to 180, downwards from the right; a shape without a
    longer axis has none, and ``faults`` is 1. Shapes on pages without a spacing are left out.
    """
    found = runs.groupBy("image_id").applyInArrow(_measure, """
        image_id long, shape_id long, cx int, cy int, x int, y int, w int, h int, pixels long, solidity double,
        angle double, faults double""")
    sep = F.col("line_sep")
    return (found.join(params.where("line_sep > 0").select("image_id", "line_sep"), "image_id")
            .select("image_id", "shape_id", "cx", "cy", "x", "y", "w", "h", "pixels",
                    (F.col("pixels") / (sep * sep)).alias("area"), (F.col("w") / sep).alias("width"),
                    (F.col("h") / sep).alias("height"), (F.col("w") / F.col("h")).alias("aspectratio"),
                    (F.col("pixels") / (F.col("w") * F.col("h"))).alias("extent"), "solidity", "angle", "faults"))


def staff_bands(line_runs: DataFrame) -> DataFrame:
    """The rows from the first to the fifth line of every staff: image_id, staff, top, bottom (exclusive)."""
    order = Window.partitionBy("image_id").orderBy("start")
    staff = F.expr("(line - 1) div 5").cast("int").alias("staff")
    return (line_runs.withColumn("line", F.row_number().over(order)).groupBy("image_id", staff)
            .agg(F.min("start").alias("top"), F.max("end").alias("bottom"), F.count(F.lit(1)).alias("lines"))
            .where("lines = 5").drop("lines"))


def isolate_staves(ink: DataFrame, pages: DataFrame, bands: DataFrame, rule_share: float = 1 / 3) -> DataFrame:
    """Keep the ink that lies in a staff or is connected to one; titles, text and vertical rules go.

    A column with more than ``rule_share`` of the page's height in ink is a rule.
    """
    heights = pages.select("image_id", "height")
    rules = (ink.groupBy("image_id", "x").count().join(heights, "image_id")
             .where(F.col("count") > F.col("height") * rule_share).select("image_id", "x"))
    runs = connected_runs(ink.join(rules, ["image_id", "x"], "left_anti"), pages)
    rows = bands.select("image_id", F.explode(F.sequence("top", F.col("bottom") - 1)).alias("y"))
    held = runs.join(rows.hint("merge"), ["image_id", "y"], "left_semi").select("image_id", "shape_id").distinct()
    return pixels_of(runs.join(held.hint("merge"), ["image_id", "shape_id"], "left_semi"))


def fillable(holes: DataFrame, params: DataFrame, least: float = 0.05, most: float = 0.8) -> DataFrame:
    """The holes (runs) whose area is between ``least`` and ``most`` squares of the staff spacing."""
    sizes = holes.groupBy("image_id", "shape_id").agg(F.sum(F.col("x1") - F.col("x0")).alias("size"))
    square = F.col("line_sep") * F.col("line_sep")
    kept = sizes.join(params.select("image_id", "line_sep"), "image_id").where(
        (F.col("size") > least * square) & (F.col("size") < most * square))
    return holes.join(kept.select("image_id", "shape_id").hint("merge"), ["image_id", "shape_id"], "left_semi")


def snap_to_nearest(shapes: DataFrame, bands: DataFrame, params: DataFrame) -> DataFrame:
    """Move each shape to the staff whose centre is nearest to its own, all staves getting bands of one height.

    The first staff wins a tie. Adds ``staff`` and ``snapped_y``; shapes pushed off the page are left out.
    """
    centres = bands.groupBy("image_id").agg(F.collect_list(F.struct(
        "staff", F.expr("(top + bottom) div 2").cast("int").alias("centre"))).alias("centres"), F.count(F.lit(1)).alias("staves"))
    middle = F.col("y") + F.expr("h div 2").cast("int")
    nearest = F.array_min(F.transform("centres", lambda c: F.struct(F.abs(c["centre"] - middle).alias("far"), c["staff"].alias("staff"),
                                                                    c["centre"].alias("centre"))))
    moved = (shapes.join(centres, "image_id").join(params.select("image_id", "line_height"), "image_id")
             .withColumn("near", nearest).withColumn("staff", F.col("near.staff"))
             .withColumn("snapped_y", F.col("y") - F.col("near.centre")
                         + ((F.col("staff") + 0.5) * F.col("line_height")).cast("int")))
    on_page = (F.col("snapped_y") >= 0) & (F.col("snapped_y") + F.col("h") <= F.col("staves") * F.col("line_height"))
    return moved.where(on_page).select(*shapes.columns, "staff", "snapped_y")
