"""Pixel-table jobs over many decoded pages at once.

Images are tables: dense scans as ``(image_id, height, width, pixels array<int>)`` and sparse
ink as ``(image_id, y, x)`` rows. Every join, window and aggregate below is keyed by
``image_id`` (plus row, column or grid cell), so the work is spread over pages and grows with
their number; windows never span more than one page row or one page.

Files of runs and pixels compress so well that their size says little about the rows they hold, less still once
runs are spread out to pixels. Joins of such tables are therefore asked to merge, so that none is sent whole to
every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.operators.shapes import connected_pixels, connected_runs


def dense_ink(scans: DataFrame, threshold: int = 127) -> DataFrame:
    """(image_id, y, x) of every pixel with grey <= threshold; pixel i is at (i div width, i mod width)."""
    px = scans.select("image_id", "width", F.posexplode("pixels").alias("i", "grey"))
    return px.where(F.col("grey") <= threshold).select(
        "image_id", (F.col("i") / F.col("width")).cast("int").alias("y"), F.pmod(F.col("i"), F.col("width")).alias("x"))


def packed_ink(scans: DataFrame, threshold: int = 127) -> DataFrame:
    """The ink of whole scans, a bit for each pixel from the top left: image_id, height, width, ink.

    Steps that need a page as a whole shuffle it in this form, which is far smaller than a row for each pixel.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ink = [np.packbits(pc.fill_null(pixels.values, threshold + 1).to_numpy(zero_copy_only=False) <= threshold).tobytes()
                   if pixels.is_valid else b"" for pixels in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ink, pa.binary())], ["image_id", "height", "width", "ink"])

    return scans.select("image_id", "height", "width", "pixels").mapInArrow(pack, "image_id long, height int, width int, ink binary")


def sparse_ink(pixels: DataFrame, threshold: int = 200) -> DataFrame:
    """Distinct (image_id, y, x) of non-white pixel rows with grey <= threshold."""
    return pixels.where(F.col("grey") <= threshold).select("image_id", "y", "x").distinct()


def ink_profile(ink: DataFrame, pages: DataFrame) -> DataFrame:
    """Ink fraction of every row (over width) and column (over height), empty ones included."""
    rows = ink.groupBy("image_id", F.col("y").alias("position")).count().withColumn("axis", F.lit("row"))
    cols = ink.groupBy("image_id", F.col("x").alias("position")).count().withColumn("axis", F.lit("col"))
    counts = rows.unionByName(cols)
    grid_rows = pages.select("image_id", F.lit("row").alias("axis"), F.col("width").alias("span"),
                             F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("position"))
    grid_cols = pages.select("image_id", F.lit("col").alias("axis"), F.col("height").alias("span"),
                             F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("position"))
    grid = grid_rows.unionByName(grid_cols)
    return grid.join(counts, ["image_id", "axis", "position"], "left").select(
        "image_id", "axis", F.col("position").cast("int"),
        (F.coalesce(F.col("count"), F.lit(0)) / F.col("span")).alias("fraction"))


def find_peaks(values: np.ndarray, distance: int = 10, prominence: float = 0.4) -> list[tuple[int, float, float]]:
    """Local maxima (middle of a plateau), thinned tallest-first to ``distance``, then filtered by
    prominence. Returns (position, height, prominence)."""
    x = np.asarray(values, dtype=float)
    n = len(x)
    peaks = []
    i = 1
    while i < n - 1:
        if x[i - 1] < x[i]:
            j = i
            while j + 1 < n and x[j + 1] == x[i]:
                j += 1
            if j + 1 < n and x[j + 1] < x[i]:
                peaks.append((i + j) // 2)
            i = j + 1
        else:
            i += 1
    if not peaks:
        return []
    keep = np.ones(len(peaks), dtype=bool)
    order = sorted(range(len(peaks)), key=lambda k: (-x[peaks[k]], peaks[k]))
    for k in order:
        if not keep[k]:
            continue
        for m in range(len(peaks)):
            if m != k and keep[m] and abs(peaks[m] - peaks[k]) < distance:
                keep[m] = False
    out = []
    for k, p in enumerate(peaks):
        if not keep[k]:
            continue
        h = x[p]
        left = p
        lmin = h
        while left > 0 and x[left - 1] <= h:
            left -= 1
            lmin = min(lmin, x[left])
        right = p
        rmin = h
        while right < n - 1 and x[right + 1] <= h:
            right += 1
            rmin = min(rmin, x[right])
        prom = h - max(lmin, rmin)
        if prom >= prominence:
            out.append((p, float(h), float(prom)))
    return out


def profile_peaks(profile: DataFrame, distance: int = 10, prominence: float = 0.4) -> DataFrame:
    """Peaks of every (image_id, axis) series; one series is one page row or column profile."""
    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        found = find_peaks(pdf["fraction"].to_numpy(), distance, prominence)
        pos = pdf["position"].to_numpy()
        return pd.DataFrame({
            "image_id": [pdf["image_id"].iloc[0]] * len(found), "axis": [pdf["axis"].iloc[0]] * len(found),
            "position": [int(pos[p]) for p, _, _ in found], "height": [h for _, h, _ in found],
            "prominence": [r for _, _, r in found]})
    return profile.groupBy("image_id", "axis").applyInPandas(
        per_series, "image_id long, axis string, position int, height double, prominence double")


def grid_cells(ink: DataFrame, peaks: DataFrame) -> DataFrame:
    """Ink per grid cell: cell_row = row edges <= y, cell_col = column edges <= x; rows of a
    ten-row grid (eleven edges) are labelled with their digit 1..9, 0."""
    edges = peaks.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("axis") == "row", F.col("position")))).alias("rows"),
        F.array_sort(F.collect_list(F.when(F.col("axis") == "col", F.col("position")))).alias("cols"))
    cells = ink.join(edges, "image_id", "left").select(
        "image_id",
        F.size(F.filter(F.coalesce("rows", F.array().cast("array<int>")), lambda e: e <= F.col("y"))).alias("cell_row"),
        F.size(F.filter(F.coalesce("cols", F.array().cast("array<int>")), lambda e: e <= F.col("x"))).alias("cell_col"),
        F.size(F.coalesce("rows", F.array().cast("array<int>"))).alias("n_rows"))
    digit = F.when((F.col("n_rows") == 11) & F.col("cell_row").between(1, 9), F.col("cell_row")).when(
        (F.col("n_rows") == 11) & (F.col("cell_row") == 10), F.lit(0))
    return cells.groupBy("image_id", "cell_row", "cell_col", "n_rows").agg(F.count(F.lit(1)).alias("ink")).select(
        "image_id", F.col("cell_row").cast("int"), F.col("cell_col").cast("int"), F.col("ink").cast("bigint"),
        digit.cast("int").alias("digit"))


def horizontal_runs(ink: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ink pixels in each page row: (image_id, y, x0, x1)."""
    w = Window.partitionBy("image_id", "y").orderBy("x")
    keyed = ink.withColumn("__k", F.col("x") - F.row_number().over(w))
    return keyed.groupBy("image_id", "y", "__k").agg(F.min("x").alias("x0"), F.max("x").alias("x1")).drop("__k")


def connected_components(ink: DataFrame, pages: DataFrame) -> DataFrame:
    """8-connected shapes: one row per ink pixel with component_id = min(y·width + x) of its shape.

    Each page is labelled in one pass over its runs of ink, so the ink is shuffled once, however the shapes wind.
    """
    last = ink.groupBy("image_id").agg((F.max("y") + 1).alias("height"))
    sizes = last.join(pages.select("image_id", "width").distinct(), "image_id").where("width > 0")
    runs = connected_runs(ink.dropna(subset=["y", "x"]), sizes)
    return connected_pixels(runs).select("image_id", "y", "x", F.col("shape_id").alias("component_id"))


def line_row_runs(ink: DataFrame, pages: DataFrame, ratio: float = 128 / 255) -> DataFrame:
    """Maximal runs of rows whose ink count exceeds width × ratio: (image_id, start, end exclusive)."""
    counts = ink.groupBy("image_id", "y").count().join(pages.select("image_id", "width"), "image_id")
    lines = counts.where(F.col("count") > F.col("width") * ratio).select("image_id", "y")
    w = Window.partitionBy("image_id").orderBy("y")
    keyed = lines.withColumn("__k", F.col("y") - F.row_number().over(w))
    return keyed.groupBy("image_id", "__k").agg(F.min("y").alias("start"), (F.max("y") + 1).alias("end")).select(
        "image_id", F.col("start").cast("int"), F.col("end").cast("int"))


def staff_parameters(runs: DataFrame, pages: DataFrame, margin: int = 5, band: int = 14) -> DataFrame:
    """line_sep, staves, thickness, margin and band height per page from its line-row runs."""
    per = runs.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("r"), F.max(F.col("end") - F.col("start")).alias("thick"))
    n = F.coalesce(F.size("r"), F.lit(0))
    sep = F.when(n >= 5, F.floor((F.col("r")[4]["start"] - F.col("r")[0]["start"]) / 4).cast("int"))
    return pages.select("image_id").join(per, "image_id", "left").select(
        "image_id", sep.alias("line_sep"), F.floor(n / 5).cast("int").alias("n_lines"),
        F.col("thick").cast("int").alias("line_thickness"), F.lit(margin).alias("margin"),
        (sep * band).cast("int").alias("line_height"))


def remove_line_rows(ink: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Erase staff-line runs, keeping the strokes that cross them.

    Runs apply from the top, each to the page left by the previous one: rows start..end of a run
    become the union of rows start-1 and end. A run starting right after the previous run's end
    row reads that modified row, so its sources are the whole chain's first ``start-1`` row and
    every ``end`` row of the chain up to itself, all in the original ink.
    """
    r = runs.join(pages.select("image_id", "height"), "image_id").where(
        (F.col("start") >= 1) & (F.col("end") < F.col("height")))
    w = Window.partitionBy("image_id").orderBy("start")
    chained = r.withColumn("__new_chain", F.when(F.lag("end").over(w) == F.col("start") - 1, 0).otherwise(1))
    chained = chained.withColumn("__chain", F.sum("__new_chain").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cw = Window.partitionBy("image_id", "__chain").orderBy("start")
    chained = chained.withColumn("__head", F.first("start").over(cw)).withColumn(
        "__ends", F.collect_list("end").over(cw.rowsBetween(Window.unboundedPreceding, 0)))
    sources = chained.select("image_id", "start", "end",
                             F.explode(F.array_union(F.array(F.col("__head") - 1), F.col("__ends"))).alias("src"))
    src_cols = sources.join(ink.withColumnRenamed("y", "src").hint("merge"), ["image_id", "src"]).select(
        "image_id", "start", "end", "x").distinct()
    new_rows = src_cols.select("image_id", F.explode(F.sequence("start", "end")).alias("y"), "x")
    affected = chained.select("image_id", F.explode(F.sequence("start", "end")).alias("y"))
    kept = ink.join(affected, ["image_id", "y"], "left_anti")
    return kept.unionByName(new_rows.select("image_id", "y", "x")).distinct()


def _neighbourhood(df: DataFrame, size: int) -> DataFrame:
    r = size // 2
    offs = F.sequence(F.lit(-r), F.lit(r))
    return df.withColumn("__dy", F.explode(offs)).withColumn("__dx", F.explode(offs))


def erode(ink: DataFrame, pages: DataFrame, size: int = 3) -> DataFrame:
    """A position stays ink when its whole size × size square is ink (off-page counts as ink)."""
    spread = _neighbourhood(ink, size).select("image_id", (F.col("y") - F.col("__dy")).alias("y"),
                                               (F.col("x") - F.col("__dx")).alias("x"))
    counts = spread.groupBy("image_id", "y", "x").count()
    p = pages.select("image_id", "height", "width")
    r = size // 2
    on_rows = F.least(F.col("y") + r, F.col("height") - 1) - F.greatest(F.col("y") - r, F.lit(0)) + 1
    on_cols = F.least(F.col("x") + r, F.col("width") - 1) - F.greatest(F.col("x") - r, F.lit(0)) + 1
    return (counts.join(p, "image_id")
            .where((F.col("y") >= 0) & (F.col("y") < F.col("height")) & (F.col("x") >= 0) & (F.col("x") < F.col("width"))
                   & (F.col("count") == on_rows * on_cols))
            .select("image_id", "y", "x"))


def dilate(ink: DataFrame, pages: DataFrame, size: int = 3) -> DataFrame:
    """A page position becomes ink when any position of its size × size square is ink."""
    p = pages.select("image_id", "height", "width")
    grown = _neighbourhood(ink, size).select("image_id", (F.col("y") + F.col("__dy")).alias("y"),
                                              (F.col("x") + F.col("__dx")).alias("x"))
    return (grown.join(p, "image_id")
            .where((F.col("y") >= 0) & (F.col("y") < F.col("height")) & (F.col("x") >= 0) & (F.col("x") < F.col("width")))
            .select("image_id", "y", "x").distinct())


def opening(ink: DataFrame, pages: DataFrame, size: int = 3) -> DataFrame:
    return dilate(erode(ink, pages, size), pages, size)
