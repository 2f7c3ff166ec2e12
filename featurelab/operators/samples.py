"""Small square images of single shapes: cut out, resized, turned and shifted."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANGLES = (-15.0, -7.5, 0.0, 7.5, 15.0)
SHIFTS = (-1, 0, 1)


def _overlap(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """How much of each cell from 0 to ``size`` lies between start and end, a row for each pair."""
    cells = np.arange(size)
    return np.maximum(np.minimum(end[:, None], cells + 1) - np.maximum(start[:, None], cells), 0.0)


def crop_and_resize(pixels: DataFrame, keys: Sequence[str], size: int = 16) -> DataFrame:
    """One ``size`` by ``size`` image for each shape: ``keys`` and ``cells``, row by row, from 0 to 1.

    ``pixels`` has the distinct pixels of each shape (``y``, ``x``), or its runs (``y``, ``x0``, ``x1``, exclusive).
    The square around the middle of its box reaches half of the longer side plus one each way. A pixel adds to each
    cell it covers the share of the cell that it covers, so the ink of an image is that of the shape times the square
    of the scale.
    """
    ends = ("x0", "x1") if "x0" in pixels.columns else ("x", F.col("x") + 1)
    run = F.struct(*[F.col(c).cast("int").alias(n) if isinstance(c, str) else c.cast("int").alias(n)
                     for c, n in zip(("y", *ends), ("y", "x0", "x1"), strict=True)])
    shapes = pixels.groupBy(*keys).agg(F.collect_list(run).alias("runs"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = np.zeros((batch.num_rows, size, size))
            offsets = batch.column(0).offsets.to_numpy()
            offsets, runs = offsets - offsets[0], batch.column(0).flatten()
            y, x0, x1 = (runs.field(k).to_numpy() for k in range(3))
            for k, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
                top, left = y[a:b].min(), x0[a:b].min()
                high, wide = y[a:b].max() + 1 - top, x1[a:b].max() - left
                half = max(high, wide) // 2 + 1
                top, left, scale = top + high // 2 - half, left + wide // 2 - half, size / (2 * half)
                down = _overlap((y[a:b] - top) * scale, (y[a:b] + 1 - top) * scale, size)
                images[k] = down.T @ _overlap((x0[a:b] - left) * scale, (x1[a:b] - left) * scale, size)
            cells = pa.array(np.minimum(images, 1.0).ravel())
            at = pa.array(np.arange(0, len(cells) + 1, size * size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.ListArray.from_arrays(at, cells)], [*keys, "cells"])

    kinds = dict(pixels.dtypes)
    return shapes.select("runs", *keys).mapInArrow(draw, ", ".join([*[f"`{k}` {kinds[k]}" for k in keys], "cells array<double>"]))


def turned(size: int, angle: float, shift: int) -> np.ndarray:
    """The matrix that turns a flat image by ``angle`` degrees about its middle and moves it ``shift`` to the right.

    Each cell takes the four cells around the place it came from, by their nearness; outside is empty.
    """
    matrix = np.zeros((size * size, size * size))
    cos, sin, middle = np.cos(np.radians(angle)), np.sin(np.radians(angle)), size / 2
    for y in range(size):
        for x in range(size):
            dx, dy = x - shift - middle, y - middle
            from_x, from_y = cos * dx - sin * dy + middle, sin * dx + cos * dy + middle
            left, top = int(np.floor(from_x)), int(np.floor(from_y))
            for row, down in ((top, 1 - (from_y - top)), (top + 1, from_y - top)):
                for column, across in ((left, 1 - (from_x - left)), (left + 1, from_x - left)):
                    # Cells that the shift pushes over the edge do not come back on the other side.
                    if 0 <= row < size and 0 <= column < size and 0 <= x - shift < size:
                        matrix[y * size + x, row * size + column] += down * across
    return matrix


def augment(samples: DataFrame, size: int = 16, angles: Sequence[float] = ANGLES, shifts: Sequence[int] = SHIFTS) -> DataFrame:
    """Each sample (``cells``) and its turned and shifted copies, numbered by ``variant``; the original is 0."""
    variants = np.stack([np.eye(size * size), *[turned(size, a, s) for a in angles for s in shifts]])
    rest = [f for f in samples.schema if f.name not in ("cells", "variant")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1_000):
                some = batch.slice(first, 1_000)
                flat = some.column(0).flatten().to_numpy().reshape(some.num_rows, size * size)
                made = np.einsum("vij,nj->nvi", variants, flat, optimize=True).reshape(-1)
                rows = pa.array(np.repeat(np.arange(some.num_rows), len(variants)))
                cells = pa.ListArray.from_arrays(np.arange(0, len(made) + 1, size * size, dtype=np.int32), pa.array(made))
                yield pa.RecordBatch.from_arrays(
                    [cells, pa.array(np.tile(np.arange(len(variants), dtype=np.int32), some.num_rows)),
                     *[c.take(rows) for c in some.columns[1:]]], ["cells", "variant", *[f.name for f in rest]])

    schema = ", ".join(["cells array<double>", "variant int", *[f"`{f.name}` {f.dataType.simpleString()}" for f in rest]])
    return samples.select("cells", *[f.name for f in rest]).mapInArrow(compute, schema)
