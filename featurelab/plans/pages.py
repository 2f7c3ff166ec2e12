"""Scanned-page jobs: digit forms and score pages turned into ink, profiles, grids and shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import pixels as P
from featurelab.sources.tables import load_table

DIGIT_INK = 127
SHEET_INK = 200


def digit_ink(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    scans = load_table(spark, data_dir, "digit_scans")
    return P.dense_ink(scans, DIGIT_INK), scans.select("image_id", "height", "width")


def sheet_ink(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pages = load_table(spark, data_dir, "sheet_pages").select("image_id", "height", "width")
    return P.sparse_ink(load_table(spark, data_dir, "sheet_pixels"), SHEET_INK), pages


def page_binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ink pixels of digit forms (grey <= 127) and score pages (grey <= 200)."""
    d, _ = digit_ink(spark, data_dir)
    s, _ = sheet_ink(spark, data_dir)
    return (d.select(F.lit("digit").alias("source"), "image_id", "y", "x")
            .unionByName(s.select(F.lit("sheet").alias("source"), "image_id", "y", "x")))


def ink_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ink fraction of every row and column of each digit form."""
    ink, pages = digit_ink(spark, data_dir)
    return P.ink_profile(ink, pages)


def grid_line_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed grid lines of each digit form: prominent, separated peaks of its ink profile."""
    ink, pages = digit_ink(spark, data_dir)
    return P.profile_peaks(P.ink_profile(ink, pages), distance=10, prominence=0.4)


def digit_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ink count of each grid cell, labelled with its row's digit."""
    ink, pages = digit_ink(spark, data_dir)
    peaks = P.profile_peaks(P.ink_profile(ink, pages)).cache()
    return P.grid_cells(ink, peaks)


def ink_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-connected ink shapes of each digit form."""
    ink, pages = digit_ink(spark, data_dir)
    return P.connected_components(ink, pages)


def staff_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of staff-line rows on each score page."""
    ink, pages = sheet_ink(spark, data_dir)
    return P.line_row_runs(ink, pages)


def staff_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line spacing, staves, line thickness and band height of each score page."""
    ink, pages = sheet_ink(spark, data_dir)
    return P.staff_parameters(P.line_row_runs(ink, pages), pages)


def staff_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-page ink with staff lines erased and crossing strokes kept."""
    ink, pages = sheet_ink(spark, data_dir)
    ink = ink.cache()
    return P.remove_line_rows(ink, P.line_row_runs(ink, pages), pages)


def ink_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score-page ink opened with a 3 x 3 square."""
    ink, pages = sheet_ink(spark, data_dir)
    return P.opening(ink, pages, 3)


# Reference SQL (DuckDB dialect); tests compare the jobs above with these.

_DIGIT_INK = """
WITH px AS (SELECT image_id, width, height, unnest(pixels) AS grey, generate_subscripts(pixels, 1) - 1 AS i
            FROM digit_scans),
ink AS (SELECT image_id, CAST(i // width AS INT) AS y, CAST(i % width AS INT) AS x FROM px WHERE grey <= 127)
"""

_SHEET_INK = """
WITH ink AS (SELECT DISTINCT image_id, y, x FROM sheet_pixels WHERE grey <= 200)
"""

PAGE_BINARIZE_SQL = _DIGIT_INK + """,
sheet AS (SELECT DISTINCT image_id, y, x FROM sheet_pixels WHERE grey <= 200)
SELECT 'digit' AS source, image_id, y, x FROM ink UNION ALL SELECT 'sheet', image_id, y, x FROM sheet
"""

INK_PROFILE_SQL = _DIGIT_INK + """,
g AS (SELECT image_id, 'row' AS axis, unnest(range(height)) AS position, width AS span FROM digit_scans
      UNION ALL SELECT image_id, 'col', unnest(range(width)), height FROM digit_scans),
c AS (SELECT image_id, 'row' AS axis, y AS position, count(*) AS n FROM ink GROUP BY 1, 2, 3
      UNION ALL SELECT image_id, 'col', x, count(*) FROM ink GROUP BY 1, 2, 3)
SELECT g.image_id, g.axis, CAST(g.position AS INT) AS position, coalesce(c.n, 0) / g.span AS fraction
FROM g LEFT JOIN c USING (image_id, axis, position)
"""

STAFF_LINE_RUNS_SQL = _SHEET_INK + """,
lines AS (SELECT i.image_id, i.y FROM ink i JOIN sheet_pages p USING (image_id)
          GROUP BY i.image_id, i.y, p.width HAVING count(*) > p.width * 128.0 / 255),
k AS (SELECT image_id, y, y - row_number() OVER (PARTITION BY image_id ORDER BY y) AS g FROM lines)
SELECT image_id, CAST(min(y) AS INT) AS start, CAST(max(y) + 1 AS INT) AS "end" FROM k GROUP BY image_id, g
"""

STAFF_PARAMETERS_SQL = _SHEET_INK + """,
lines AS (SELECT i.image_id, i.y FROM ink i JOIN sheet_pages p USING (image_id)
          GROUP BY i.image_id, i.y, p.width HAVING count(*) > p.width * 128.0 / 255),
k AS (SELECT image_id, y, y - row_number() OVER (PARTITION BY image_id ORDER BY y) AS g FROM lines),
r AS (SELECT image_id, min(y) AS start, max(y) + 1 AS "end" FROM k GROUP BY image_id, g),
o AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY start) AS n FROM r),
s AS (SELECT image_id, count(*) AS runs, max("end" - start) AS thick,
             (max(start) FILTER (WHERE n = 5) - max(start) FILTER (WHERE n = 1)) // 4 AS sep FROM o GROUP BY 1)
SELECT p.image_id, CAST(CASE WHEN s.runs >= 5 THEN s.sep END AS INT) AS line_sep,
       CAST(coalesce(s.runs, 0) // 5 AS INT) AS n_lines, CAST(s.thick AS INT) AS line_thickness, 5 AS margin,
       CAST(CASE WHEN s.runs >= 5 THEN s.sep * 14 END AS INT) AS line_height
FROM sheet_pages p LEFT JOIN s USING (image_id)
"""

INK_MORPHOLOGY_SQL = _SHEET_INK + """,
o AS (SELECT unnest(range(-1, 2)) AS d),
pos AS (SELECT DISTINCT i.image_id, i.y + a.d AS y, i.x + b.d AS x FROM ink i, o a, o b),
er AS (SELECT pos.image_id, pos.y, pos.x FROM pos JOIN sheet_pages p USING (image_id)
       WHERE pos.y BETWEEN 0 AND p.height - 1 AND pos.x BETWEEN 0 AND p.width - 1
         AND NOT EXISTS (SELECT 1 FROM o a, o b
                         WHERE pos.y + a.d BETWEEN 0 AND p.height - 1 AND pos.x + b.d BETWEEN 0 AND p.width - 1
                           AND NOT EXISTS (SELECT 1 FROM ink j WHERE j.image_id = pos.image_id
                                           AND j.y = pos.y + a.d AND j.x = pos.x + b.d)))
SELECT DISTINCT e.image_id, e.y + a.d AS y, e.x + b.d AS x
FROM er e, o a, o b, sheet_pages p
WHERE p.image_id = e.image_id AND e.y + a.d BETWEEN 0 AND p.height - 1 AND e.x + b.d BETWEEN 0 AND p.width - 1
"""
