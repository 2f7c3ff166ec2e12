"""Dataset exploration jobs over the applicant tables: load, type, profile and rank columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import numeric_columns, pearson
from featurelab.operators import profile
from featurelab.operators.correlation import correlation_pairs, correlations_with
from featurelab.operators.quantiles import exact_quantiles, group_medians
from featurelab.plans.credit import top_by_abs_r
from featurelab.session import materialize, output_dir
from featurelab.sources.files import write_table
from featurelab.sources.tables import load_table


def _train(spark, data_dir):
    return load_table(spark, data_dir, "application_train")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent of every application_train column."""
    return profile.missing_values(_train(spark, data_dir))


def dominant_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five applicant columns most dominated by one value."""
    return profile.dominant_value_share(_train(spark, data_dir), 5)


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five applicant text columns with the most distinct values."""
    return profile.category_cardinality(_train(spark, data_dir), 5)


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct applicants per credit type (exact for small counts)."""
    bureau = load_table(spark, data_dir, "bureau").select("credit_type", "sk_id_curr")
    out = profile.approx_distinct_by(bureau, "credit_type", "sk_id_curr")
    return out.select("credit_type", F.col("approx").alias("approx_applicants"))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each occupation, missing included."""
    return profile.value_counts(_train(spark, data_dir).select("occupation_type"), "occupation_type")


def stacked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits per (credit status, credit type) pair."""
    b = load_table(spark, data_dir, "bureau")
    return b.groupBy("credit_active", "credit_type").agg(F.count("*").cast("bigint").alias("count"))


def grouped_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median outstanding debt per credit type and status."""
    b = load_table(spark, data_dir, "bureau").dropna(subset=["credit_type", "amt_credit_sum_debt"])
    medians = exact_quantiles(b, ["credit_type", "credit_active"], ["amt_credit_sum_debt"], [0.5])
    return medians.select("credit_type", "credit_active", F.col("n").alias("rows"), F.col("q")[0].alias("median_debt"))


def letter_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter values (depths 1..4) of credit amounts per credit status."""
    b = load_table(spark, data_dir, "bureau").select("credit_active", "amt_credit_sum")
    return profile.letter_values(b, "credit_active", "amt_credit_sum", 4)


def shared_edge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of ext_source_3 per outcome on shared edges."""
    return profile.shared_edge_histogram(_train(spark, data_dir), "ext_source_3", "target", 10)


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of ext_source_3 per outcome on a 100-point grid."""
    return profile.density_by_class(_train(spark, data_dir), "ext_source_3", "target", 100)


CLASS_SUMMARY_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3", "days_birth", "amt_credit")


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation with default and per-outcome medians of key measures."""
    df = _train(spark, data_dir).select("target", *CLASS_SUMMARY_COLUMNS)
    row = df.agg(*[pearson(c, "target").alias(c) for c in CLASS_SUMMARY_COLUMNS])
    correlations = row.unpivot([], list(CLASS_SUMMARY_COLUMNS), "column", "r")
    medians = (exact_quantiles(df, ["target"], CLASS_SUMMARY_COLUMNS, [0.5]).groupBy("column")
               .agg(*[F.max(F.when(F.col("target") == k, F.col("q")[0])).alias(f"median_{k}") for k in (0, 1)]))
    return correlations.join(F.broadcast(medians), "column", "left").select("column", "r", "median_0", "median_1")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of numeric applicant columns (pairwise-complete rows)."""
    df = _train(spark, data_dir)
    return correlation_pairs(df, numeric_columns(df.schema, exclude={"sk_id_curr"}))


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten applicant measures most correlated with default."""
    df = _train(spark, data_dir)
    cols = numeric_columns(df.schema, exclude={"sk_id_curr", "target"})
    return top_by_abs_r(correlations_with(df, "target", cols), 10, "column")


def levels_by_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer organisation types ranked by the median income of their applicants."""
    df = _train(spark, data_dir)
    types = df.select(F.col("organization_type").alias("type")).distinct()
    medians = group_medians(df, ["organization_type"], "amt_income_total", "median_income")
    med = types.join(medians, F.col("type").eqNullSafe(F.col("organization_type")), "left").select(
        F.col("type").alias("organization_type"), "median_income")
    order = [F.asc_nulls_last("median_income"), F.asc_nulls_last("organization_type")]
    return med.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "organization_type", "median_income")


def discrete_feature_list(spark: SparkSession, data_dir: str, ratio: float = 0.05) -> DataFrame:
    """Columns with fewer distinct non-null values than ``ratio`` of the rows."""
    df = _train(spark, data_dir)
    rows = df.count()
    counts = profile.distinct_counts(df, df.columns)
    kept = [(c, n) for c, n in counts.items() if n < ratio * rows]
    return spark.createDataFrame(kept, "column string, distinct bigint")


COMPLETE_FEATURES = ("amt_credit", "amt_annuity", "amt_goods_price", "ext_source_2", "days_birth", "name_income_type")


def incomplete_columns(df: DataFrame, features) -> DataFrame:
    """(column, nulls) for each chosen column that still holds a NULL."""
    report = profile.missing_values(df.select(*features))
    return report.where(F.col("missing") > 0).select("column", F.col("missing").alias("nulls"))


def require_complete(df: DataFrame, features) -> DataFrame:
    """Keep the chosen columns; raise naming every one that still has NULLs."""
    bad = incomplete_columns(df, features).collect()
    if bad:
        raise ValueError("columns with missing values: " + ", ".join(f"{r.column} ({r.nulls})" for r in bad))
    return df.select(*features)


def complete_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen model columns that still have missing values (empty when complete)."""
    return incomplete_columns(_train(spark, data_dir), COMPLETE_FEATURES)


def load_dataset(train: DataFrame, test: DataFrame, task: str | None = None) -> dict:
    """Identify id, target and task of a train/test pair.

    The id is the first test column; the target is the single column only train has (the
    load fails otherwise); fewer than 10 distinct targets means classification.
    """
    only_train = [c for c in train.columns if c not in test.columns]
    if len(only_train) != 1:
        raise ValueError(f"train must have exactly one column test lacks, found {only_train}")
    target = only_train[0]
    if task is None:
        n = train.select(F.count_distinct(target)).first()[0]
        task = "classification" if n < 10 else "regression"
    return {"id": test.columns[0], "target": target, "task": task}


def feature_catalog(df: DataFrame, id_col: str, target: str, task: str) -> DataFrame:
    """name, role, feature_type ('cat', 'pnum' for <= 10 distinct numeric values, else 'num')."""
    numeric = numeric_columns(df.schema)
    counts = profile.distinct_counts(df, numeric)
    rows = []
    for f in df.schema.fields:
        role = "id" if f.name == id_col else "target" if f.name == target else "feature"
        if f.name in counts:
            ftype = "pnum" if counts[f.name] <= 10 else "num"
        else:
            ftype = "cat"
        rows.append((f.name, role, ftype, False, task))
    return df.sparkSession.createDataFrame(rows, "name string, role string, feature_type string, isdropped boolean, task string")


def fill_categorical_nulls(df: DataFrame) -> DataFrame:
    """Text and boolean columns as text with NULL as the level 'Null'."""
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("string", "boolean"):
            txt = F.col(f.name).cast("string")
            if f.dataType.typeName() == "boolean":
                txt = F.when(F.col(f.name), F.lit("True")).when(~F.col(f.name), F.lit("False"))
            out.append(F.coalesce(txt, F.lit("Null")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def explorer_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the applicant pair as a dataset, write its feature catalog and working copies."""
    train, test = _train(spark, data_dir), load_table(spark, data_dir, "application_test")
    ds = load_dataset(train, test)
    catalog = feature_catalog(train, ds["id"], ds["target"], ds["task"])
    out = output_dir(spark, "explorer_dataset")
    write_table(catalog, f"{out}/catalog", "overwrite")
    write_table(fill_categorical_nulls(train), f"{out}/train", "overwrite")
    write_table(fill_categorical_nulls(test), f"{out}/test", "overwrite")
    return spark.read.parquet(f"{out}/catalog")


def chart_data(df: DataFrame, catalog: DataFrame, target: str, bins: int = 10, ratio: float = 0.05) -> DataFrame:
    """The numbers behind one chart for every feature, split by outcome.

    A feature typed 'num' gets a histogram of equal ``bins`` between its extremes, empty bins included; any other
    gets the count of each value, unless more than ``ratio`` of the rows are distinct values. All features are
    counted in one pass over the table.
    """
    types = {r["name"]: r["feature_type"] for r in catalog.where("role = 'feature'").collect()}
    numbers = set(numeric_columns(df.schema))
    counted = [c for c, kind in types.items() if kind != "num"]
    measured = [c for c, kind in types.items() if kind == "num"]
    distinct, rows = profile.distinct_counts(df, counted), df.count()
    ends = df.agg(F.count(F.lit(1)), *[f(F.col(c).cast("double")) for c in measured for f in (F.min, F.max)]).first()[1:]
    edges = {c: [lo + b * (hi - lo) / bins for b in range(bins)] + [hi]
             for c, lo, hi in zip(measured, ends[::2], ends[1::2], strict=True) if lo is not None}

    def cell(feature, level=None, number=None, at=None, shown=True) -> Column:
        return F.struct(F.lit(feature).alias("feature"), F.lit(level).cast("string").alias("level"),
                        F.lit(number).cast("double").alias("number"), F.lit(at).cast("int").alias("bin"), F.lit(shown).alias("shown"))

    texts = fill_categorical_nulls(df)
    cells = [cell(c, number=F.col(c)) if c in numbers else cell(c, level=F.coalesce(F.col(c).cast("string"), F.lit("Null")))
             for c in counted if distinct[c] <= ratio * rows]
    for c, cuts in edges.items():
        above = sum((F.col(c).cast("double") >= cut).cast("int") for cut in cuts[1:-1])
        cells.append(cell(c, at=above, shown=F.col(c).isNotNull()))
    counts = (texts.select(target, F.explode(F.array(*cells)).alias("cell")).select(target, "cell.*").where("shown")
              .groupBy("feature", "level", "number", "bin", target).count()) if cells else None
    schema = f"feature string, bin int, lo double, hi double, {target} {dict(df.dtypes)[target]}"
    outcomes = [r[0] for r in df.select(target).distinct().collect()] if edges else []
    grid = df.sparkSession.createDataFrame(
        [(c, b, cuts[b], cuts[b + 1], k) for c, cuts in edges.items() for b in range(bins) for k in outcomes], schema)
    if counts is None:
        return grid.select("feature", F.lit("histogram").alias("chart"), F.lit(None).cast("string").alias("level"), "lo", "hi",
                           target, F.lit(0).cast("bigint").alias("count"))
    counts = materialize(counts, "chart_counts")
    in_bin = counts.where("bin IS NOT NULL").select(
        F.col("feature").alias("__feature"), F.col("bin").alias("__bin"), F.col(target).alias("__target"), "count")
    same = ((F.col("feature") == F.col("__feature")) & (F.col("bin") == F.col("__bin")) & F.col(target).eqNullSafe(F.col("__target")))
    histograms = grid.join(in_bin, same, "left").select(
        "feature", F.lit("histogram").alias("chart"), F.lit(None).cast("string").alias("level"), "lo", "hi", target,
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    values = counts.where("bin IS NULL").select(
        "feature", F.lit("counts").alias("chart"), "level", F.col("number").alias("lo"), F.col("number").alias("hi"), target, "count")
    return histograms.unionByName(values)


def explorer_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart numbers of every applicant feature, split by default."""
    train, test = _train(spark, data_dir), load_table(spark, data_dir, "application_test")
    ds = load_dataset(train, test)
    return chart_data(train, feature_catalog(train, ds["id"], ds["target"], ds["task"]), ds["target"])


EXEMPLAR_COLUMNS = ("ext_source_2", "ext_source_3", "days_birth", "amt_credit")


def exemplar_distance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank applicants by squared distance to the first defaulter in standardised space."""
    df = _train(spark, data_dir).dropna(subset=list(EXEMPLAR_COLUMNS)).select("sk_id_curr", "target", *EXEMPLAR_COLUMNS)
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in EXEMPLAR_COLUMNS],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in EXEMPLAR_COLUMNS]).first()
    z = {c: (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"]) for c in EXEMPLAR_COLUMNS}
    ex = df.where(F.col("target") == 1).orderBy("sk_id_curr").limit(1).select(
        *[z[c].alias(c) for c in EXEMPLAR_COLUMNS]).first()
    if ex is None:
        return spark.createDataFrame([], "sk_id_curr bigint, distance double, rank bigint")
    dist = sum(((z[c] - F.lit(ex[c])) * (z[c] - F.lit(ex[c])) for c in EXEMPLAR_COLUMNS), F.lit(0.0))
    scored = df.select("sk_id_curr", dist.alias("distance"))
    return profile.global_rank(scored, ["distance", "sk_id_curr"]).select(
        "sk_id_curr", "distance", F.col("rank").cast("bigint"))


# Reference SQL (DuckDB dialect); tests compare the jobs above with these.

MISSING_VALUE_REPORT_SQL = """
WITH t AS (SELECT * FROM application_train),
u AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM t) UNPIVOT INCLUDE NULLS (v FOR "column" IN (COLUMNS(*))))
SELECT "column", CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS missing,
       round_even(100.0 * count(*) FILTER (WHERE v IS NULL) / count(*), 1) AS percent
FROM u GROUP BY 1
"""

DOMINANT_VALUE_SHARE_SQL = """
WITH u AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
           UNPIVOT (v FOR "column" IN (COLUMNS(*)))),
c AS (SELECT "column", v, count(*) AS n FROM u GROUP BY 1, 2),
s AS (SELECT "column", max(n) / (SELECT count(*) FROM application_train) AS share FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY share DESC, "column") AS INT) AS rank, "column", share
FROM s ORDER BY rank LIMIT 5
"""

CATEGORY_CARDINALITY_SQL = """
WITH u AS (SELECT * FROM application_train UNPIVOT (v FOR "column" IN (name_contract_type, code_gender,
             flag_own_car, flag_own_realty, name_type_suite, name_income_type, name_education_type,
             name_family_status, occupation_type, organization_type))),
d AS (SELECT "column", CAST(count(DISTINCT v) AS BIGINT) AS "distinct" FROM u GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY "distinct" DESC, "column") AS INT) AS rank, "column", "distinct"
FROM d ORDER BY rank LIMIT 5
"""

APPROX_CATEGORY_CARDINALITY_SQL = None  # approximate by design; tests check the error bound

VALUE_COUNTS_SQL = """
SELECT occupation_type, CAST(count(*) AS BIGINT) AS "count",
       count(*) / (SELECT count(*) FROM application_train) AS share
FROM application_train GROUP BY 1
"""

STACKED_COUNTS_SQL = """
SELECT credit_active, credit_type, CAST(count(*) AS BIGINT) AS "count" FROM bureau GROUP BY 1, 2
"""

GROUPED_STATISTIC_SQL = """
SELECT credit_type, credit_active, CAST(count(*) AS BIGINT) AS "rows",
       quantile_cont(amt_credit_sum_debt, 0.5) AS median_debt
FROM bureau WHERE credit_type IS NOT NULL AND amt_credit_sum_debt IS NOT NULL GROUP BY 1, 2
"""

LETTER_VALUE_SUMMARY_SQL = """
WITH v AS (SELECT credit_active, amt_credit_sum AS x FROM bureau WHERE amt_credit_sum IS NOT NULL),
q AS (SELECT credit_active,
             quantile_cont(x, [0.5, 0.5, 0.25, 0.75, 0.125, 0.875, 0.0625, 0.9375]) AS q FROM v GROUP BY 1),
o AS (SELECT v.credit_active, count(*) FILTER (WHERE x < q.q[7] OR x > q.q[8]) AS outside
      FROM v JOIN q ON v.credit_active IS NOT DISTINCT FROM q.credit_active GROUP BY 1),
d AS (SELECT unnest([1, 2, 3, 4]) AS depth)
SELECT q.credit_active, CAST(d.depth AS INT) AS depth, q.q[2 * d.depth - 1] AS lower, q.q[2 * d.depth] AS upper,
       CAST(o.outside AS BIGINT) AS outside
FROM q CROSS JOIN d JOIN o ON q.credit_active IS NOT DISTINCT FROM o.credit_active
"""

SHARED_EDGE_HISTOGRAM_SQL = """
WITH v AS (SELECT target, ext_source_3 AS x FROM application_train WHERE ext_source_3 IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
b AS (SELECT target, CASE WHEN m.w = 0 THEN 0 ELSE least(9, CAST(floor((x - m.lo) / m.w) AS INT)) END AS bin
      FROM v, m),
grid AS (SELECT DISTINCT target, unnest(range(10)) AS bin FROM v)
SELECT g.target, CAST(g.bin AS INT) AS bin, m.lo + g.bin * m.w AS lo,
       CASE WHEN g.bin = 9 THEN m.hi ELSE m.lo + (g.bin + 1) * m.w END AS hi,
       CAST((SELECT count(*) FROM b WHERE b.target = g.target AND b.bin = g.bin) AS BIGINT) AS "count"
FROM grid g, m
"""

CLASS_DENSITY_CURVES_SQL = """
WITH v AS (SELECT target, ext_source_3 AS x FROM application_train WHERE ext_source_3 IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT target, stddev_samp(x) * pow(count(*), -0.2) AS h FROM v GROUP BY 1 HAVING count(*) >= 2),
g AS (SELECT unnest(range(100)) AS point)
SELECT c.target, CAST(g.point AS INT) AS point, m.lo + g.point * (m.hi - m.lo) / 99 AS x,
       avg(exp(-0.5 * pow((m.lo + g.point * (m.hi - m.lo) / 99 - v.x) / c.h, 2)) / (c.h * sqrt(2 * pi()))) AS density
FROM c JOIN v USING (target) CROSS JOIN g CROSS JOIN m
GROUP BY c.target, g.point, m.lo, m.hi
"""

_PAIR_R = "CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN greatest(-1.0, least(1.0, " \
          "regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END"

CLASS_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", {_PAIR_R.format(a=c, b='target')} AS r, "
    f"quantile_cont({c}, 0.5) FILTER (WHERE target = 0) AS median_0, "
    f"quantile_cont({c}, 0.5) FILTER (WHERE target = 1) AS median_1 FROM application_train"
    for c in CLASS_SUMMARY_COLUMNS
)

LEVELS_BY_MEDIAN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY median_income ASC NULLS LAST, organization_type ASC NULLS LAST) AS INT)
         AS rank, organization_type, median_income
FROM (SELECT organization_type, quantile_cont(amt_income_total, 0.5) AS median_income
      FROM application_train GROUP BY 1)
"""

COMPLETE_FEATURE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls "
    f"FROM application_train HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"
    for c in COMPLETE_FEATURES
)

DISCRETE_FEATURE_LIST_SQL = """
WITH u AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
           UNPIVOT (v FOR "column" IN (COLUMNS(*)))),
d AS (SELECT "column", CAST(count(DISTINCT v) AS BIGINT) AS "distinct" FROM u GROUP BY 1)
SELECT "column", "distinct" FROM d WHERE "distinct" < 0.05 * (SELECT count(*) FROM application_train)
"""

EXEMPLAR_DISTANCE_RANKING_SQL = """
WITH d AS (SELECT * FROM application_train WHERE ext_source_2 IS NOT NULL AND ext_source_3 IS NOT NULL
           AND days_birth IS NOT NULL AND amt_credit IS NOT NULL),
s AS (SELECT avg(ext_source_2) m2, stddev_samp(ext_source_2) s2, avg(ext_source_3) m3, stddev_samp(ext_source_3) s3,
             avg(days_birth) mb, stddev_samp(days_birth) sb, avg(amt_credit) mc, stddev_samp(amt_credit) sc FROM d),
z AS (SELECT sk_id_curr, target, (ext_source_2 - m2) / s2 AS z2, (ext_source_3 - m3) / s3 AS z3,
             (days_birth - mb) / sb AS zb, (amt_credit - mc) / sc AS zc FROM d, s),
e AS (SELECT * FROM z WHERE target = 1 ORDER BY sk_id_curr LIMIT 1),
r AS (SELECT z.sk_id_curr, pow(z.z2 - e.z2, 2) + pow(z.z3 - e.z3, 2) + pow(z.zb - e.zb, 2) + pow(z.zc - e.zc, 2)
             AS distance FROM z, e)
SELECT sk_id_curr, distance, CAST(row_number() OVER (ORDER BY distance, sk_id_curr) AS BIGINT) AS rank FROM r
"""

# numeric application_train columns except the id, in table order
_APPLICANT_NUMERIC = (
    "target", "cnt_children", "amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price", "days_birth",
    "days_employed", "days_registration", "own_car_age", "cnt_fam_members", "region_rating_client",
    "ext_source_1", "ext_source_2", "ext_source_3", "obs_30_cnt_social_circle", "days_last_phone_change",
    "flag_document_3", "amt_req_credit_bureau_year",
)

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_PAIR_R.format(a=a, b=b)} AS r FROM application_train"
    for i, a in enumerate(_APPLICANT_NUMERIC) for b in _APPLICANT_NUMERIC[i + 1:]
)

TOP_TARGET_CORRELATIONS_SQL = (
    "WITH r AS (\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", {_PAIR_R.format(a=c, b='target')} AS r FROM application_train"
        for c in _APPLICANT_NUMERIC[1:]) + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, \"column\") AS INT) AS rank, \"column\", r, abs(r) AS abs_r\n"
    "FROM r WHERE r IS NOT NULL ORDER BY rank LIMIT 10"
)
