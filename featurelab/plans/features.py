"""Feature transform jobs: fitted on training applicants, applied to train or test applicants."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import transforms as T
from featurelab.session import output_dir
from featurelab.sources.tables import load_table


def _tables(spark, data_dir):
    return load_table(spark, data_dir, "application_train"), load_table(spark, data_dir, "application_test")


def _apply(df: DataFrame, steps, keep: list[str]) -> DataFrame:
    return T.Recipe(steps=steps).transform(df).select(*keep)


def log1p_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + annuity) as a new applicant feature."""
    train, _ = _tables(spark, data_dir)
    return _apply(train, [T.log1p_step("amt_annuity")], ["sk_id_curr", "logamt_annuity"])


def clip_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """days_employed clipped to [-20000, 0], keeping its int type."""
    train, _ = _tables(spark, data_dir)
    return _apply(train, [T.clip_feature(train, "days_employed", -20000, 0)], ["sk_id_curr", "clipdays_employed"])


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-amount deciles fitted on train, applied to train and test."""
    train, test = _tables(spark, data_dir)
    step = T.fit_quantile_bins(train, "amt_credit", 10)
    cols = ["sk_id_curr", "split", "binamt_credit"]
    return (_apply(train.withColumn("split", F.lit("train")), [step], cols)
            .unionByName(_apply(test.withColumn("split", F.lit("test")), [step], cols)))


def approx_quantile_edges(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile edges of credit amounts from a mergeable quantile sketch."""
    train, _ = _tables(spark, data_dir)
    probs = [i / 10 for i in range(11)]
    edges = train.agg(F.percentile_approx("amt_credit", probs, accuracy).alias("e"))
    return edges.select(F.posexplode("e").alias("i", "edge")).select(
        F.col("i").cast("int"), (F.col("i") / 10.0).alias("p"), F.col("edge").cast("double"))


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family-status dummies learned on train, applied to test, as (id, dummy, value) rows."""
    train, test = _tables(spark, data_dir)
    steps = T.fit_one_hot(train, "name_family_status", 11)
    wide = _apply(test, steps, ["sk_id_curr", *[s[0] for s in steps]])
    return wide.unpivot(["sk_id_curr"], [s[0] for s in steps], "dummy", "value").select(
        "sk_id_curr", "dummy", F.col("value").cast("int"))


def map_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-realty flag through the user map Y=1, N=0."""
    train, _ = _tables(spark, data_dir)
    step = T.fit_map_encoding(train, "flag_own_realty", {"Y": 1, "N": 0})
    return _apply(train, [step], ["sk_id_curr", "encflag_own_realty"])


def target_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation replaced by its training default rate, for test applicants."""
    train, test = _tables(spark, data_dir)
    step = T.fit_target_encoding(train, "occupation_type", "target")
    return _apply(test, [step], ["sk_id_curr", "encoccupation_type"])


def rare_level_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most common employer types kept, the rest folded into 'other'."""
    train, _ = _tables(spark, data_dir)
    return _apply(train, [T.fit_rare_collapse(train, "organization_type", 10)], ["sk_id_curr", "organization_type"])


def simple_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test NULLs filled with training mean, median and most frequent values."""
    train, test = _tables(spark, data_dir)
    steps = T.fit_simple_imputer(train, {"ext_source_3": "mean", "ext_source_1": "median",
                                         "amt_req_credit_bureau_year": "most_frequent"})
    return _apply(test, steps, ["sk_id_curr", "ext_source_3", "ext_source_1", "amt_req_credit_bureau_year"])


def group_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ext_source_1 of test applicants from the training median of their income type."""
    train, test = _tables(spark, data_dir)
    step = T.fit_group_median(train, "ext_source_1", "name_income_type")
    return _apply(test, [step], ["sk_id_curr", "ext_source_1"])


def constant_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test NULLs filled with fixed constants of each column's type."""
    _, test = _tables(spark, data_dir)
    steps = [T.constant_fill_step("own_car_age", -1.0, "DOUBLE"),
             T.constant_fill_step("occupation_type", "none", "STRING"),
             T.constant_fill_step("amt_req_credit_bureau_year", 0.0, "DOUBLE")]
    return _apply(test, steps, ["sk_id_curr", "own_car_age", "occupation_type", "amt_req_credit_bureau_year"])


SCALED = ("amt_credit", "days_birth", "ext_source_2")


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test columns scaled by the training range (not clipped)."""
    train, test = _tables(spark, data_dir)
    return _apply(test, T.fit_minmax(train, SCALED), ["sk_id_curr", *SCALED])


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test columns standardised with training mean and population deviation."""
    train, test = _tables(spark, data_dir)
    return _apply(test, T.fit_standard(train, SCALED, ddof=0), ["sk_id_curr", *SCALED])


def quantile_uniform_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test incomes mapped to [0, 1] through training income quantiles."""
    train, test = _tables(spark, data_dir)
    return _apply(test, [T.fit_quantile_uniform(train, "amt_income_total", 1000)], ["sk_id_curr", "amt_income_total"])


BEAM_INPUTS = ("charge", "gun_amp", "gun_phase", "linac_amp", "linac_phase")


def polynomial_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """All degree-two terms of the five beam-line inputs, one row per run and term."""
    runs = load_table(spark, data_dir, "particle_runs")
    steps = T.polynomial_terms(BEAM_INPUTS, 2)
    wide = runs.select("run_id", *[F.expr(e).alias(n) for n, e in steps])
    return wide.unpivot(["run_id"], [n for n, _ in steps], "term", "value")


def target_transform_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income as a log1p target and back through expm1."""
    train, _ = _tables(spark, data_dir)
    transformed = T.log1p_step("amt_income_total", "transformed")
    return _apply(train, [transformed, ("restored", "expm1(`transformed`)")],
                  ["sk_id_curr", "transformed", "restored"])


DERIVED = (("credit_income_ratio", "amt_credit", "amt_income_total"),
           ("annuity_credit_ratio", "amt_annuity", "amt_credit"),
           ("employed_age_ratio", "days_employed", "days_birth"))


def derive_columns(df: DataFrame, steps) -> tuple[DataFrame, dict[str, str]]:
    """Add user-defined expression columns and type them as loaded columns are typed."""
    out = T.Recipe(steps=steps).transform(df)
    names, dtypes = [name for name, _ in steps], dict(out.dtypes)
    levels = out.agg(*[F.count_distinct(n).alias(n) for n in names]).first()
    types = {n: "cat" if dtypes[n] in ("string", "boolean") else "pnum" if levels[n] <= 10 else "num" for n in names}
    return out, types


def derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit/income, annuity/credit and employed/age ratios per applicant.

    Their types go to a feature catalog, a table of its own in the shared folder.
    """
    train, _ = _tables(spark, data_dir)
    out, types = derive_columns(train, [T.ratio_step(*d) for d in DERIVED])
    catalog = spark.createDataFrame(list(types.items()), "feature string, type string")
    catalog.write.parquet(f"{output_dir(spark, 'derived_columns')}/feature_catalog")
    return out.select("sk_id_curr", *[d[0] for d in DERIVED])


def recipe_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a recipe on train, save it, reload it and replay it on test applicants."""
    train, test = _tables(spark, data_dir)
    recipe = T.Recipe(steps=[T.log1p_step("amt_income_total"),
                             T.fit_quantile_bins(train, "amt_credit", 10),
                             T.fit_target_encoding(train, "occupation_type", "target")])
    path = f"{output_dir(spark, 'recipe_replay')}/recipe"
    PipelineModel(stages=[recipe]).write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return reloaded.transform(test).select("sk_id_curr", "logamt_income_total", "binamt_credit", "encoccupation_type")


PREPROCESS_COLUMNS = ("amt_credit", "amt_annuity", "ext_source_2", "ext_source_3", "cnt_fam_members", "days_birth")


def fit_preprocess(train: DataFrame) -> T.Recipe:
    """Median imputation, most-frequent imputation, then standard scaling, fitted on ``train``."""
    impute = T.fit_simple_imputer(train, {"amt_annuity": "median", "ext_source_2": "median",
                                          "ext_source_3": "median", "cnt_fam_members": "most_frequent"})
    imputed = T.Recipe(steps=impute).transform(train)
    scale = T.fit_standard(imputed, PREPROCESS_COLUMNS, ddof=0)
    return T.Recipe(steps=impute).then(scale)


def preprocess_fit_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation and scaling on train, apply to test applicants."""
    train, test = _tables(spark, data_dir)
    return fit_preprocess(train).transform(test).select("sk_id_curr", *PREPROCESS_COLUMNS)


# Reference SQL (DuckDB dialect); tests compare the jobs above with these.

LOG1P_FEATURE_SQL = """
SELECT sk_id_curr, CASE WHEN amt_annuity > -1 THEN ln(1 + amt_annuity) END AS logamt_annuity FROM application_train
"""

CLIP_FEATURE_SQL = """
SELECT sk_id_curr, CAST(CASE WHEN days_employed < -20000 THEN -20000 WHEN days_employed > 0 THEN 0
                        ELSE days_employed END AS INT) AS clipdays_employed FROM application_train
"""

QUANTILE_BINS_SQL = """
WITH e AS (SELECT quantile_cont(amt_credit, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM application_train),
a AS (SELECT sk_id_curr, 'train' AS split, amt_credit FROM application_train
      UNION ALL SELECT sk_id_curr, 'test', amt_credit FROM application_test)
SELECT sk_id_curr, split,
       CAST(CASE WHEN amt_credit IS NULL THEN NULL ELSE len(list_filter(e.e, lambda x: x < amt_credit)) END AS INT)
         AS binamt_credit
FROM a, e
"""

ONE_HOT_LEVELS_SQL = """
WITH l AS (SELECT DISTINCT name_family_status AS level FROM application_train WHERE name_family_status IS NOT NULL)
SELECT t.sk_id_curr, 'name_family_status_' || l.level AS dummy,
       CAST(coalesce(t.name_family_status = l.level, false) AS INT) AS value
FROM application_test t CROSS JOIN l
"""

MAP_ENCODING_SQL = """
SELECT sk_id_curr, CASE flag_own_realty WHEN 'Y' THEN 1.0 WHEN 'N' THEN 0.0 END AS encflag_own_realty
FROM application_train
"""

TARGET_MEAN_ENCODING_SQL = """
WITH r AS (SELECT occupation_type, avg(target) AS rate FROM application_train
           WHERE occupation_type IS NOT NULL GROUP BY 1)
SELECT t.sk_id_curr, r.rate AS encoccupation_type FROM application_test t LEFT JOIN r USING (occupation_type)
"""

RARE_LEVEL_COLLAPSE_SQL = """
WITH k AS (SELECT organization_type FROM application_train WHERE organization_type IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, organization_type LIMIT 10)
SELECT sk_id_curr, CASE WHEN organization_type IN (SELECT organization_type FROM k) THEN organization_type
                        ELSE 'other' END AS organization_type
FROM application_train
"""

SIMPLE_IMPUTATION_SQL = """
WITH s AS (SELECT avg(ext_source_3) AS m3, quantile_cont(ext_source_1, 0.5) AS md1 FROM application_train),
f AS (SELECT amt_req_credit_bureau_year AS v FROM application_train WHERE amt_req_credit_bureau_year IS NOT NULL
      GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT sk_id_curr, coalesce(ext_source_3, s.m3) AS ext_source_3, coalesce(ext_source_1, s.md1) AS ext_source_1,
       coalesce(amt_req_credit_bureau_year, f.v) AS amt_req_credit_bureau_year
FROM application_test, s, f
"""

GROUP_MEDIAN_IMPUTATION_SQL = """
WITH g AS (SELECT name_income_type, quantile_cont(ext_source_1, 0.5) AS m FROM application_train GROUP BY 1),
o AS (SELECT quantile_cont(ext_source_1, 0.5) AS m FROM application_train)
SELECT t.sk_id_curr, coalesce(t.ext_source_1, g.m, o.m) AS ext_source_1
FROM application_test t LEFT JOIN g ON g.name_income_type = t.name_income_type, o
"""

CONSTANT_IMPUTATION_SQL = """
SELECT sk_id_curr, coalesce(own_car_age, -1.0) AS own_car_age, coalesce(occupation_type, 'none') AS occupation_type,
       coalesce(amt_req_credit_bureau_year, 0.0) AS amt_req_credit_bureau_year
FROM application_test
"""

MINMAX_SCALING_SQL = """
WITH s AS (SELECT min(amt_credit) a0, max(amt_credit) a1, min(days_birth) b0, max(days_birth) b1,
                  min(ext_source_2) e0, max(ext_source_2) e1 FROM application_train)
SELECT sk_id_curr,
       CASE WHEN a1 = a0 THEN CASE WHEN amt_credit IS NOT NULL THEN 0.0 END ELSE (amt_credit - a0) / (a1 - a0) END,
       CASE WHEN b1 = b0 THEN CASE WHEN days_birth IS NOT NULL THEN 0.0 END ELSE (days_birth - b0) / (b1 - b0) END,
       CASE WHEN e1 = e0 THEN CASE WHEN ext_source_2 IS NOT NULL THEN 0.0 END ELSE (ext_source_2 - e0) / (e1 - e0) END
FROM application_test, s
"""

STANDARD_SCALING_SQL = """
WITH s AS (SELECT avg(amt_credit) am, stddev_pop(amt_credit) asd, avg(days_birth) bm, stddev_pop(days_birth) bsd,
                  avg(ext_source_2) em, stddev_pop(ext_source_2) esd FROM application_train)
SELECT sk_id_curr,
       CASE WHEN asd = 0 THEN CASE WHEN amt_credit IS NOT NULL THEN 0.0 END ELSE (amt_credit - am) / asd END,
       CASE WHEN bsd = 0 THEN CASE WHEN days_birth IS NOT NULL THEN 0.0 END ELSE (days_birth - bm) / bsd END,
       CASE WHEN esd = 0 THEN CASE WHEN ext_source_2 IS NOT NULL THEN 0.0 END ELSE (ext_source_2 - em) / esd END
FROM application_test, s
"""

QUANTILE_UNIFORM_SCALING_SQL = """
WITH v AS (SELECT amt_income_total AS x, row_number() OVER (ORDER BY amt_income_total) - 1 AS k
           FROM application_train WHERE amt_income_total IS NOT NULL),
n AS (SELECT count(*) AS n, least(1000, count(*)) AS m FROM v),
refs AS (SELECT j, j / (m - 1) * (n - 1) AS pos FROM (SELECT unnest(range(m)) AS j, m, n FROM n)),
qs AS (SELECT j, CASE WHEN floor(pos) = ceil(pos) THEN a.x
                      ELSE (ceil(pos) - pos) * a.x + (pos - floor(pos)) * b.x END AS q
       FROM refs JOIN v a ON a.k = floor(pos) JOIN v b ON b.k = ceil(pos)),
q AS (SELECT list(q ORDER BY j) AS q FROM qs),
x AS (SELECT t.sk_id_curr, t.amt_income_total AS x, q.q, n.m,
             len(list_filter(q.q, lambda v: v < t.amt_income_total)) AS lt,
             len(list_filter(q.q, lambda v: v <= t.amt_income_total)) AS le
      FROM application_test t, q, n)
SELECT sk_id_curr,
       CASE WHEN x IS NULL THEN NULL WHEN le > lt THEN (lt + le - 1) / (2.0 * (m - 1))
            WHEN lt = 0 THEN 0.0 WHEN lt = m THEN 1.0
            ELSE ((lt - 1) + (x - q[lt]) / (q[lt + 1] - q[lt])) / (m - 1) END AS amt_income_total
FROM x
"""

POLYNOMIAL_EXPANSION_SQL = """
WITH r AS (SELECT run_id, [charge, gun_amp, gun_phase, linac_amp, linac_phase] AS v,
                  ['charge', 'gun_amp', 'gun_phase', 'linac_amp', 'linac_phase'] AS n FROM particle_runs),
i AS (SELECT unnest(range(1, 6)) AS a),
j AS (SELECT unnest(range(1, 6)) AS b)
SELECT run_id, '1' AS term, 1.0 AS value FROM particle_runs
UNION ALL SELECT run_id, n[a], v[a] FROM r, i
UNION ALL SELECT run_id, CASE WHEN a = b THEN n[a] || '^2' ELSE n[a] || ' ' || n[b] END, v[a] * v[b]
FROM r, i, j WHERE a <= b
"""

TARGET_TRANSFORM_ROUNDTRIP_SQL = """
SELECT sk_id_curr, CASE WHEN amt_income_total > -1 THEN ln(1 + amt_income_total) END AS transformed,
       CASE WHEN amt_income_total > -1 THEN exp(ln(1 + amt_income_total)) - 1 END AS restored
FROM application_train
"""

DERIVED_COLUMNS_SQL = """
SELECT sk_id_curr,
       CASE WHEN amt_income_total <> 0 THEN amt_credit / amt_income_total END AS credit_income_ratio,
       CASE WHEN amt_credit <> 0 THEN amt_annuity / amt_credit END AS annuity_credit_ratio,
       CASE WHEN days_birth <> 0 THEN days_employed / days_birth END AS employed_age_ratio
FROM application_train
"""

RECIPE_REPLAY_SQL = """
WITH e AS (SELECT quantile_cont(amt_credit, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e FROM application_train),
r AS (SELECT occupation_type, avg(target) AS rate FROM application_train WHERE occupation_type IS NOT NULL GROUP BY 1)
SELECT t.sk_id_curr, CASE WHEN t.amt_income_total > -1 THEN ln(1 + t.amt_income_total) END AS logamt_income_total,
       CAST(CASE WHEN t.amt_credit IS NULL THEN NULL ELSE len(list_filter(e.e, lambda x: x < t.amt_credit)) END AS INT)
         AS binamt_credit,
       r.rate AS encoccupation_type
FROM application_test t CROSS JOIN e LEFT JOIN r ON r.occupation_type = t.occupation_type
"""

PREPROCESS_FIT_APPLY_SQL = """
WITH f AS (SELECT cnt_fam_members AS v FROM application_train WHERE cnt_fam_members IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
m AS (SELECT quantile_cont(amt_annuity, 0.5) ma, quantile_cont(ext_source_2, 0.5) m2,
             quantile_cont(ext_source_3, 0.5) m3, (SELECT v FROM f) mf FROM application_train),
tr AS (SELECT amt_credit, coalesce(amt_annuity, ma) amt_annuity, coalesce(ext_source_2, m2) ext_source_2,
              coalesce(ext_source_3, m3) ext_source_3, coalesce(cnt_fam_members, mf) cnt_fam_members, days_birth
       FROM application_train, m),
s AS (SELECT avg(amt_credit) c_m, stddev_pop(amt_credit) c_s, avg(amt_annuity) a_m, stddev_pop(amt_annuity) a_s,
             avg(ext_source_2) e2_m, stddev_pop(ext_source_2) e2_s, avg(ext_source_3) e3_m,
             stddev_pop(ext_source_3) e3_s, avg(cnt_fam_members) f_m, stddev_pop(cnt_fam_members) f_s,
             avg(days_birth) b_m, stddev_pop(days_birth) b_s FROM tr),
te AS (SELECT sk_id_curr, amt_credit, coalesce(amt_annuity, ma) amt_annuity, coalesce(ext_source_2, m2) ext_source_2,
              coalesce(ext_source_3, m3) ext_source_3, coalesce(cnt_fam_members, mf) cnt_fam_members, days_birth
       FROM application_test, m)
SELECT sk_id_curr, (amt_credit - c_m) / c_s, (amt_annuity - a_m) / a_s, (ext_source_2 - e2_m) / e2_s,
       (ext_source_3 - e3_m) / e3_s, (cnt_fam_members - f_m) / f_s, (days_birth - b_m) / b_s
FROM te, s
"""
