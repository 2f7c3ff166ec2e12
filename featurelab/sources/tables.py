"""Declared schemas of the raw tables and their readers.

Every job reads through :func:`load_table`, so the scan carries a fixed schema (no inference
pass over the files) and Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_APPLICATION_COLUMNS = """
sk_id_curr BIGINT, {target}name_contract_type STRING, code_gender STRING, flag_own_car STRING,
flag_own_realty STRING, cnt_children INT, amt_income_total DOUBLE, amt_credit DOUBLE,
amt_annuity DOUBLE, amt_goods_price DOUBLE, name_type_suite STRING, name_income_type STRING,
name_education_type STRING, name_family_status STRING, days_birth INT, days_employed INT,
days_registration DOUBLE, own_car_age DOUBLE, occupation_type STRING, cnt_fam_members DOUBLE,
region_rating_client INT, organization_type STRING, ext_source_1 DOUBLE, ext_source_2 DOUBLE,
ext_source_3 DOUBLE, obs_30_cnt_social_circle DOUBLE, days_last_phone_change DOUBLE,
flag_document_3 INT, amt_req_credit_bureau_year DOUBLE
"""

SCHEMAS: dict[str, str] = {
    "application_train": _APPLICATION_COLUMNS.format(target="target INT, "),
    "application_test": _APPLICATION_COLUMNS.format(target=""),
    "bureau": """
        sk_id_bureau BIGINT, sk_id_curr BIGINT, credit_active STRING, credit_currency STRING,
        days_credit INT, credit_day_overdue INT, days_credit_enddate DOUBLE,
        days_enddate_fact DOUBLE, amt_credit_max_overdue DOUBLE, cnt_credit_prolong INT,
        amt_credit_sum DOUBLE, amt_credit_sum_debt DOUBLE, amt_credit_sum_limit DOUBLE,
        amt_credit_sum_overdue DOUBLE, credit_type STRING, days_credit_update INT,
        amt_annuity DOUBLE""",
    "bureau_balance": "sk_id_bureau BIGINT, months_balance INT, status STRING",
    "particle_runs": """
        run_id BIGINT, batch_file STRING, started_at TIMESTAMP, charge DOUBLE, gun_amp DOUBLE,
        gun_phase DOUBLE, linac_amp DOUBLE, linac_phase DOUBLE, particles_requested INT,
        status STRING""",
    "particle_hits": "run_id BIGINT, particle_id BIGINT, t DOUBLE, g DOUBLE",
    "digit_scans": """
        image_id BIGINT, writer STRING, scanned_at TIMESTAMP, height INT, width INT,
        grid_columns INT, pixels ARRAY<INT>""",
    "sheet_pages": """
        image_id BIGINT, title STRING, page_no INT, height INT, width INT, dpi INT,
        scanned_at TIMESTAMP, is_cover BOOLEAN""",
    "sheet_pixels": "image_id BIGINT, y INT, x INT, grey INT",
    "shape_labels": """
        task STRING, song STRING, labelled_at TIMESTAMP, labels STRING, tag DOUBLE, cx DOUBLE,
        cy DOUBLE, area DOUBLE, x DOUBLE, y DOUBLE, w DOUBLE, h DOUBLE, width DOUBLE,
        height DOUBLE, aspectratio DOUBLE, extent DOUBLE, solidity DOUBLE, angle DOUBLE,
        faults DOUBLE""",
    "labelled_pixels": "image_id BIGINT, y INT, x INT, grey INT",
    "labelled_symbols": """
        symbol_id BIGINT, image_id BIGINT, page_height INT, page_width INT, task STRING, labels STRING,
        x INT, y INT, w INT, h INT""",
    "staff_params": """
        image_id BIGINT, line_sep INT, n_lines INT, line_thickness INT, margin INT,
        line_height INT, width INT""",
    "note_symbols": """
        symbol_id BIGINT, image_id BIGINT, tag INT, cx INT, cy INT, x INT, y INT, w INT,
        h INT""",
}

CREDIT_TABLES = ("application_train", "application_test", "bureau", "bureau_balance")


def schema_ddl(name: str) -> str:
    return " ".join(SCHEMAS[name].split())


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema.

    Floating-point NaN is read as NULL: the tables use NULL for missing, and NaN would
    otherwise act as a value in counts, minima and correlations.
    """
    df = spark.read.schema(schema_ddl(name)).parquet(table_path(data_dir, name))
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    if not doubles:
        return df
    return df.select(
        *[
            F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c)
            if c in doubles
            else F.col(c)
            for c in df.columns
        ]
    )
