"""Jobs over the inbound names table: cleaning, deduplication and diagnostics.

Names are compared as exact strings throughout: case, outer spaces and Unicode
form all make a different name, NULL is one key and the empty string another.
Every grouping here runs a partial aggregation before its shuffle, so a name
that fills a large share of the file (a placeholder, say) is collapsed on the
map side rather than sent whole to one reducer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.crosstab import pivot_count as pivot_count_op
from cohortkit.operators.relational import distinct_count, keep_first_by, slice_rows
from cohortkit.operators.sampling import keyed_sample
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import write_batch
from cohortkit.sources.tables import Tables

# Gender spellings that get their own column in the per-year count.
LISTED_GENDERS = ["FEMALE", "MALE"]
# Relative standard deviation asked of the distinct-name sketch; five of them
# still lie within the 5% error a per-year estimate may have.
NAMES_SKETCH_RSD = 0.01

# Short ethnicity spellings and what they stand for.
ETHNICITY_SPELLINGS = {
    "BLK": "BLACK",
    "HISP": "HISPANIC",
    "WHT": "WHITE",
    "MULTI": "MULTIPLE",
    "NOT STAT": "NOT STATED",
}

_OUTER_SPACE = r"^\s+|\s+$"
# The nominal run date inside an inbound names file path, e.g. names_20240225_ab12.csv.
_NOMINAL_DATE = r"names_(\d{8})_"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the gender and first name of every names row."""
    return Tables(spark, tables_dir).baby_names.select("gender", "first_name")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct names (NULL counted as a value) and distinct record ids."""
    return Tables(spark, tables_dir).baby_names.agg(
        F.count(F.lit(1)).alias("total_rows"),
        distinct_count("first_name").alias("distinct_names"),
        F.count_distinct("record_id").alias("distinct_records"),
    )


def spread_records(names: DataFrame) -> DataFrame:
    """Names rows dealt out evenly by record, copies of a record together.

    Names files compress well, so one split of them can hold many millions of
    rows. An aggregation that keeps whole rows would hold all of these in one
    task's memory; after this exchange a task has a shuffle partition's share.
    """
    return names.repartition("record_id")


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One names row per first name: the smallest by (gender, record_id), NULL gender last."""
    return keep_first_by(spread_records(Tables(spark, tables_dir).baby_names), ["first_name"], ["gender", "record_id"], nulls_last=True)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names rows with exact repeats removed."""
    return Tables(spark, tables_dir).baby_names.distinct()


def pivot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year of birth, one column per listed gender spelling."""
    names = Tables(spark, tables_dir).baby_names
    return pivot_count_op(names, ["year_of_birth"], "gender", LISTED_GENDERS)


def bernoulli_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """A repeatable sample of names rows, decided by a keyed hash of record_id."""
    return keyed_sample(Tables(spark, tables_dir).baby_names, fraction, ["record_id"])


def row_slice(spark: SparkSession, tables_dir: str, skip: int = 5, take: int = 20) -> DataFrame:
    """Names rows ``skip + 1`` to ``skip + take`` in record_id order."""
    return slice_rows(Tables(spark, tables_dir).baby_names, ["record_id"], skip, take)


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL first names per year of birth.

    A HyperLogLog++ sketch per group: constant memory per group, mergeable
    across tasks in any order, so no exact set of names is ever built.
    """
    names = Tables(spark, tables_dir).baby_names
    return names.groupBy("year_of_birth").agg(
        F.approx_count_distinct("first_name", rsd=NAMES_SKETCH_RSD).cast("double").alias("names_estimate")
    )


def without_outer_space(text: F.Column) -> F.Column:
    return F.regexp_replace(text, _OUTER_SPACE, "")


def fold_letters(text: F.Column) -> F.Column:
    """Text lower-cased letter by letter; accents are left alone.

    Lower-casing a whole word can depend on a letter's place in it, as with a
    final sigma, so each letter is lower-cased on its own.
    """
    letters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    return F.array_join(F.transform(letters, F.lower), "")


def fold_name(name: F.Column) -> F.Column:
    """A name without outer white space and letter case."""
    return fold_letters(without_outer_space(name))


def name_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded names that have two or more exact spellings.

    Rows are first counted per exact spelling (a partial aggregation), then
    the spellings, now one row each, are grouped by their folded form.
    """
    names = Tables(spark, tables_dir).baby_names.where(F.col("first_name").isNotNull())
    spellings = names.groupBy("first_name").agg(F.count(F.lit(1)).alias("n"))
    folded = spellings.groupBy(fold_name(F.col("first_name")).alias("folded")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows")
    )
    return folded.where(F.col("variants") >= 2)


@F.pandas_udf(T.StringType())
def composed(text: pd.Series) -> pd.Series:
    """Composed Unicode form (NFC), which Spark has no function for."""
    return text.str.normalize("NFC")


def clean_names(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per record in one form, rows without a name) of a names table.

    Names lose outer white space and letter case and take their composed
    Unicode form. Gender and ethnicity are brought to one spelling each.
    """
    has_name = F.coalesce(F.regexp_replace("first_name", _OUTER_SPACE, "") != "", F.lit(False))
    plain = lambda c: F.nullif(F.upper(F.regexp_replace(c, _OUTER_SPACE, "")), F.lit(""))
    gender, ethnicity = plain("gender"), plain("ethnicity")
    spelled = F.create_map(*[F.lit(x) for pair in ETHNICITY_SPELLINGS.items() for x in pair])
    cleaned = names.where(has_name).dropDuplicates(["record_id"]).select(
        "record_id",
        "year_of_birth",
        F.when(gender.isin("F", "FEMALE"), "FEMALE").when(gender.isin("M", "MALE"), "MALE").alias("gender"),
        F.coalesce(F.try_element_at(spelled, ethnicity), ethnicity).alias("ethnicity"),
        composed(fold_name(F.col("first_name"))).alias("userName"),
    )
    return cleaned, names.where(~has_name)


def names_clean(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Names records in one spelling; rows without a name go to ``quarantine`` under ``work_dir``."""
    cleaned, nameless = clean_names(Tables(spark, tables_dir).baby_names)
    write_batch(nameless, f"{work_dir or new_work_dir(spark, 'names_clean')}/quarantine")
    return cleaned


def name_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names by number of children within each year of birth and gender, equal numbers sharing a rank."""
    cleaned, _ = clean_names(Tables(spark, tables_dir).baby_names)
    counted = cleaned.groupBy("year_of_birth", "gender", "userName").agg(F.count(F.lit(1)).alias("children"))
    order = Window.partitionBy("year_of_birth", "gender").orderBy(F.desc("children"))
    return counted.withColumn("rank", F.rank().over(order))


def gender_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose rows carry two or more distinct gender values, with the one kept."""
    names = Tables(spark, tables_dir).baby_names.where(F.col("first_name").isNotNull())
    per_gender = names.groupBy("first_name", "gender").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_gender.groupBy(F.col("first_name").alias("userName")).agg(
        F.count("gender").alias("genders"),
        F.sum("n").alias("rows"),
        F.min("gender").alias("kept_gender"),
    )
    return per_name.where(F.col("genders") >= 2)


def gender_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (names file, exact gender spelling), NULL being one spelling.

    Gender is spelled per file (FEMALE, Female, F, padded...), and the
    cohort keeps spellings apart, so this is the table to read before
    deciding how to fold them. One partial aggregation per file and spelling.
    """
    names = Tables(spark, tables_dir).baby_names
    return names.groupBy("source_file", "gender").agg(F.count(F.lit(1)).alias("rows"))


def late_names_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names files that landed on a later day than the run date in their name.

    A late file is taken in when it lands, so it moves names' first
    sightings and the landing order away from file-name order; this lists
    each such file with how many days late it was and how many rows it
    brought. Files are grouped first (a partial aggregation per file), so a
    file holding a large share of all rows costs no more than any other.
    """
    files = Tables(spark, tables_dir).baby_names.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")
    )
    digits = F.regexp_extract("source_file", _NOMINAL_DATE, 1)
    # An impossible date such as 20241399 gives NULL rather than failing the job.
    nominal = F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
    dated = files.select(
        "source_file",
        nominal.alias("run_date"),
        "landed_at",
        F.datediff(F.to_date("landed_at"), nominal).alias("days_late"),
        "rows",
    )
    return dated.where(F.col("days_late") > 0)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT gender, first_name FROM baby_names"

ROW_COUNTS_SQL = """
SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT first_name FROM baby_names)) AS distinct_names,
  count(DISTINCT record_id) AS distinct_records
FROM baby_names
"""

DEDUP_BY_KEY_SQL = """
SELECT record_id, year_of_birth, gender, ethnicity, first_name, source_file, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY first_name ORDER BY gender ASC NULLS LAST, record_id) AS rn
  FROM baby_names
) WHERE rn = 1
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM baby_names"

PIVOT_COUNT_SQL = """
SELECT year_of_birth,
  nullif(count(*) FILTER (WHERE gender = 'FEMALE'), 0) AS "FEMALE",
  nullif(count(*) FILTER (WHERE gender = 'MALE'), 0) AS "MALE"
FROM baby_names GROUP BY year_of_birth
"""

BERNOULLI_SAMPLE_SQL = """
SELECT * FROM baby_names
WHERE ('0x' || substr(md5('42|sample|' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT < 858993459
"""

ROW_SLICE_SQL = "SELECT * FROM baby_names ORDER BY record_id LIMIT 20 OFFSET 5"

NAME_CASE_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS folded,
  count(DISTINCT first_name) AS variants, count(*) AS rows
FROM baby_names WHERE first_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT first_name) >= 2
"""

NAMES_CLEAN_SQL = r"""
SELECT DISTINCT record_id, year_of_birth,
  CASE WHEN upper(trim(gender)) IN ('F', 'FEMALE') THEN 'FEMALE' WHEN upper(trim(gender)) IN ('M', 'MALE') THEN 'MALE' END AS gender,
  CASE upper(trim(ethnicity)) WHEN 'BLK' THEN 'BLACK' WHEN 'HISP' THEN 'HISPANIC' WHEN 'WHT' THEN 'WHITE'
    WHEN 'MULTI' THEN 'MULTIPLE' WHEN 'NOT STAT' THEN 'NOT STATED' WHEN '' THEN NULL ELSE upper(trim(ethnicity)) END AS ethnicity,
  nfc_normalize(lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g'))) AS userName
FROM baby_names WHERE regexp_replace(first_name, '^\s+|\s+$', '', 'g') <> ''
"""

NAME_RANKINGS_SQL = f"""
WITH cleaned AS ({NAMES_CLEAN_SQL}),
counted AS (SELECT year_of_birth, gender, userName, count(*) AS children FROM cleaned GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY year_of_birth, gender ORDER BY children DESC) AS INTEGER) AS rank FROM counted
"""

GENDER_CONFLICTS_SQL = """
SELECT first_name AS userName, count(DISTINCT gender) AS genders, count(*) AS rows, min(gender) AS kept_gender
FROM baby_names WHERE first_name IS NOT NULL
GROUP BY first_name HAVING count(DISTINCT gender) >= 2
"""

GENDER_SPELLINGS_SQL = "SELECT source_file, gender, count(*) AS rows FROM baby_names GROUP BY source_file, gender"

LATE_NAMES_FILES_SQL = r"""
SELECT source_file, run_date, landed_at, CAST(date_diff('day', run_date, CAST(landed_at AS DATE)) AS INTEGER) AS days_late, rows
FROM (
  SELECT source_file,
    CAST(try_strptime(nullif(regexp_extract(source_file, 'names_(\d{8})_', 1), ''), '%Y%m%d') AS DATE) AS run_date,
    min(landed_at) AS landed_at, count(*) AS rows
  FROM baby_names GROUP BY source_file
) WHERE date_diff('day', run_date, CAST(landed_at AS DATE)) > 0
"""
