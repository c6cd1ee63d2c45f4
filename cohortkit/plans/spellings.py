"""Jobs over names in one spelling: probable misspellings, and how many names a period brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.names import NAMES_CLEAN_SQL, clean_names, composed, fold_name
from cohortkit.session import new_work_dir
from cohortkit.sources.attempts import write_attempt, write_batch
from cohortkit.sources.tables import Tables

# A name is probably misspelt when a neighbour has at least so many times its children.
MUCH_COMMONER = 10
# Sketches of 2**14 registers err by 0.8% (one standard deviation), well within 5%.
SKETCH_BITS = 14
MONTHS = 12


def misspelt(counted: DataFrame, times: int = MUCH_COMMONER) -> DataFrame:
    """Names (userName, children) with a far commoner neighbour one character away.

    Two names that differ in one character are equal once that character is
    deleted, so names meet under their spellings with one character left out
    and the place of the gap; a name and a longer one meet under the shorter
    one. Under each such key only the commonest name is kept, in a partial
    aggregation, so names are never paired with all their neighbours.

    Each name has several keys per character, which makes both sides of the
    join far larger than the table of names. Spark's estimate does not see
    that and would broadcast one of them, so the join asks for a sort-merge.
    """
    gaps = F.transform(F.sequence(F.lit(1), F.length("userName")), lambda i: F.concat(F.substring("userName", F.lit(1), i - 1), F.substring("userName", i + 1, F.length("userName"))))
    entry = lambda gap, role, key: F.struct(gap.cast("int").alias("gap"), F.lit(role).alias("role"), key.alias("key"))
    replaced = F.transform(gaps, lambda key, i: entry(i + 1, "same", key))
    longer = F.transform(F.array_distinct(gaps), lambda key: entry(F.lit(0), "longer", key))
    shorter = F.array(entry(F.lit(0), "shorter", F.col("userName")))
    keyed = counted.select("userName", "children", F.inline(F.concat(replaced, longer, shorter)))

    # The most children come first, then the smallest name.
    commonest = F.min(F.struct((-F.col("children")).alias("fewer"), F.col("userName").alias("suggestion"))).alias("best")
    meets = F.when(F.col("role") == "longer", "shorter").when(F.col("role") == "shorter", "longer").otherwise("same")
    best = keyed.groupBy("gap", meets.alias("role"), "key").agg(commonest)
    found = keyed.join(best.hint("merge"), ["gap", "role", "key"]).where(-F.col("best.fewer") >= times * F.col("children"))
    chosen = found.groupBy("userName", "children").agg(F.min("best").alias("best"))
    return chosen.select("userName", "children", "best.suggestion", (-F.col("best.fewer")).alias("suggestion_children"))


def misspelt_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First names that are probably misspelt, each with the commoner name that was probably meant."""
    cleaned, _ = clean_names(Tables(spark, tables_dir).baby_names)
    counted = write_attempt(cleaned.groupBy("userName").agg(F.count(F.lit(1)).alias("children")), new_work_dir(spark, "misspelt_names"), "children")
    return misspelt(counted)


def file_sketches(names: DataFrame) -> DataFrame:
    """One row per names file: its path, when it landed and a sketch of its distinct names in one spelling."""
    once = names.select("source_file", "landed_at", "first_name").distinct()
    spelled = once.select("source_file", "landed_at", composed(fold_name(F.col("first_name"))).alias("name")).where("name != ''")
    sketch = F.hll_sketch_agg("name", F.lit(SKETCH_BITS)).alias("names")
    return spelled.groupBy("source_file", "landed_at").agg(sketch)


def distinct_over_months(sketches: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per month with files, the estimated number of names in it and the ``months - 1`` before, from sketches alone."""
    own = F.trunc("landed_at", "month")
    monthly = sketches.groupBy(own.alias("landed")).agg(F.hll_union_agg("names").alias("names"))
    reached = F.explode(F.sequence("landed", F.add_months("landed", months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month")
    merged = monthly.select(reached, "names").groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("names")).cast("double").alias("names_estimate"))
    return merged.join(monthly.select(F.col("landed").alias("month")), "month", "left_semi")


def rolling_distinct_names(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Estimated number of distinct names that landed in each month and the eleven before it.

    The sketches of the names files stay under ``sketches`` in ``work_dir``, so that
    ``distinct_over_months`` can answer other spans without reading names again.
    """
    work = work_dir or new_work_dir(spark, "rolling_distinct_names")
    return distinct_over_months(write_batch(file_sketches(Tables(spark, tables_dir).baby_names), f"{work}/sketches"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating what these jobs return
# ---------------------------------------------------------------------------

MISSPELT_NAMES_SQL = f"""
WITH c AS (SELECT userName, count(*) AS children FROM ({NAMES_CLEAN_SQL}) GROUP BY userName),
d AS (
  SELECT userName, children, i, substr(userName, 1, i - 1) || substr(userName, i + 1) AS gap
  FROM c, unnest(range(1, length(userName) + 1)) AS u(i)
),
n AS (
  SELECT a.userName, a.children, b.userName AS suggestion, b.children AS suggestion_children
  FROM d a JOIN d b ON a.i = b.i AND a.gap = b.gap AND a.userName <> b.userName
  UNION SELECT d.userName, d.children, c.userName, c.children FROM d JOIN c ON d.gap = c.userName
  UNION SELECT c.userName, c.children, d.userName, d.children FROM d JOIN c ON d.gap = c.userName
)
SELECT * FROM n WHERE suggestion_children >= 10 * children
QUALIFY row_number() OVER (PARTITION BY userName ORDER BY suggestion_children DESC, suggestion) = 1
"""

# Exact numbers, which the estimates come close to.
ROLLING_DISTINCT_NAMES_SQL = r"""
WITH n AS (
  SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS landed,
    nfc_normalize(lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g'))) AS name
  FROM baby_names WHERE regexp_replace(first_name, '^\s+|\s+$', '', 'g') <> ''
)
SELECT m.month, count(DISTINCT n.name) AS names
FROM (SELECT DISTINCT landed AS month FROM n) m JOIN n ON n.landed <= m.month AND n.landed > m.month - INTERVAL 12 MONTH
GROUP BY m.month
"""
