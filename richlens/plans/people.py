"""Summaries of the rich list: counts by age, band and sector, country and
sector summaries, shares of worth, rankings and distribution statistics.

Each job is a function of ``(spark, tables_dir)`` that reads ``rich_list`` and
returns a lazy DataFrame.  The ``*_of`` functions hold the logic and take any
DataFrame with the list's columns, so they also serve other inputs (parsed CSV
lines, corrected lists, streams).

Plan shape: every summary is one ``groupBy`` whose aggregates combine
partially in each task before the shuffle, so a country or sector holding a
third of all rows costs no more than any other.  Whole-table windows appear
only on summaries (one row per sector).

Each ``*_SQL`` constant states the same result in DuckDB SQL over the tables
registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from richlens.functions.numbers import age_band
from richlens.operators.aggregates import count_by, first_by, top_label, top_measure, truncated_mean
from richlens.operators.cleaning import require_non_empty
from richlens.operators.windows import share_of_total, with_row_index
from richlens.sources.tables import RICH_LIST, read_table

SECTOR_COLUMNS = ["category", "n", "total_worth", "avg_worth", "top_person"]
COUNTRY_COLUMNS = ["country", "cpi", "total_worth", "n"]


def _list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RICH_LIST)


def _non_empty(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


# ---------------------------------------------------------------- counts


def age_counts_of(people: DataFrame) -> DataFrame:
    """Rows per exact integer age; null ages are dropped, odd ages kept."""
    return count_by(people.where(F.col("age").isNotNull()).select("age"), "age")


def age_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed rows per exact age."""
    return age_counts_of(_list(spark, tables_dir))


AGE_COUNTS_SQL = """
SELECT age, count(*)::BIGINT AS n FROM rich_list WHERE age IS NOT NULL GROUP BY age
"""


def age_band_counts_of(people: DataFrame) -> DataFrame:
    """Rows per ten-year band 15-24 .. 95-104, other ages Unknown; null ages dropped.

    The band is computed per row before the one shuffle, so there is no
    intermediate per-age table.
    """
    banded = people.where(F.col("age").isNotNull()).select(age_band("age").alias("age_band"))
    return count_by(banded, "age_band")


def age_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed rows per ten-year age band."""
    return age_band_counts_of(_list(spark, tables_dir))


AGE_BAND_SQL = """CASE WHEN {a} BETWEEN 15 AND 104
     THEN CAST(15 + 10 * ((({a}) - 15) // 10) AS VARCHAR) || '-' || CAST(24 + 10 * ((({a}) - 15) // 10) AS VARCHAR)
     ELSE 'Unknown' END"""

AGE_BAND_COUNTS_SQL = f"""
SELECT {AGE_BAND_SQL.format(a='age')} AS age_band, count(*)::BIGINT AS n
FROM rich_list WHERE age IS NOT NULL GROUP BY 1
"""


def category_counts_of(people: DataFrame) -> DataFrame:
    """Rows per non-empty sector text, exactly as stored."""
    return count_by(people.where(_non_empty("category")).select("category"), "category")


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed rows per sector."""
    return category_counts_of(_list(spark, tables_dir))


CATEGORY_COUNTS_SQL = """
SELECT category, count(*)::BIGINT AS n FROM rich_list
WHERE category IS NOT NULL AND category <> '' GROUP BY category
"""


# ---------------------------------------------------------------- country summary


def country_aggregates(order: str = "person_id") -> list[Column]:
    """Aggregates of a country summary: CPI of the first row by ``order``, total, count.

    A missing CPI reads as 0.0 before the first row is chosen; ties on the
    order go to the least CPI.
    """
    return [
        first_by(F.coalesce(F.col("cpi_country"), F.lit(0.0)), order).alias("cpi"),
        F.coalesce(F.sum("final_worth"), F.lit(0)).cast("bigint").alias("total_worth"),
        F.count(F.lit(1)).alias("n"),
    ]


def country_summary_of(people: DataFrame) -> DataFrame:
    """Per non-empty country: first CPI by least person_id (missing is 0.0), total worth, rows."""
    rows = people.where(_non_empty("country"))
    return rows.groupBy("country").agg(*country_aggregates()).select(*COUNTRY_COLUMNS)


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: its price index, total worth and number of listed rows."""
    return country_summary_of(_list(spark, tables_dir))


COUNTRY_SUMMARY_SQL = """
SELECT country,
       arg_min(coalesce(cpi_country, 0.0), (person_id, coalesce(cpi_country, 0.0))) AS cpi,
       coalesce(sum(final_worth), 0)::BIGINT AS total_worth,
       count(*)::BIGINT AS n
FROM rich_list WHERE country IS NOT NULL AND country <> '' GROUP BY country
"""


def country_summary_by_sector_of(people: DataFrame) -> DataFrame:
    """Country summary per (country, sector); the CPI is that of the pair's own
    first row, so it may differ between the sectors of a country."""
    rows = people.where(_non_empty("country") & _non_empty("category"))
    return rows.groupBy("country", "category").agg(*country_aggregates()) \
        .select("country", "category", "cpi", "total_worth", "n")


def country_summary_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and sector: price index, total worth and number of listed rows."""
    return country_summary_by_sector_of(_list(spark, tables_dir))


COUNTRY_SUMMARY_BY_SECTOR_SQL = """
SELECT country, category,
       arg_min(coalesce(cpi_country, 0.0), (person_id, coalesce(cpi_country, 0.0))) AS cpi,
       coalesce(sum(final_worth), 0)::BIGINT AS total_worth,
       count(*)::BIGINT AS n
FROM rich_list WHERE country <> '' AND category <> '' GROUP BY country, category
"""


# ---------------------------------------------------------------- sector summary


def sector_rows(people: DataFrame) -> DataFrame:
    """Rows that a sector summary counts: sector, worth and name all present."""
    return require_non_empty(people, ["category", "final_worth", "person_name"])


def sector_aggregates() -> list[Column]:
    """Count, total, and richest name (greatest positive worth, ties to the smallest name)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("final_worth").cast("bigint").alias("total_worth"),
        top_label("person_name", "final_worth").alias("top_person"),
    ]


def sector_summary_of(people: DataFrame, keys: list[str] | None = None, mergeable: bool = False) -> DataFrame:
    """Per sector (or per ``keys``): n, total_worth, truncated avg_worth, top_person.

    ``mergeable=True`` also keeps ``max_worth``, the greatest positive worth,
    so that summaries of separate batches can be merged exactly.
    """
    keys = keys or ["category"]
    aggs = sector_aggregates()
    if mergeable:
        aggs.append(top_measure("final_worth").alias("max_worth"))
    summary = sector_rows(people).groupBy(*keys).agg(*aggs)
    cols = [*keys, "n", "total_worth", truncated_mean("total_worth", "n").alias("avg_worth"), "top_person"]
    if mergeable:
        cols.append("max_worth")
    return summary.select(*cols)


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector: head count, total worth, truncated mean worth and richest person."""
    return sector_summary_of(_list(spark, tables_dir))


SECTOR_ROWS_SQL = """
SELECT * FROM rich_list
WHERE category IS NOT NULL AND category <> '' AND final_worth IS NOT NULL
  AND person_name IS NOT NULL AND person_name <> ''
"""

SECTOR_SUMMARY_SQL = f"""
SELECT category, count(*)::BIGINT AS n, sum(final_worth)::BIGINT AS total_worth,
       CAST(sum(final_worth)::BIGINT // count(*) AS DOUBLE) AS avg_worth,
       arg_min(person_name, (-final_worth, person_name)) FILTER (WHERE final_worth > 0) AS top_person
FROM ({SECTOR_ROWS_SQL}) GROUP BY category
"""


def sector_share_of(summary: DataFrame) -> DataFrame:
    """Adds each sector's percentage of all summarised worth and a zero-based index.

    The percentage is total*100 divided by the sum of totals in doubles, null
    when that sum is 0.  ``idx`` numbers sectors by category descending (code
    points).  The input has one row per sector, so the two whole-table windows
    run on a handful of rows.
    """
    shared = share_of_total(summary, "total_worth", small=True)
    indexed = with_row_index(shared, [F.col("category").desc()])
    return indexed.select("idx", "category", "pct", "n", "total_worth", "avg_worth", "top_person")


def sector_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector summary plus each sector's share of all summarised worth and a row index."""
    return sector_share_of(sector_summary_of(_list(spark, tables_dir)))


SECTOR_SHARE_SQL = f"""
WITH s AS ({SECTOR_SUMMARY_SQL})
SELECT (row_number() OVER (ORDER BY category DESC) - 1)::INTEGER AS idx, category,
       CASE WHEN sum(total_worth) OVER () <> 0
            THEN total_worth::DOUBLE * 100 / (sum(total_worth) OVER ())::DOUBLE END AS pct,
       n, total_worth, avg_worth, top_person
FROM s
"""


def share_of_total_worth_of(people: DataFrame) -> DataFrame:
    """Each row's percentage of the whole list's worth (rows with a worth)."""
    rows = people.where(F.col("final_worth").isNotNull()).select("person_id", "final_worth")
    return share_of_total(rows, "final_worth")


def share_of_total_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed row's percentage of the total worth of the whole list."""
    return share_of_total_worth_of(_list(spark, tables_dir))


SHARE_OF_TOTAL_WORTH_SQL = """
SELECT person_id, final_worth,
       CASE WHEN t <> 0 THEN final_worth::DOUBLE * 100 / t::DOUBLE END AS pct
FROM rich_list, (SELECT sum(final_worth) AS t FROM rich_list WHERE final_worth IS NOT NULL)
WHERE final_worth IS NOT NULL
"""


# ---------------------------------------------------------------- merging batch summaries


def merge_sector_summaries_of(parts: DataFrame) -> DataFrame:
    """Merges sector summaries of separate batches into the summary of all their rows.

    Each part row carries category, n, total_worth, max_worth (greatest
    positive worth, null if none) and top_person.  A batch without positive
    worth in a sector never decides the richest person.
    """
    merged = parts.groupBy("category").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("total_worth").cast("bigint").alias("total_worth"),
        top_label("top_person", "max_worth").alias("top_person"),
    )
    return merged.select("category", "n", "total_worth", truncated_mean("total_worth", "n").alias("avg_worth"), "top_person")


def batch_of(col: str = "person_id", batches: int = 3) -> Column:
    return F.pmod(F.col(col), F.lit(batches))


def merge_sector_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarises the list in three batches (person_id mod 3) and merges the partial summaries."""
    people = _list(spark, tables_dir).withColumn("batch", batch_of())
    parts = sector_summary_of(people, keys=["batch", "category"], mergeable=True)
    return merge_sector_summaries_of(parts)


def merge_country_summaries_of(parts: DataFrame) -> DataFrame:
    """Merges country summaries of batches: each part carries n, total_worth,
    first_person_id and cpi (that row's CPI, missing read as 0.0)."""
    merged = parts.groupBy("country").agg(
        first_by("cpi", "first_person_id").alias("cpi"),
        F.sum("total_worth").cast("bigint").alias("total_worth"),
        F.sum("n").cast("bigint").alias("n"),
    )
    return merged.select(*COUNTRY_COLUMNS)


def country_partials_of(people: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable country summaries per ``keys``: rows, total, least person_id and its CPI."""
    rows = people.where(_non_empty("country"))
    first = F.min(F.struct(F.col("person_id").alias("o"), F.coalesce(F.col("cpi_country"), F.lit(0.0)).alias("v")))
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("final_worth"), F.lit(0)).cast("bigint").alias("total_worth"),
        first.alias("_first"),
    )
    return agg.select(*keys, "n", "total_worth", F.col("_first.o").alias("first_person_id"), F.col("_first.v").alias("cpi"))


def merge_country_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarises countries in three batches (person_id mod 3) and merges the partial summaries."""
    people = _list(spark, tables_dir).withColumn("batch", batch_of())
    return merge_country_summaries_of(country_partials_of(people, ["batch", "country"]))


# ---------------------------------------------------------------- more breakdowns


def age_band_worth_of(people: DataFrame) -> DataFrame:
    """Per age band: rows, total, truncated mean and greatest worth (age and worth present)."""
    rows = people.where(F.col("age").isNotNull() & F.col("final_worth").isNotNull())
    agg = rows.groupBy(age_band("age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("final_worth").cast("bigint").alias("total_worth"),
        F.max("final_worth").alias("max_worth"),
    )
    return agg.select("age_band", "n", "total_worth", truncated_mean("total_worth", "n").alias("avg_worth"), "max_worth")


def age_band_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worth statistics per ten-year age band."""
    return age_band_worth_of(_list(spark, tables_dir))


AGE_BAND_WORTH_SQL = f"""
SELECT {AGE_BAND_SQL.format(a='age')} AS age_band, count(*)::BIGINT AS n, sum(final_worth)::BIGINT AS total_worth,
       CAST(sum(final_worth)::BIGINT // count(*) AS DOUBLE) AS avg_worth, max(final_worth) AS max_worth
FROM rich_list WHERE age IS NOT NULL AND final_worth IS NOT NULL GROUP BY 1
"""


def country_sector_share_of(people: DataFrame) -> DataFrame:
    """Each sector's percentage of its country's worth.

    Worth is first summed per (country, sector); the country totals are then
    a second, much smaller aggregate joined back on the country.
    """
    rows = people.where(_non_empty("country") & _non_empty("category") & F.col("final_worth").isNotNull())
    per_pair = rows.groupBy("country", "category").agg(F.sum("final_worth").cast("bigint").alias("total_worth"))
    return share_of_total(per_pair, "total_worth", partition_by=["country"]).select(
        "country", "category", "total_worth", "pct")


def country_sector_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sector's percentage of its country's total worth."""
    return country_sector_share_of(_list(spark, tables_dir))


COUNTRY_SECTOR_SHARE_SQL = """
WITH p AS (
  SELECT country, category, sum(final_worth)::BIGINT AS total_worth FROM rich_list
  WHERE country <> '' AND category <> '' AND final_worth IS NOT NULL GROUP BY country, category)
SELECT country, category, total_worth,
       CASE WHEN sum(total_worth) OVER (PARTITION BY country) <> 0
            THEN total_worth::DOUBLE * 100 / (sum(total_worth) OVER (PARTITION BY country))::DOUBLE END AS pct
FROM p
"""


def self_made_share_by_sector_of(people: DataFrame) -> DataFrame:
    """Per sector: rows with a known self_made flag, how many are self-made, and their percentage."""
    rows = people.where(_non_empty("category") & F.col("self_made").isNotNull())
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("self_made")).cast("bigint").alias("n_self_made"),
    )
    return agg.select("category", "n", "n_self_made", (F.col("n_self_made") * 100.0 / F.col("n")).alias("pct_self_made"))


def self_made_share_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector, how many listed rows are self-made and their percentage."""
    return self_made_share_by_sector_of(_list(spark, tables_dir))


SELF_MADE_SHARE_BY_SECTOR_SQL = """
SELECT category, count(*)::BIGINT AS n, count(*) FILTER (WHERE self_made)::BIGINT AS n_self_made,
       100.0 * count(*) FILTER (WHERE self_made) / count(*) AS pct_self_made
FROM rich_list WHERE category <> '' AND self_made IS NOT NULL GROUP BY category
"""


def median_worth_by_sector_of(people: DataFrame) -> DataFrame:
    """Exact median worth per sector.

    Rows are first counted per (sector, worth), which combines map-side, so
    the exact percentile then works on one weighted entry per distinct worth
    of the sector instead of on every row.
    """
    rows = people.where(_non_empty("category") & F.col("final_worth").isNotNull())
    weighted = rows.groupBy("category", "final_worth").agg(F.count(F.lit(1)).alias("w"))
    return weighted.groupBy("category").agg(
        F.sum("w").cast("bigint").alias("n"),
        F.percentile(F.col("final_worth"), 0.5, F.col("w")).cast("double").alias("median_worth"),
    )


def median_worth_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median worth of each sector."""
    return median_worth_by_sector_of(_list(spark, tables_dir))


MEDIAN_WORTH_BY_SECTOR_SQL = """
SELECT category, count(*)::BIGINT AS n, median(final_worth)::DOUBLE AS median_worth
FROM rich_list WHERE category <> '' AND final_worth IS NOT NULL GROUP BY category
"""


def gini_by_country_of(people: DataFrame) -> DataFrame:
    """Gini coefficient of worth per country.

    With worths sorted ascending, the sum of |xi - xj| over all ordered pairs
    is 2 * sum((2i - n - 1) * x_(i)).  Rows are first counted per distinct
    (country, worth); a value v held by c rows after a smaller rows adds
    v * c * (2a + c - n).  The running count a is a window over distinct
    worths only, and the sums are exact decimals.
    """
    rows = people.where(_non_empty("country") & F.col("final_worth").isNotNull())
    weighted = rows.groupBy("country", "final_worth").agg(F.count(F.lit(1)).alias("c"))
    by_value = Window.partitionBy("country").orderBy("final_worth")
    before = F.coalesce(F.sum("c").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = Window.partitionBy("country")
    dec = "decimal(38,0)"
    placed = weighted.select(
        "country", "final_worth", "c",
        before.alias("a"),
        F.sum("c").over(whole).alias("n"),
    )
    term = (F.col("final_worth").cast(dec) * F.col("c").cast(dec)
            * (F.col("a") * 2 + F.col("c") - F.col("n")).cast(dec))
    agg = placed.groupBy("country").agg(
        F.first("n").alias("n"),
        F.sum(F.col("final_worth").cast(dec) * F.col("c").cast(dec)).alias("s"),
        F.sum(term).alias("t"),
    )
    gini = F.when(F.col("s") > 0, F.col("t").cast("double") / (F.col("n").cast("double") * F.col("s").cast("double")))
    return agg.select("country", F.col("n").cast("bigint").alias("n"), gini.alias("gini"))


def gini_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inequality of worth among each country's listed rows, as a Gini coefficient."""
    return gini_by_country_of(_list(spark, tables_dir))


GINI_BY_COUNTRY_SQL = """
WITH r AS (SELECT country, final_worth::HUGEINT AS x FROM rich_list WHERE country <> '' AND final_worth IS NOT NULL),
o AS (SELECT country, x, row_number() OVER (PARTITION BY country ORDER BY x) AS i,
             count(*) OVER (PARTITION BY country) AS n FROM r)
SELECT country, count(*)::BIGINT AS n,
       CASE WHEN sum(x) > 0 THEN sum((2 * i - n - 1) * x)::DOUBLE / (count(*)::DOUBLE * sum(x)::DOUBLE) END AS gini
FROM o GROUP BY country
"""


def sector_summary_by_country_of(people: DataFrame) -> DataFrame:
    """Sector summary per (country, sector) over rows with a country as well."""
    rows = people.where(_non_empty("country"))
    return sector_summary_of(rows, keys=["country", "category"])


def sector_summary_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector summary split by country."""
    return sector_summary_by_country_of(_list(spark, tables_dir))


SECTOR_SUMMARY_BY_COUNTRY_SQL = f"""
SELECT country, category, count(*)::BIGINT AS n, sum(final_worth)::BIGINT AS total_worth,
       CAST(sum(final_worth)::BIGINT // count(*) AS DOUBLE) AS avg_worth,
       arg_min(person_name, (-final_worth, person_name)) FILTER (WHERE final_worth > 0) AS top_person
FROM ({SECTOR_ROWS_SQL}) WHERE country <> '' GROUP BY country, category
"""


# ---------------------------------------------------------------- rankings


def richest_per_country_of(people: DataFrame) -> DataFrame:
    """Per country, the row with the greatest positive worth (ties: smallest name, then id)."""
    rows = people.where(_non_empty("country") & _non_empty("person_name") & (F.col("final_worth") > 0))
    best = F.min(F.struct(
        (-F.col("final_worth")).alias("k"), F.col("person_name").alias("person_name"),
        F.col("person_id").alias("person_id"), F.col("final_worth").alias("final_worth")))
    agg = rows.groupBy("country").agg(best.alias("b"))
    return agg.select("country", "b.person_id", "b.person_name", "b.final_worth")


def richest_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The richest listed person of each country."""
    return richest_per_country_of(_list(spark, tables_dir))


RICHEST_PER_COUNTRY_SQL = """
SELECT country, arg_min(person_id, (-final_worth, person_name, person_id)) AS person_id,
       arg_min(person_name, (-final_worth, person_name, person_id)) AS person_name,
       max(final_worth) AS final_worth
FROM rich_list WHERE country <> '' AND person_name <> '' AND final_worth > 0 GROUP BY country
"""


def best_worth_per_person(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` (which include person_id): greatest worth, and the smallest
    non-null name among rows with that worth."""
    best = F.min(F.struct(
        F.bitwise_not(F.col("final_worth")).alias("k"), F.col("person_name").isNull().alias("no_name"),
        F.col("person_name").alias("person_name"), F.col("final_worth").alias("final_worth")))
    agg = rows.groupBy(*keys).agg(best.alias("b"))
    return agg.select(*keys, "b.person_name", "b.final_worth")


def top_richest_of(people: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` richest distinct persons, ranked by worth then person_id.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``k``), so only ``k`` rows per task reach the final ordering.
    """
    persons = best_worth_per_person(people.where(F.col("final_worth").isNotNull()), ["person_id"])
    top = persons.orderBy(F.col("final_worth").desc(), F.col("person_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("final_worth").desc(), F.col("person_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "person_id", "person_name", "final_worth")


def top_richest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 richest distinct persons of the list, ranked."""
    return top_richest_of(_list(spark, tables_dir))


TOP_RICHEST_SQL = """
WITH p AS (
  SELECT person_id, max(final_worth) AS final_worth,
         arg_min(person_name, (-final_worth, person_name IS NULL, person_name)) AS person_name
  FROM rich_list WHERE final_worth IS NOT NULL GROUP BY person_id),
r AS (SELECT row_number() OVER (ORDER BY final_worth DESC, person_id)::INTEGER AS rank, * FROM p)
SELECT rank, person_id, person_name, final_worth FROM r WHERE rank <= 100
"""


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a group limit before the
    shuffle, so each task sends at most ``k`` rows per group and a hot group
    is no bigger than any other after the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def top3_per_sector_of(people: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` richest distinct persons per sector (person's greatest worth there)."""
    rows = people.where(_non_empty("category") & F.col("final_worth").isNotNull())
    persons = rows.groupBy("category", "person_id").agg(F.max("final_worth").alias("final_worth"))
    ranked = top_per_group(persons, ["category"], [F.col("final_worth").desc(), F.col("person_id").asc()], k)
    return ranked.select("category", "rank", "person_id", "final_worth")


def top3_per_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three richest distinct persons of each sector, ranked."""
    return top3_per_sector_of(_list(spark, tables_dir))


TOP3_PER_SECTOR_SQL = """
WITH p AS (SELECT category, person_id, max(final_worth) AS final_worth FROM rich_list
           WHERE category <> '' AND final_worth IS NOT NULL GROUP BY category, person_id),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY final_worth DESC, person_id)::INTEGER AS rank FROM p)
SELECT category, rank, person_id, final_worth FROM r WHERE rank <= 3
"""


def age_band_by_sector_of(people: DataFrame) -> DataFrame:
    """Rows per (sector, age band) over rows with an age and a non-empty sector."""
    rows = people.where(F.col("age").isNotNull() & _non_empty("category"))
    return count_by(rows.select("category", age_band("age").alias("age_band")), ["category", "age_band"])


def age_band_by_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listed rows per sector and ten-year age band."""
    return age_band_by_sector_of(_list(spark, tables_dir))


AGE_BAND_BY_SECTOR_SQL = f"""
SELECT category, {AGE_BAND_SQL.format(a='age')} AS age_band, count(*)::BIGINT AS n
FROM rich_list WHERE age IS NOT NULL AND category <> '' GROUP BY 1, 2
"""


# ---------------------------------------------------------------- all subtotals in one table


def listed_persons_cube_of(people: DataFrame) -> DataFrame:
    """Rows and worth by sector, country and age band, with a row for every subtotal.

    ``grouped_by`` names the columns a row is grouped by, so a null that stands for
    all values differs from a null that was stored.  The list is first summed up
    per combination of values; only these sums are grouped again for the subtotals.
    """
    dims = ["category", "country", "age_band"]
    finest = people.groupBy("category", "country", age_band("age").alias("age_band")) \
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("final_worth"), F.lit(0)).cast("bigint").alias("total_worth"))
    names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in dims])
    cube = finest.cube(*dims).agg(names.alias("grouped_by"), F.sum("n").alias("n"), F.sum("total_worth").alias("total_worth"))
    return cube.select("grouped_by", *dims, "n", "total_worth")


def listed_persons_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head count and worth by sector, country and age band with all subtotals."""
    return listed_persons_cube_of(_list(spark, tables_dir))


LISTED_PERSONS_CUBE_SQL = """
WITH p AS (SELECT category, country, final_worth, CASE WHEN age BETWEEN 15 AND 104
             THEN (age - (age - 15) % 10)::VARCHAR || '-' || (age - (age - 15) % 10 + 9)::VARCHAR WHEN age IS NOT NULL THEN 'Unknown' END AS age_band
           FROM rich_list)
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(age_band) = 0 THEN 'age_band' END) AS grouped_by,
       category, country, age_band, count(*)::BIGINT AS n, coalesce(sum(final_worth), 0)::BIGINT AS total_worth
FROM p GROUP BY CUBE (category, country, age_band)
"""
