"""Data-quality jobs over the rich list: repeated persons, one row per person,
conflicting price indexes, missing values, sector spellings and identity
clusters of persons listed under several ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from richlens.functions.names import name_key
from richlens.operators.components import connected_components
from richlens.operators.dedupe import desc_key, first_row_per_key
from richlens.session import new_output_dir, work_dir
from richlens.sources.sinks import stored, write_table
from richlens.sources.tables import RICH_LIST, read_table

LIST_COLUMNS = ["person_id", "final_worth", "category", "person_name", "age", "country", "city", "source",
                "self_made", "gender", "birth_date", "cpi_country", "population_country", "recorded_at"]

# Characters a blank text may consist of: space, tab, line feed, carriage return, no-break space.
BLANK_PATTERN = "\\A[ \\t\\n\\r\\u00a0]*\\z"


def _list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RICH_LIST)


def duplicate_person_ids_of(people: DataFrame) -> DataFrame:
    """Persons with more than one row: their row count and number of distinct rows.

    Exact repeats are first collapsed by grouping on every column (nulls equal
    nulls), which also combines map-side; the second aggregate is per person.
    """
    distinct_rows = people.groupBy(*people.columns).agg(F.count(F.lit(1)).alias("c"))
    per_person = distinct_rows.groupBy("person_id").agg(
        F.sum("c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_person.where(F.col("n_rows") > 1)


def duplicate_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons listed more than once, telling exact repeats from conflicting entries."""
    return duplicate_person_ids_of(_list(spark, tables_dir))


DUPLICATE_PERSON_IDS_SQL = """
WITH d AS (SELECT person_id, count(*) AS c FROM rich_list GROUP BY ALL_COLUMNS)
SELECT person_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct FROM d
GROUP BY person_id HAVING sum(c) > 1
""".replace("ALL_COLUMNS", ", ".join(LIST_COLUMNS))


def dedupe_rich_list_of(people: DataFrame) -> DataFrame:
    """One row per person: latest recorded_at, then greatest worth (null lowest),
    then the least row by the remaining columns (nulls first, text by code points)."""
    rest = ["category", "person_name", "age", "country", "city", "source", "self_made", "gender",
            "birth_date", "cpi_country", "population_country"]
    order = [*desc_key(F.unix_micros("recorded_at")), *desc_key(F.col("final_worth")), *[F.col(c) for c in rest]]
    return first_row_per_key(people, ["person_id"], order)


def dedupe_rich_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keeps each person's most recently compiled row and writes the result as a Parquet table."""
    out = out_dir or new_output_dir(spark, "dedupe_rich_list")
    write_table(dedupe_rich_list_of(_list(spark, tables_dir)), out)
    return spark.read.parquet(out)


DEDUPE_RICH_LIST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC, final_worth DESC NULLS LAST,
    category NULLS FIRST, person_name NULLS FIRST, age NULLS FIRST, country NULLS FIRST, city NULLS FIRST,
    source NULLS FIRST, self_made NULLS FIRST, gender NULLS FIRST, birth_date NULLS FIRST,
    cpi_country NULLS FIRST, population_country NULLS FIRST) AS rn
  FROM rich_list) WHERE rn = 1
"""


def country_cpi_conflicts_of(people: DataFrame) -> DataFrame:
    """Countries whose rows carry at least two distinct price index values."""
    rows = people.where(F.col("country").isNotNull() & (F.col("country") != "") & F.col("cpi_country").isNotNull())
    values = rows.groupBy("country", "cpi_country").agg(F.count(F.lit(1)).alias("c"))
    per_country = values.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("cpi_country").alias("min_cpi"), F.max("cpi_country").alias("max_cpi"))
    return per_country.where(F.col("n_values") >= 2)


def country_cpi_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries whose rows carry more than one price index value."""
    return country_cpi_conflicts_of(_list(spark, tables_dir))


COUNTRY_CPI_CONFLICTS_SQL = """
SELECT country, count(DISTINCT cpi_country)::BIGINT AS n_values, min(cpi_country) AS min_cpi, max(cpi_country) AS max_cpi
FROM rich_list WHERE country <> '' AND cpi_country IS NOT NULL
GROUP BY country HAVING count(DISTINCT cpi_country) >= 2
"""


def missing_value_profile_of(people: DataFrame) -> DataFrame:
    """Per column: table rows, null values, and blank texts (white space only).

    One pass computes every count; the single result row is then turned into
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name in people.columns:
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"{name}__null"))
        if isinstance(people.schema[name].dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & c.rlike(BLANK_PATTERN)).alias(f"{name}__blank"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__blank"))
    counts = people.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col("_rows").alias("n_rows"),
                        F.col(f"{name}__null").cast("bigint").alias("n_null"),
                        F.col(f"{name}__blank").cast("bigint").alias("n_blank"))
               for name in people.columns]
    return counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many values of each list column are null or blank."""
    return missing_value_profile_of(_list(spark, tables_dir))


def _profile_sql() -> str:
    parts = []
    for name in LIST_COLUMNS:
        blank = (f"count(*) FILTER (WHERE {name} IS NOT NULL AND regexp_full_match({name}, '[ \\t\\n\\r\\x{{a0}}]*'))"
                 if name in {"category", "person_name", "country", "city", "source", "gender"} else "0")
        parts.append(f"SELECT '{name}' AS column_name, count(*)::BIGINT AS n_rows, "
                     f"count(*) FILTER (WHERE {name} IS NULL)::BIGINT AS n_null, ({blank})::BIGINT AS n_blank FROM rich_list")
    return "\nUNION ALL ".join(parts)


MISSING_VALUE_PROFILE_SQL = _profile_sql()


def category_spelling_variants_of(people: DataFrame) -> DataFrame:
    """Sector spellings whose trimmed, lower-cased form has two or more stored spellings."""
    normalized = F.lower(F.regexp_replace(F.col("category"), "\\A[\\s\\u00a0]+|[\\s\\u00a0]+\\z", ""))
    rows = people.where(F.col("category").isNotNull()).select(normalized.alias("normalized"), "category")
    spellings = rows.where(F.col("normalized") != "").groupBy("normalized", "category").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("normalized")
    counted = spellings.withColumn("_k", F.count(F.lit(1)).over(w))
    return counted.where(F.col("_k") >= 2).select("normalized", "category", "n")


def category_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sectors stored under several spellings differing only in case or surrounding spaces."""
    return category_spelling_variants_of(_list(spark, tables_dir))


CATEGORY_SPELLING_VARIANTS_SQL = """
WITH r AS (SELECT lower(regexp_replace(category, '^[\\s\\x{a0}]+|[\\s\\x{a0}]+$', '', 'g')) AS normalized, category
           FROM rich_list WHERE category IS NOT NULL),
s AS (SELECT normalized, category, count(*)::BIGINT AS n FROM r WHERE normalized <> '' GROUP BY ALL)
SELECT normalized, category, n FROM s
WHERE normalized IN (SELECT normalized FROM s GROUP BY normalized HAVING count(*) >= 2)
"""


def person_identity_clusters_of(people: DataFrame) -> DataFrame:
    """Identity clusters: person_ids linked by rows with the same name key and birth date.

    Links are drawn from each member of a (name key, birth date) group to the
    group's least id -- a star, never all pairs -- and the components of those
    links are the clusters.  Persons without links are clusters of one.
    """
    # The name keys are saved once as a checkpoint in the shared folder: the
    # Unicode step runs in Python, and without the cut Spark would copy the
    # filter below (and the join's null checks) into the projection and run it
    # twice.
    work_dir(people.sparkSession)
    all_keys = people.where(F.col("birth_date").isNotNull()) \
        .select("person_id", name_key("person_name").alias("k"), "birth_date").checkpoint()
    keyed = all_keys.where(F.col("k").isNotNull() & (F.col("k") != ""))
    groups = keyed.groupBy("k", "birth_date").agg(F.min("person_id").alias("root"))
    edges = keyed.join(groups, on=["k", "birth_date"]).where(F.col("person_id") != F.col("root")) \
        .select(F.col("person_id").alias("src"), F.col("root").alias("dst"))
    components = connected_components(edges)
    persons = people.select("person_id").distinct()
    labelled = persons.join(components, persons.person_id == components.node, "left") \
        .select("person_id", F.coalesce("component", "person_id").alias("cluster_id"))
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, on="cluster_id").select("person_id", "cluster_id", "cluster_size")


def person_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolves persons listed under several ids into one identity cluster each."""
    return person_identity_clusters_of(_list(spark, tables_dir))


PERSON_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE k AS (
  SELECT person_id, birth_date,
         trim(regexp_replace(lower(nfc_normalize(person_name)),
                             '[\\s\\x{1c}-\\x{1f}\\x{a0}\\x{2000}-\\x{200a}\\x{202f}\\x{205f}\\x{3000}\\x{1680}\\x{85}\\x{2028}\\x{2029}]+',
                             ' ', 'g')) AS k
  FROM rich_list WHERE birth_date IS NOT NULL AND person_name IS NOT NULL),
g AS (SELECT k, birth_date, min(person_id) AS root FROM k WHERE k <> '' GROUP BY k, birth_date),
e AS (SELECT DISTINCT k.person_id AS a, g.root AS b FROM k JOIN g USING (k, birth_date) WHERE k.person_id <> g.root),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
walk(node, comp) AS (SELECT DISTINCT person_id, person_id FROM rich_list
                     UNION SELECT u.b, walk.comp FROM walk JOIN u ON u.a = walk.node),
c AS (SELECT node AS person_id, min(comp) AS cluster_id FROM walk GROUP BY node)
SELECT person_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
"""


# ---------------------------------------------------------------- one row per real person


def master_person_list_of(people: DataFrame) -> DataFrame:
    """One row per identity cluster: its least person_id, how many ids it has, and for each
    column the latest compiled value that is not blank, ties to the greatest value."""
    columns = ["final_worth", "category", "person_name", "age", "country"]
    clusters = stored(person_identity_clusters_of(people), "identity_clusters")

    def latest(name: str) -> Column:
        c = F.col(name)
        present = c.isNotNull() & ~F.rlike(c.cast("string"), F.lit("(?U)\\A\\s*\\z"))
        return F.max(F.when(present, F.struct("recorded_at", name)))[name].alias(name)

    merged = people.join(clusters, "person_id").groupBy(F.col("cluster_id").alias("master_id")) \
        .agg(F.first("cluster_size").alias("n_ids"), *[latest(c) for c in columns])
    return merged.select("master_id", "n_ids", *columns)


def master_person_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merges persons listed under several ids, fills gaps from their other rows and writes the result as a table."""
    out = out_dir or new_output_dir(spark, "master_person_list")
    write_table(master_person_list_of(_list(spark, tables_dir)), out)
    return spark.read.parquet(out)


def _master_person_list_sql() -> str:
    latest = ", ".join(
        f"arg_max({c}, (recorded_at, {c})) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}::VARCHAR, '[\\s\\x{{a0}}]*')) AS {c}"
        for c in ("final_worth", "category", "person_name", "age", "country"))
    return f"SELECT cluster_id AS master_id, any_value(cluster_size) AS n_ids, {latest} FROM rich_list JOIN ({PERSON_IDENTITY_CLUSTERS_SQL}) USING (person_id) GROUP BY cluster_id"


MASTER_PERSON_LIST_SQL = _master_person_list_sql()
