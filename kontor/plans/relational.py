"""Relational jobs over the ledger tables: projections, filters, joins, aggregates.

Each function takes a session and the folder holding the tables and returns a lazy
DataFrame. Constants ending in ``_SQL`` state the same result in plain SQL over views
named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor import schemas as S
from kontor.functions import periods as P
from kontor.functions.parsing import parse_access_log, parse_edges
from kontor.functions.text import whitespace_tokens
from kontor.operators import aggregates as A
from kontor.operators import relational as R
from kontor.session import read_table



def _lines(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "journal_lines")


def _chart(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "subjects")


# ---------------------------------------------------------------- projections

def project(spark: SparkSession, d: str) -> DataFrame:
    """Journal columns with a computed ``next_amount`` (null stays null)."""
    return _lines(spark, d).select(
        "voucher_items_id", "company_id", "subject_code", "subject_amount",
        (F.col("subject_amount") + F.lit(1)).alias("next_amount"))


PROJECT_SQL = """
SELECT voucher_items_id, company_id, subject_code, subject_amount,
       (subject_amount + 1)::DECIMAL(17,2) AS next_amount
FROM journal_lines
"""


def filter_rows(spark: SparkSession, d: str) -> DataFrame:
    """Lines of 2018 Q3 with a real side and a quantity (range, list, null tests)."""
    return (_lines(spark, d)
            .filter(F.col("account_period").between(201807, 201809)
                    & F.col("voucher_direction").isin(1, 2)
                    & F.col("qty").isNotNull())
            .select("voucher_items_id", "company_id", "account_period",
                    "voucher_direction", "subject_amount", "qty"))


FILTER_ROWS_SQL = """
SELECT voucher_items_id, company_id, account_period, voucher_direction, subject_amount, qty
FROM journal_lines
WHERE account_period BETWEEN 201807 AND 201809 AND voucher_direction IN (1, 2)
  AND qty IS NOT NULL
"""

CHART_RENAMES = {"subject_id": "id", "subject_code": "code", "subject_name": "name",
                 "subject_parent_code": "parent_code"}


def rename_columns(spark: SparkSession, d: str) -> DataFrame:
    """Chart columns renamed by an explicit mapping; the rest unchanged."""
    return R.rename_columns(_chart(spark, d), CHART_RENAMES)


RENAME_COLUMNS_SQL = """
SELECT subject_id AS id, company_id, subject_code AS code, subject_name AS name,
       subject_full_name, subject_category, lending_direction, initial_amount, initial_qty,
       subject_parent_code AS parent_code, create_time
FROM subjects
"""


def camelize_columns(spark: SparkSession, d: str) -> DataFrame:
    """The balance table with camelCase column names, for message output."""
    return R.camelize_columns(read_table(spark, d, "subject_balances"))


CAMELIZE_COLUMNS_SQL = "SELECT * FROM subject_balances"


def conform_schema(spark: SparkSession, d: str) -> DataFrame:
    """Stored balance rows as the declared movement record (matched by name)."""
    return R.conform_schema(read_table(spark, d, "subject_balances"), S.MOVEMENT)


CONFORM_SCHEMA_SQL = """
SELECT company_id, account_period, subject_code, current_debit_amount, current_debit_qty,
       current_credit_amount, current_credit_qty, current_debit_nocarry_amount,
       current_credit_nocarry_amount
FROM subject_balances
"""


def sql_views(spark: SparkSession, d: str) -> DataFrame:
    """Journal totals per company through a session view and a global view.

    The global view is queried from a second session; the result is that query's.
    """
    lines = _lines(spark, d)
    lines.createOrReplaceTempView("journal_lines")
    lines.createOrReplaceGlobalTempView("journal_lines")
    query = ("SELECT company_id, count(*) AS lines, sum(subject_amount) AS amount "
             "FROM {view} GROUP BY company_id")
    spark.sql(query.format(view="journal_lines"))
    other = spark.newSession()
    return other.sql(query.format(view="global_temp.journal_lines"))


SQL_VIEWS_SQL = """
SELECT company_id, count(*) AS lines, sum(subject_amount)::DECIMAL(26,2) AS amount
FROM journal_lines GROUP BY company_id
"""


def format_rows(spark: SparkSession, d: str) -> DataFrame:
    """Each chart row as a display string and as a name-to-value map."""
    chart = _chart(spark, d)
    return chart.select(
        "subject_id",
        F.format_string("Code: %s, Name: %s", "subject_code", "subject_name").alias("text"),
        R.fields_map({"code": "subject_code", "name": "subject_name",
                      "category": "subject_category"}).alias("fields"))


FORMAT_ROWS_SQL = """
SELECT subject_id, 'Code: ' || subject_code || ', Name: ' || subject_name AS text,
       MAP {'code': subject_code, 'name': subject_name,
            'category': subject_category::VARCHAR} AS fields
FROM subjects
"""

WRITER_BUCKETS = 6


def route_by_key(spark: SparkSession, d: str) -> DataFrame:
    """Balance rows assigned to six writer buckets by company."""
    rows = read_table(spark, d, "subject_balances").select("sequence_id", "company_id")
    return R.route_by_key(rows, "company_id", WRITER_BUCKETS)


ROUTE_BY_KEY_SQL = """
SELECT sequence_id, company_id, (((company_id % 6) + 6) % 6)::INTEGER AS bucket
FROM subject_balances
"""


# ---------------------------------------------------------------- joins

def _chart_side(spark: SparkSession, d: str) -> DataFrame:
    chart = _chart(spark, d).select(
        "company_id", "subject_code", F.col("subject_id").alias("chart_subject_id"),
        "subject_name", "subject_category")
    return chart


def join_using(spark: SparkSession, d: str) -> DataFrame:
    """Journal lines inner-joined to the chart on (company, code); keys merged."""
    lines = _lines(spark, d).select("voucher_items_id", "company_id", "subject_code",
                                    "subject_amount")
    return (lines.join(_chart_side(spark, d), ["company_id", "subject_code"], "inner")
            .select("voucher_items_id", "company_id", "subject_code", "chart_subject_id",
                    "subject_name", "subject_category", "subject_amount"))


JOIN_USING_SQL = """
SELECT l.voucher_items_id, company_id, subject_code, c.subject_id AS chart_subject_id,
       c.subject_name, c.subject_category, l.subject_amount
FROM journal_lines l JOIN subjects c USING (company_id, subject_code)
"""


def join_left(spark: SparkSession, d: str) -> DataFrame:
    """As ``join_using`` but every journal line is kept."""
    lines = _lines(spark, d).select("voucher_items_id", "company_id", "subject_code",
                                    "subject_amount")
    return (lines.join(_chart_side(spark, d), ["company_id", "subject_code"], "left")
            .select("voucher_items_id", "company_id", "subject_code", "chart_subject_id",
                    "subject_name", "subject_category", "subject_amount"))


JOIN_LEFT_SQL = JOIN_USING_SQL.replace("JOIN subjects", "LEFT JOIN subjects")


def join_on_condition(spark: SparkSession, d: str) -> DataFrame:
    """Lines joined to the chart on ``subject_id``; both codes kept, one id dropped."""
    a = _lines(spark, d).select("voucher_items_id", "subject_id", "subject_code")
    b = _chart(spark, d).select("subject_id", "subject_code", "company_id")
    joined = a.join(b, a["subject_id"] == b["subject_id"], "inner").drop(b["subject_id"])
    return joined.select("voucher_items_id", a["subject_id"],
                         a["subject_code"].alias("line_code"),
                         b["subject_code"].alias("chart_code"),
                         b["company_id"].alias("chart_company_id"))


JOIN_ON_CONDITION_SQL = """
SELECT a.voucher_items_id, a.subject_id, a.subject_code AS line_code,
       b.subject_code AS chart_code, b.company_id AS chart_company_id
FROM journal_lines a JOIN subjects b ON a.subject_id = b.subject_id
"""


def join_aliased(spark: SparkSession, d: str) -> DataFrame:
    """Journal (a) and chart (b) joined under aliases to tell same names apart."""
    a = _lines(spark, d).alias("a")
    b = _chart(spark, d).alias("b")
    cond = ((F.col("a.company_id") == F.col("b.company_id"))
            & (F.col("a.subject_code") == F.col("b.subject_code")))
    return a.join(b, cond, "inner").select(
        F.col("a.voucher_items_id"),
        F.col("a.subject_id").alias("line_subject_id"),
        F.col("b.subject_id").alias("chart_subject_id"),
        F.col("a.subject_full_name").alias("line_full_name"),
        F.col("b.subject_full_name").alias("chart_full_name"))


JOIN_ALIASED_SQL = """
SELECT a.voucher_items_id, a.subject_id AS line_subject_id, b.subject_id AS chart_subject_id,
       a.subject_full_name AS line_full_name, b.subject_full_name AS chart_full_name
FROM journal_lines a JOIN subjects b
  ON a.company_id = b.company_id AND a.subject_code = b.subject_code
"""


# ---------------------------------------------------------------- aggregates

def count_rows(spark: SparkSession, d: str) -> DataFrame:
    """Journal lines per currency code; null is a group of its own."""
    return _lines(spark, d).groupBy("currency_code").agg(F.count(F.lit(1)).alias("lines"))


COUNT_ROWS_SQL = "SELECT currency_code, count(*) AS lines FROM journal_lines GROUP BY 1"


def group_measures(spark: SparkSession, d: str) -> DataFrame:
    """Per company and period: line count, amount sum / min / max, total quantity."""
    return _lines(spark, d).groupBy("company_id", "account_period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("subject_amount").alias("amount_sum"),
        F.min("subject_amount").alias("amount_min"),
        F.max("subject_amount").alias("amount_max"),
        F.sum("qty").alias("qty_sum"))


GROUP_MEASURES_SQL = """
SELECT company_id, account_period, count(*) AS lines,
       sum(subject_amount)::DECIMAL(26,2) AS amount_sum, min(subject_amount) AS amount_min,
       max(subject_amount) AS amount_max, sum(qty)::DECIMAL(30,8) AS qty_sum
FROM journal_lines GROUP BY 1, 2
"""


def group_fold(spark: SparkSession, d: str) -> DataFrame:
    """Per company: all account codes concatenated in code order, and the id sum."""
    return _chart(spark, d).groupBy("company_id").agg(
        A.string_agg("subject_code", "", ["subject_code", "subject_id"]).alias("codes"),
        F.sum(F.col("subject_id").cast("decimal(38,0)")).alias("id_sum"))


GROUP_FOLD_SQL = """
SELECT company_id, string_agg(subject_code, '' ORDER BY subject_code, subject_id) AS codes,
       sum(subject_id)::DECIMAL(38,0) AS id_sum
FROM subjects GROUP BY company_id
"""


def distinct_keys(spark: SparkSession, d: str) -> DataFrame:
    """Distinct (company, code) pairs of the journal; deduplicated map-side first."""
    return _lines(spark, d).select("company_id", "subject_code").distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT company_id, subject_code FROM journal_lines"


def approx_distinct_keys(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct vouchers per period (HyperLogLog++, 1% relative error)."""
    return _lines(spark, d).groupBy("account_period").agg(
        F.approx_count_distinct("voucher_id", rsd=0.01).cast("double").alias("vouchers_estimate"))


def duplicate_keys(spark: SparkSession, d: str) -> DataFrame:
    """Balance-table keys stored more than once, with their number of copies."""
    return R.duplicate_keys(read_table(spark, d, "subject_balances"), S.MOVEMENT_KEY)


DUPLICATE_KEYS_SQL = """
SELECT company_id, account_period, subject_code, count(*) AS copies
FROM subject_balances GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def string_agg(spark: SparkSession, d: str) -> DataFrame:
    """Per company, all account names joined with commas in code order."""
    return _chart(spark, d).groupBy("company_id").agg(
        A.string_agg("subject_name", ",", ["subject_code", "subject_id"]).alias("names"))


STRING_AGG_SQL = """
SELECT company_id, string_agg(subject_name, ',' ORDER BY subject_code, subject_id) AS names
FROM subjects GROUP BY company_id
"""


def udaf_average(spark: SparkSession, d: str) -> DataFrame:
    """Mean line position per company through the named SQL aggregate ``average_long``.

    The SQL first counts each (company, position) natively, so the registered
    aggregate sees at most one row per distinct position of a company.
    """
    name = A.register_average_long(spark)
    _lines(spark, d).select("company_id", "subject_sort").createOrReplaceTempView("journal_positions")
    return spark.sql(f"""
        SELECT company_id, {name}(subject_sort, n) AS avg_sort
        FROM (SELECT company_id, subject_sort, count(*) AS n
              FROM journal_positions GROUP BY company_id, subject_sort)
        GROUP BY company_id""")


UDAF_AVERAGE_SQL = """
SELECT company_id, avg(subject_sort)::DOUBLE AS avg_sort FROM journal_lines GROUP BY 1
"""


def typed_average(spark: SparkSession, d: str) -> DataFrame:
    """Mean rating per movie through a zero / reduce / merge / finish aggregator."""
    return A.average_aggregator("rating").apply(read_table(spark, d, "ratings"),
                                                ["movie_id"], "avg_rating")


TYPED_AVERAGE_SQL = "SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY 1"


# ---------------------------------------------------------------- sorts, limits, sets

def sort_rows(spark: SparkSession, d: str) -> DataFrame:
    """The whole chart in (company, code, id) order (range-partitioned sort)."""
    return (_chart(spark, d).select("subject_id", "company_id", "subject_code", "subject_name")
            .orderBy("company_id", "subject_code", "subject_id"))


SORT_ROWS_SQL = """
SELECT subject_id, company_id, subject_code, subject_name FROM subjects
ORDER BY company_id, subject_code, subject_id
"""


def limit_rows(spark: SparkSession, d: str) -> DataFrame:
    """The hundred largest journal lines by amount, ties by smaller id."""
    lines = _lines(spark, d).filter(F.col("subject_amount").isNotNull())
    return R.top_n(lines.select("voucher_items_id", "company_id", "subject_amount"), 100,
                   [F.col("subject_amount").desc(), F.col("voucher_items_id").asc()])


LIMIT_ROWS_SQL = """
SELECT voucher_items_id, company_id, subject_amount FROM journal_lines
WHERE subject_amount IS NOT NULL ORDER BY subject_amount DESC, voucher_items_id LIMIT 100
"""


def sample_rows(spark: SparkSession, d: str) -> DataFrame:
    """A seeded sample of exactly 1,000 points without replacement."""
    return R.seeded_sample(read_table(spark, d, "point_lines"), 1000, seed=42,
                           key_cols=["point_id"])


def union_all(spark: SparkSession, d: str) -> DataFrame:
    """Both timestamped line tables as one, every row kept."""
    text = read_table(spark, d, "text_lines").select(
        F.lit("text").alias("source"), F.col("line_id").alias("id"), "arrived_at", "line")
    views = read_table(spark, d, "page_views").select(
        F.lit("views").alias("source"), F.col("view_id").alias("id"), "arrived_at", "line")
    return text.unionByName(views)


UNION_ALL_SQL = """
SELECT 'text' AS source, line_id AS id, arrived_at, line FROM text_lines
UNION ALL
SELECT 'views' AS source, view_id AS id, arrived_at, line FROM page_views
"""


def union_distinct(spark: SparkSession, d: str) -> DataFrame:
    """Set union of the link graph's edges with their reversals."""
    edges = parse_edges(read_table(spark, d, "link_lines"))
    return edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


# Edges of the link graph: names split at white space, first two kept, deduplicated.
EDGES_SQL = r"""
edges AS (
  SELECT DISTINCT n[1] AS src, n[2] AS dst FROM (
    SELECT list_filter(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+'), lambda t: t <> '') AS n
    FROM link_lines) WHERE len(n) >= 2
)"""

UNION_DISTINCT_SQL = f"""
WITH {EDGES_SQL}
SELECT src, dst FROM edges UNION SELECT dst, src FROM edges
"""


# ---------------------------------------------------------------- periods

def period_diff(spark: SparkSession, d: str) -> DataFrame:
    """Signed months between each line's posting period and its voucher date."""
    return _lines(spark, d).select(
        "voucher_items_id", "account_period", "voucher_time",
        P.period_diff("account_period", "voucher_time").alias("months"))


PERIOD_DIFF_SQL = """
SELECT voucher_items_id, account_period, voucher_time,
       ((account_period // 100) * 12 + account_period % 100
        - (year(voucher_time) * 12 + month(voucher_time)))::INTEGER AS months
FROM journal_lines
"""


# ---------------------------------------------------------------- text and logs

def access_log_stats(spark: SparkSession, d: str) -> DataFrame:
    """Requests and bytes per (client address, user, request line) of an access log."""
    parsed = parse_access_log(read_table(spark, d, "access_logs"))
    return parsed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))


ACCESS_LOG_STATS_SQL = r"""
WITH p AS (
  SELECT line,
    regexp_matches(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*') AS m
  FROM access_logs
), g AS (
  SELECT m,
    regexp_extract(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*',
                   ['ip', 'ident', 'user', 'ts', 'request', 'status', 'bytes']) AS s
  FROM p
)
SELECT CASE WHEN m AND s.user <> '"-"' THEN s.ip END AS ip,
       CASE WHEN m AND s.user <> '"-"' THEN s.user END AS user,
       CASE WHEN m AND s.user <> '"-"' THEN s.request END AS request,
       count(*) AS n,
       sum(CASE WHEN m THEN coalesce(TRY_CAST(s.bytes AS BIGINT), 0) ELSE 0 END)::BIGINT AS bytes
FROM g GROUP BY 1, 2, 3
"""


def word_count(spark: SparkSession, d: str) -> DataFrame:
    """Tokens of every line split at white space, with their number of occurrences."""
    lines = read_table(spark, d, "text_lines").select("line")
    return (lines.select(F.explode(whitespace_tokens("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f\x0B]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""
