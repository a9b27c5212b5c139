"""Batch ledger jobs over a folder of tables: the monthly close."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor import schemas as S
from kontor.functions import periods as P
from kontor.operators import ledger as L
from kontor.session import read_table, work_dir

AS_OF = 201812


@dataclass
class CloseResult:
    balances_path: str
    rejects_path: str


def close_ledger(spark: SparkSession, lines: DataFrame, subjects: DataFrame, as_of: int,
                 output_path: str, rejects_path: str,
                 side_col: str = "lending_direction") -> CloseResult:
    """Run the monthly close and write its two outputs.

    ``output_path`` receives the balance table partitioned by ``company_id``;
    ``rejects_path`` the movements that could not be posted, each with a reason
    (period after ``as_of``, invalid period, account not in the chart). The movement
    aggregate is computed once and shared by both outputs.
    """
    movements = L.period_movements(L.journal_postings(lines, side_col=side_col))
    movements = movements.persist()
    try:
        chart = L.chart_rows(subjects)
        balances = L.close_from_movements(movements, chart, as_of)
        # Rebalance by company: one task per company folder keeps files few and large,
        # while adaptive execution splits a company holding a large share of the rows
        # over several tasks (a plain repartition would put it in one).
        (balances.hint("rebalance", "company_id")
         .write.mode("overwrite").partitionBy("company_id").parquet(output_path))
        L.movement_rejects(movements, chart, as_of).write.mode("overwrite").parquet(rejects_path)
    finally:
        movements.unpersist()
    return CloseResult(output_path, rejects_path)


def read_balances(spark: SparkSession, path: str) -> DataFrame:
    """Read a balance table written by :func:`close_ledger`, also one without any rows."""
    return spark.read.schema(S.CLOSE).parquet(path).select(*S.CLOSE_COLUMNS)


def monthly_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close the journal as of 201812: balances per company, account level and month."""
    out = work_dir(spark, "monthly_balances")
    result = close_ledger(spark, read_table(spark, tables_dir, "journal_lines"),
                          read_table(spark, tables_dir, "subjects"), AS_OF,
                          f"{out}/balances", f"{out}/rejects")
    return read_balances(spark, result.balances_path)


def monthly_balances_lazy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The close as one lazy plan, without writing (for inspection with ``explain``)."""
    return L.monthly_balances(read_table(spark, tables_dir, "journal_lines"),
                              read_table(spark, tables_dir, "subjects"), AS_OF)


# Equivalent SQL (DuckDB) for the close: the same closed form written as plain SQL.
MONTHLY_BALANCES_SQL = """
WITH carry AS (
  SELECT DISTINCT voucher_id FROM journal_lines WHERE subject_full_name = '本年利润'
), lines AS (
  SELECT l.company_id, l.account_period, l.subject_code, l.lending_direction AS side,
         coalesce(l.subject_amount, 0) AS amt, coalesce(l.qty, 0) AS q,
         c.voucher_id IS NOT NULL AS is_carry
  FROM journal_lines l LEFT JOIN carry c ON l.voucher_id = c.voucher_id
), levels AS (
  SELECT *, unnest(range(1, length(subject_code) // 4 + 1)) AS k FROM lines
), movements AS (
  SELECT company_id, account_period, substr(subject_code, 1, 4 * k) AS subject_code,
         sum(CASE WHEN side = 1 THEN amt ELSE 0 END) AS cda,
         sum(CASE WHEN side = 1 THEN q ELSE 0 END) AS cdq,
         sum(CASE WHEN side = 2 THEN amt ELSE 0 END) AS cca,
         sum(CASE WHEN side = 2 THEN q ELSE 0 END) AS ccq,
         sum(CASE WHEN side = 1 AND NOT is_carry THEN amt ELSE 0 END) AS cdn,
         sum(CASE WHEN side = 2 AND NOT is_carry THEN amt ELSE 0 END) AS ccn
  FROM levels GROUP BY ALL
), chart AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, subject_code
                                 ORDER BY subject_id DESC) AS rn FROM subjects) WHERE rn = 1
), accepted AS (
  SELECT m.*, (m.account_period // 100) * 12 + m.account_period % 100 - 1 AS idx
  FROM movements m JOIN chart c USING (company_id, subject_code)
  WHERE m.account_period % 100 BETWEEN 1 AND 12 AND m.account_period <= 201812
), spine AS (
  SELECT company_id, subject_code,
         unnest(range(min(idx), 2018 * 12 + 12)) AS m
  FROM accepted GROUP BY company_id, subject_code
), filled AS (
  SELECT s.company_id, s.subject_code, s.m,
         coalesce(a.cda, 0) AS cda, coalesce(a.cdq, 0) AS cdq,
         coalesce(a.cca, 0) AS cca, coalesce(a.ccq, 0) AS ccq,
         coalesce(a.cdn, 0) AS cdn, coalesce(a.ccn, 0) AS ccn
  FROM spine s LEFT JOIN accepted a
    ON a.company_id = s.company_id AND a.subject_code = s.subject_code AND a.idx = s.m
), seeded AS (
  SELECT f.*, c.subject_id, c.subject_name, c.subject_full_name, c.subject_category,
         c.lending_direction, c.subject_parent_code,
         CASE WHEN c.lending_direction = 1 THEN coalesce(c.initial_amount, 0) ELSE 0 END AS sd,
         CASE WHEN c.lending_direction = 1 THEN 0 ELSE coalesce(c.initial_amount, 0) END AS sc,
         CASE WHEN c.lending_direction = 1 THEN coalesce(c.initial_qty, 0) ELSE 0 END AS sdq,
         CASE WHEN c.lending_direction = 1 THEN 0 ELSE coalesce(c.initial_qty, 0) END AS scq,
         coalesce(c.initial_qty, 0) AS sq
  FROM filled f JOIN chart c USING (company_id, subject_code)
), running AS (
  SELECT *,
    sum(cda) OVER w AS td_cda, sum(cca) OVER w AS td_cca,
    sum(cdq) OVER w AS td_cdq, sum(ccq) OVER w AS td_ccq,
    sum(cda) OVER y AS y_cda, sum(cca) OVER y AS y_cca,
    sum(cdq) OVER y AS y_cdq, sum(ccq) OVER y AS y_ccq,
    sum(cdn) OVER y AS y_cdn, sum(ccn) OVER y AS y_ccn
  FROM seeded
  WINDOW w AS (PARTITION BY company_id, subject_code ORDER BY m
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         y AS (PARTITION BY company_id, subject_code, m // 12 ORDER BY m
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT company_id::INTEGER AS company_id,
       ((m // 12) * 100 + m % 12 + 1)::INTEGER AS account_period,
       subject_code, subject_id, subject_name, subject_full_name, subject_category,
       lending_direction, subject_parent_code,
       (sd + td_cda - cda)::DECIMAL(16,2) AS initial_debit_amount,
       (sc + td_cca - cca)::DECIMAL(16,2) AS initial_credit_amount,
       (sq + td_cdq + td_ccq - cdq - ccq)::DECIMAL(20,8) AS initial_qty,
       cda::DECIMAL(16,2) AS current_debit_amount, cdq::DECIMAL(20,8) AS current_debit_qty,
       cca::DECIMAL(16,2) AS current_credit_amount, ccq::DECIMAL(20,8) AS current_credit_qty,
       cdn::DECIMAL(16,2) AS current_debit_nocarry_amount,
       ccn::DECIMAL(16,2) AS current_credit_nocarry_amount,
       (sd + td_cda)::DECIMAL(16,2) AS ending_debit_amount,
       (sc + td_cca)::DECIMAL(16,2) AS ending_credit_amount,
       (sq + td_cdq + td_ccq)::DECIMAL(20,8) AS ending_qty,
       (sd + y_cda)::DECIMAL(16,2) AS year_debit_amount,
       (sdq + y_cdq)::DECIMAL(20,8) AS year_debit_qty,
       (sc + y_cca)::DECIMAL(16,2) AS year_credit_amount,
       (scq + y_ccq)::DECIMAL(20,8) AS year_credit_qty,
       (sd + y_cdn)::DECIMAL(16,2) AS year_debit_nocarry_amount,
       (sc + y_ccn)::DECIMAL(16,2) AS year_credit_nocarry_amount
FROM running
"""


def close_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements the close as of 201812 cannot post, each with its reason."""
    lines = read_table(spark, tables_dir, "journal_lines")
    movements = L.period_movements(L.journal_postings(lines))
    chart = L.chart_rows(read_table(spark, tables_dir, "subjects"))
    return L.movement_rejects(movements, chart, AS_OF).select(
        *S.MOVEMENT_KEY, "reason", *S.MOVEMENT_COLUMNS)


def trial_totals(lines: DataFrame, subjects: DataFrame, as_of: int) -> DataFrame:
    """Debit and credit totals of every company's books at the end of each month.

    The openings of all top-level accounts (four-character codes) count from the start,
    whether they move or not, and each line counts on the side the voucher gives it. Sound
    books have ``difference`` 0; one-sided vouchers, uneven openings and lines on accounts
    the chart lacks show in it. A company has a row per month from its first line through
    ``as_of``, or one for ``as_of`` if it has no lines.
    """
    top = L.chart_rows(subjects).filter(F.length("subject_code") == S.CODE_LEVEL_WIDTH)
    openings = top.groupBy("company_id").agg(
        F.count("*").alias("accounts"), F.sum("seed_debit").alias("debit"), F.sum("seed_credit").alias("credit"))
    side, amount = F.col("voucher_direction"), F.col("subject_amount")
    moved = (lines.filter(P.is_valid_period("account_period") & (F.col("account_period") <= as_of))
             .groupBy("company_id", "account_period",
                      F.substring("subject_code", 1, S.CODE_LEVEL_WIDTH).alias("subject_code"))
             .agg(F.sum(F.when(side == S.DEBIT, amount)).alias("d"),
                  F.sum(F.when(side == S.CREDIT, amount)).alias("c"))
             .join(top, S.ACCOUNT_KEY, "left_semi")
             .groupBy("company_id", "account_period").agg(F.sum("d").alias("d"), F.sum("c").alias("c")))
    last = P.month_index(F.lit(as_of))
    company = Window.partitionBy("company_id").orderBy("month")

    def so_far(opening: str, change: str) -> Column:
        return (F.col(opening) + F.coalesce(F.sum(change).over(company), F.lit(0))).cast("decimal(26,2)")

    return (openings.join(moved, "company_id", "left")
            .withColumn("month", F.coalesce(P.month_index("account_period"), last))
            .withColumns({"ending_debit": so_far("debit", "d"), "ending_credit": so_far("credit", "c"),
                          "next": F.coalesce(F.lead("month").over(company), last + 1)})
            .withColumn("at", F.explode(F.expr("sequence(month, next - 1)")))
            .select("company_id", P.index_to_period("at").alias("account_period"), "accounts", "ending_debit",
                    "ending_credit", (F.col("ending_debit") - F.col("ending_credit")).alias("difference")))


def trial_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every company's debits equal its credits, month by month as of 201812."""
    return trial_totals(read_table(spark, tables_dir, "journal_lines"),
                        read_table(spark, tables_dir, "subjects"), AS_OF)


_MOVEMENTS_CTE = MONTHLY_BALANCES_SQL[:MONTHLY_BALANCES_SQL.index("), accepted AS (")] + ")"

# Equivalent SQL for the rejects of the close.
CLOSE_REJECTS_SQL = _MOVEMENTS_CTE + """
SELECT m.company_id, m.account_period, m.subject_code,
       CASE WHEN NOT (m.account_period BETWEEN 100001 AND 999912 AND m.account_period % 100 BETWEEN 1 AND 12)
            THEN 'invalid period'
            WHEN m.account_period > 201812 THEN 'period after as_of'
            ELSE 'account not in chart' END AS reason,
       cda::DECIMAL(16,2) AS current_debit_amount, cdq::DECIMAL(20,8) AS current_debit_qty,
       cca::DECIMAL(16,2) AS current_credit_amount, ccq::DECIMAL(20,8) AS current_credit_qty,
       cdn::DECIMAL(16,2) AS current_debit_nocarry_amount,
       ccn::DECIMAL(16,2) AS current_credit_nocarry_amount
FROM movements m LEFT JOIN chart c USING (company_id, subject_code)
WHERE NOT (m.account_period BETWEEN 100001 AND 999912 AND m.account_period % 100 BETWEEN 1 AND 12)
   OR m.account_period > 201812 OR c.subject_id IS NULL
"""

TRIAL_BALANCE_SQL = """
WITH top AS (
  SELECT company_id, subject_code, lending_direction = 1 AS debit, coalesce(initial_amount, 0) AS opening
  FROM subjects WHERE length(subject_code) = 4
  QUALIFY row_number() OVER (PARTITION BY company_id, subject_code ORDER BY subject_id DESC) = 1
), openings AS (
  SELECT company_id, count(*) AS accounts, sum(CASE WHEN debit THEN opening ELSE 0 END) AS d0,
         sum(CASE WHEN debit THEN 0 ELSE opening END) AS c0
  FROM top GROUP BY company_id
), posted AS (
  SELECT l.company_id, l.account_period // 100 * 12 + l.account_period % 100 - 1 AS m,
         CASE WHEN voucher_direction = 1 THEN coalesce(subject_amount, 0) ELSE 0 END AS d,
         CASE WHEN voucher_direction = 2 THEN coalesce(subject_amount, 0) ELSE 0 END AS c
  FROM journal_lines l JOIN top t ON t.company_id = l.company_id AND t.subject_code = left(l.subject_code, 4)
  WHERE l.account_period % 100 BETWEEN 1 AND 12 AND l.account_period <= 201812
), months AS (
  SELECT company_id, m, sum(d) AS d, sum(c) AS c FROM posted GROUP BY ALL
), spine AS (
  SELECT o.*, unnest(range(coalesce((SELECT min(m) FROM months p WHERE p.company_id = o.company_id),
                                    2018 * 12 + 11), 2018 * 12 + 12)) AS m
  FROM openings o
), ends AS (
  SELECT s.company_id, s.m, accounts, d0 + sum(coalesce(d, 0)) OVER w AS ed, c0 + sum(coalesce(c, 0)) OVER w AS ec
  FROM spine s LEFT JOIN months p ON p.company_id = s.company_id AND p.m = s.m
  WINDOW w AS (PARTITION BY s.company_id ORDER BY s.m)
)
SELECT company_id, (m // 12 * 100 + m % 12 + 1)::INTEGER AS account_period, accounts,
       ed::DECIMAL(26,2) AS ending_debit, ec::DECIMAL(26,2) AS ending_credit, (ed - ec)::DECIMAL(27,2) AS difference
FROM ends
"""


def account_statement(spark: SparkSession, d: str) -> DataFrame:
    """Every journal line of every account in order, with the balance after it.

    Debits count up and credits down, from the account's opening balance. Lines of
    sub-accounts stay with those. Lines are sorted and summed within a month of an account,
    on top of the sums of its earlier months, so a busy account spreads over its months.
    """
    side = F.col("voucher_direction")
    amount = F.coalesce("subject_amount", F.lit(0)).cast("decimal(16,2)")
    none = F.lit(0).cast("decimal(16,2)")
    lines = read_table(spark, d, "journal_lines").select(
        "company_id", "subject_code", "account_period", "voucher_time", "voucher_id",
        "voucher_items_id", "voucher_abstract",
        F.when(side == 1, amount).otherwise(none).alias("debit_amount"),
        F.when(side == 2, amount).otherwise(none).alias("credit_amount"))
    signed = F.coalesce("initial_amount", F.lit(0)) * F.when(F.col("lending_direction") == 1, 1).otherwise(-1)
    openings = (read_table(spark, d, "subjects").groupBy("company_id", "subject_code")
                .agg(F.max_by(signed, "subject_id").cast("decimal(16,2)").alias("opening")))
    change = F.col("debit_amount") - F.col("credit_amount")
    month = ["company_id", "subject_code", "account_period"]
    earlier = (Window.partitionBy("company_id", "subject_code").orderBy("account_period")
               .rowsBetween(Window.unboundedPreceding, -1))
    months = (lines.groupBy(*month).agg(F.count("*").alias("n"), F.sum(change).alias("change"))
              .join(openings, ["company_id", "subject_code"], "left")
              .select(*month, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
                      (F.coalesce("opening", none) + F.coalesce(F.sum("change").over(earlier), none)).alias("before")))
    in_month = Window.partitionBy(*month).orderBy("voucher_time", "voucher_items_id")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (lines.join(months, month)
            .withColumn("line_no", F.col("lines_before") + F.row_number().over(in_month))
            .withColumn("balance", (F.col("before") + F.sum(change).over(so_far)).cast("decimal(26,2)"))
            .select("company_id", "subject_code", "line_no", "account_period", "voucher_time", "voucher_id",
                    "voucher_items_id", "voucher_abstract", "debit_amount", "credit_amount", "balance"))


ACCOUNT_STATEMENT_SQL = """
WITH l AS (
  SELECT *, CAST(CASE WHEN voucher_direction = 1 THEN coalesce(subject_amount, 0) ELSE 0 END AS DECIMAL(16,2)) AS dr,
         CAST(CASE WHEN voucher_direction = 2 THEN coalesce(subject_amount, 0) ELSE 0 END AS DECIMAL(16,2)) AS cr
  FROM journal_lines),
o AS (
  SELECT company_id, subject_code,
         coalesce(initial_amount, 0) * CASE WHEN lending_direction = 1 THEN 1 ELSE -1 END AS opening
  FROM subjects
  QUALIFY row_number() OVER (PARTITION BY company_id, subject_code ORDER BY subject_id DESC) = 1)
SELECT company_id, subject_code, row_number() OVER w AS line_no, account_period, voucher_time, voucher_id,
       voucher_items_id, voucher_abstract, dr AS debit_amount, cr AS credit_amount,
       CAST(coalesce(opening, 0) + sum(dr - cr) OVER w AS DECIMAL(26,2)) AS balance
FROM l LEFT JOIN o USING (company_id, subject_code)
WINDOW w AS (PARTITION BY company_id, subject_code ORDER BY account_period, voucher_time, voucher_items_id
             ROWS UNBOUNDED PRECEDING)
"""
