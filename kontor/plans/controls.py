"""Controls and closing work on the books: unsound vouchers, the balance sheet, month-end
closing entries, and the stored balance table against the journal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor import schemas as S
from kontor.functions import periods as P
from kontor.operators import ledger as L
from kontor.plans.ledger import MONTHLY_BALANCES_SQL
from kontor.plans.reports import AS_OF, PROFIT_CATEGORY, TOTAL
from kontor.session import read_table

DEBIT_CATEGORIES = (1, 5)


def by_side(amount: Column) -> Column:
    """An amount as the voucher's side gives it: debits above zero, credits below, else 0."""
    side = F.col("voucher_direction")
    value = F.coalesce(amount, F.lit(0))
    return F.when(side == S.DEBIT, value).when(side == S.CREDIT, -value).otherwise(0)


def chart_accounts(subjects: DataFrame) -> DataFrame:
    """One row per company and account code: the one with the greatest id."""
    fields = ["subject_id", "subject_name", "subject_full_name", "subject_category", "lending_direction", "initial_amount"]
    return (subjects.groupBy(*S.ACCOUNT_KEY).agg(F.max_by(F.struct(*fields), "subject_id").alias("a"))
            .select(*S.ACCOUNT_KEY, "a.*"))


def until(as_of: int) -> Column:
    return P.is_valid_period("account_period") & (F.col("account_period") <= as_of)


# ------------------------------------------------------------------ vouchers

def audit_vouchers(lines: DataFrame) -> DataFrame:
    """Vouchers whose debits differ from their credits, or with lines of several companies or
    periods. Lines without an amount or a side count as ``uncounted_lines``."""
    side, amount = F.col("voucher_direction"), F.coalesce("subject_amount", F.lit(0))

    def total(direction: int) -> Column:
        return F.sum(F.when(side == direction, amount).otherwise(0)).cast(TOTAL)

    counted = F.col("subject_amount").isNotNull() & side.isin(S.DEBIT, S.CREDIT)
    sums = lines.groupBy("voucher_id").agg(
        total(S.DEBIT).alias("debit_amount"), total(S.CREDIT).alias("credit_amount"), F.count("*").alias("lines"),
        F.count_if(~counted).alias("uncounted_lines"),
        F.size(F.collect_set("company_id")).cast("long").alias("companies"),
        F.size(F.collect_set("account_period")).cast("long").alias("periods"))
    return (sums.withColumn("difference", (F.col("debit_amount") - F.col("credit_amount")).cast(TOTAL))
            .filter("difference != 0 OR companies > 1 OR periods > 1")
            .select("voucher_id", "debit_amount", "credit_amount", "difference", "lines", "uncounted_lines",
                    "companies", "periods"))


def voucher_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsound vouchers of the whole journal."""
    return audit_vouchers(read_table(spark, tables_dir, "journal_lines"))


VOUCHER_AUDIT_SQL = """
SELECT voucher_id, coalesce(sum(subject_amount) FILTER (voucher_direction = 1), 0)::DECIMAL(26,2) AS debit_amount,
       coalesce(sum(subject_amount) FILTER (voucher_direction = 2), 0)::DECIMAL(26,2) AS credit_amount,
       debit_amount - credit_amount AS difference, count(*) AS lines,
       count(*) FILTER (subject_amount IS NULL OR voucher_direction NOT IN (1, 2)) AS uncounted_lines,
       count(DISTINCT company_id) AS companies, count(DISTINCT account_period) AS periods
FROM journal_lines GROUP BY voucher_id
HAVING difference <> 0 OR companies > 1 OR periods > 1
"""


# ------------------------------------------------------------------ balance sheet

def sheet_by_month(lines: DataFrame, subjects: DataFrame, as_of: int) -> DataFrame:
    """What each company owns, owes and holds as equity at the end of each month.

    One row per top-level account and month, from the company's first month with a line
    through ``as_of``; profit-and-loss accounts share one row without code and name. In sound
    books the balances of assets and costs equal those of the rest.
    """
    profit = F.col("subject_category") == PROFIT_CATEGORY
    accounts = chart_accounts(subjects.filter(F.length("subject_code") == S.CODE_LEVEL_WIDTH)).select(
        "company_id", F.col("subject_code").alias("top"), "subject_category",
        F.when(~profit, F.col("subject_code")).alias("subject_code"),
        F.when(~profit, F.col("subject_name")).alias("subject_name"),
        (F.coalesce("initial_amount", F.lit(0)) * F.when(F.col("lending_direction") == 1, 1).otherwise(-1))
        .cast(TOTAL).alias("opening"))
    row = ["company_id", "subject_category", "subject_code", "subject_name"]
    moved = (lines.filter(until(as_of))
             .groupBy("company_id", "account_period", F.substring("subject_code", 1, S.CODE_LEVEL_WIDTH).alias("top"))
             .agg(F.sum(by_side(F.col("subject_amount"))).alias("amount"))
             .join(accounts.drop("opening"), ["company_id", "top"])
             .groupBy(*row, P.month_index("account_period").alias("month")).agg(F.sum("amount").cast(TOTAL).alias("amount")))
    first = moved.groupBy("company_id").agg(F.min("month").alias("first"))
    openings = (accounts.groupBy(*row).agg(F.sum("opening").cast(TOTAL).alias("amount")).join(first, "company_id")
                .select(*row, F.col("first").alias("month"), "amount"))
    changes = openings.unionByName(moved).groupBy(*row, "month").agg(F.sum("amount").alias("amount"))
    # Each change holds until the next one: only months with changes are summed and sorted.
    account = Window.partitionBy(*row).orderBy("month")
    until_next = F.coalesce(F.lead("month").over(account), P.month_index(F.lit(as_of)) + 1) - 1
    side = F.when(F.col("subject_category").isin(*DEBIT_CATEGORIES), 1).otherwise(-1)
    return (changes.select(*row, "month", until_next.alias("last"),
                           (F.sum("amount").over(account) * side).cast(TOTAL).alias("balance"))
            .withColumn("month", F.explode(F.sequence("month", "last")))
            .select("company_id", P.index_to_period("month").alias("account_period"), "subject_category",
                    "subject_code", "subject_name", "balance"))


def balance_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly balance sheets of all companies as of 201812."""
    return sheet_by_month(read_table(spark, tables_dir, "journal_lines"), read_table(spark, tables_dir, "subjects"), AS_OF)


BALANCE_SHEET_SQL = """
WITH accounts AS (
  SELECT company_id, subject_code, subject_name, subject_category AS cat,
         coalesce(initial_amount, 0) * CASE WHEN lending_direction = 1 THEN 1 ELSE -1 END AS opening
  FROM subjects WHERE length(subject_code) = 4
  QUALIFY row_number() OVER (PARTITION BY company_id, subject_code ORDER BY subject_id DESC) = 1
), posted AS (
  SELECT a.company_id, a.subject_code, l.account_period // 100 * 12 + l.account_period % 100 - 1 AS m,
         coalesce(l.subject_amount, 0) * CASE l.voucher_direction WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END AS amount
  FROM journal_lines l JOIN accounts a ON a.company_id = l.company_id AND a.subject_code = left(l.subject_code, 4)
  WHERE l.account_period % 100 BETWEEN 1 AND 12 AND l.account_period <= 201812
), months AS (
  SELECT company_id, unnest(range(min(m), 2018 * 12 + 12)) AS m FROM posted GROUP BY company_id
), balances AS (
  SELECT a.*, s.m, a.opening + coalesce((SELECT sum(amount) FROM posted p WHERE p.company_id = a.company_id
                                         AND p.subject_code = a.subject_code AND p.m <= s.m), 0) AS debit
  FROM accounts a JOIN months s USING (company_id)
)
SELECT company_id, (m // 12 * 100 + m % 12 + 1)::INTEGER AS account_period, cat AS subject_category,
       CASE WHEN cat <> 4 THEN subject_code END AS code, CASE WHEN cat <> 4 THEN subject_name END AS name,
       sum(CASE WHEN cat IN (1, 5) THEN debit ELSE -debit END)::DECIMAL(26,2) AS balance
FROM balances GROUP BY ALL
"""


# ------------------------------------------------------------------ month-end closing entries

def closing_entries(lines: DataFrame, subjects: DataFrame, as_of: int) -> DataFrame:
    """The voucher lines that carry each month's remaining income and cost to current-year profit.

    Every profit-and-loss code with a net amount left gets a line on the other side, and the
    company's profit account, found by its full name, one that balances them. Earlier
    carry-forwards count, so posting these lines leaves nothing to carry.
    """
    accounts = chart_accounts(subjects)
    top = accounts.filter(F.col("subject_category") == PROFIT_CATEGORY).select("company_id", F.col("subject_code").alias("top"))
    profit = (accounts.filter(F.col("subject_full_name") == S.CARRY_FORWARD_MARKER)
              .groupBy("company_id").agg(F.max_by("subject_code", "subject_id").alias("subject_code")))
    nets = (lines.filter(until(as_of)).groupBy("company_id", "account_period", "subject_code")
            .agg(F.sum(by_side(F.col("subject_amount"))).cast(TOTAL).alias("net"))
            .withColumn("top", F.substring("subject_code", 1, S.CODE_LEVEL_WIDTH))
            .join(top, ["company_id", "top"], "left_semi").filter("net != 0").drop("top"))
    sums = (nets.groupBy("company_id", "account_period").agg((-F.sum("net")).cast(TOTAL).alias("net"))
            .filter("net != 0").join(profit, "company_id", "left"))
    entries = nets.withColumn("is_profit", F.lit(False)).unionByName(sums.withColumn("is_profit", F.lit(True)))
    order = Window.partitionBy("company_id", "account_period").orderBy("is_profit", "subject_code")
    return entries.select(
        "company_id", "account_period", F.row_number().over(order).alias("subject_sort"), "subject_code",
        F.when(F.col("net") > 0, S.CREDIT).otherwise(S.DEBIT).alias("voucher_direction"),
        F.abs("net").cast(TOTAL).alias("subject_amount"))


def profit_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing entries of every company and month as of 201812."""
    return closing_entries(read_table(spark, tables_dir, "journal_lines"), read_table(spark, tables_dir, "subjects"), AS_OF)


PROFIT_CARRY_FORWARD_SQL = """
WITH accounts AS (
  SELECT * FROM subjects QUALIFY row_number() OVER (PARTITION BY company_id, subject_code ORDER BY subject_id DESC) = 1
), nets AS (
  SELECT l.company_id, l.account_period, l.subject_code,
         sum(coalesce(l.subject_amount, 0) * CASE l.voucher_direction WHEN 1 THEN 1 WHEN 2 THEN -1 ELSE 0 END) AS net
  FROM journal_lines l JOIN accounts a ON a.company_id = l.company_id AND a.subject_code = left(l.subject_code, 4)
  WHERE a.subject_category = 4 AND l.account_period % 100 BETWEEN 1 AND 12 AND l.account_period <= 201812
  GROUP BY ALL HAVING net <> 0
), entries AS (
  SELECT *, 0 AS last FROM nets
  UNION ALL
  SELECT n.company_id, n.account_period,
         (SELECT arg_max(subject_code, subject_id) FROM accounts a
          WHERE a.company_id = n.company_id AND subject_full_name = '本年利润'), -sum(net), 1
  FROM nets n GROUP BY n.company_id, n.account_period HAVING sum(net) <> 0
)
SELECT company_id, account_period,
       row_number() OVER (PARTITION BY company_id, account_period ORDER BY last, subject_code) AS subject_sort,
       subject_code, CASE WHEN net > 0 THEN 2 ELSE 1 END AS voucher_direction, abs(net)::DECIMAL(26,2) AS subject_amount
FROM entries
"""


# ------------------------------------------------------------------ balance table against the journal

COMPARED = [c for c in S.CLOSE_COLUMNS if c in S.BALANCE_MEASURE_TYPES]
DIFFERENCES = {"current_debit_diff": "current_debit_amount", "current_credit_diff": "current_credit_amount",
               "ending_debit_diff": "ending_debit_amount", "ending_credit_diff": "ending_credit_amount",
               "ending_qty_diff": "ending_qty"}


def reconcile_balances(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Months of a stored balance table that are missing, surplus or different from ``expected``,
    with the names of the measures that differ and the main differences (stored less expected)."""
    measures = F.struct(*[F.coalesce(c, F.lit(0)).alias(c) for c in COMPARED])
    latest = stored.groupBy(*S.MOVEMENT_KEY).agg(F.max_by(measures, "sequence_id").alias("s"))
    both = latest.join(expected.select(*S.MOVEMENT_KEY, measures.alias("e")), S.MOVEMENT_KEY, "full")
    unequal = F.filter(F.array(*[F.when(F.col("s")[c] != F.col("e")[c], F.lit(c)) for c in COMPARED]), F.isnotnull)
    finding = (F.when(F.col("s").isNull(), "missing").when(F.col("e").isNull(), "surplus")
               .when(F.size(unequal) > 0, "different"))
    differences = [(F.coalesce(F.col("s")[c], F.lit(0)) - F.coalesce(F.col("e")[c], F.lit(0)))
                   .cast("decimal(22,8)" if c.endswith("qty") else "decimal(18,2)").alias(name)
                   for name, c in DIFFERENCES.items()]
    return (both.withColumn("finding", finding).filter("finding IS NOT NULL")
            .select(*S.MOVEMENT_KEY, "finding", F.when(F.col("finding") == "different", unequal).alias("measures"),
                    *differences))


def balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored balance table against a full close of the journal as of 201812."""
    expected = L.monthly_balances(read_table(spark, tables_dir, "journal_lines"),
                                  read_table(spark, tables_dir, "subjects"), AS_OF)
    return reconcile_balances(read_table(spark, tables_dir, "subject_balances"), expected)


BALANCE_RECONCILIATION_SQL = f"""
WITH e AS ({MONTHLY_BALANCES_SQL}), s AS (
  SELECT * FROM subject_balances
  QUALIFY row_number() OVER (PARTITION BY company_id, account_period, subject_code ORDER BY sequence_id DESC) = 1
), j AS (
  SELECT company_id, account_period, subject_code, s.sequence_id IS NULL AS no_s, e.subject_id IS NULL AS no_e,
         {", ".join(f"coalesce(s.{c}, 0) - coalesce(e.{c}, 0) AS {c}" for c in COMPARED)}
  FROM s FULL JOIN e USING (company_id, account_period, subject_code)
), found AS (
  SELECT *, list_filter([{", ".join(f"CASE WHEN {c} <> 0 THEN '{c}' END" for c in COMPARED)}], lambda x: x IS NOT NULL) AS names
  FROM j
)
SELECT company_id, account_period, subject_code,
       CASE WHEN no_s THEN 'missing' WHEN no_e THEN 'surplus' ELSE 'different' END AS finding,
       CASE WHEN NOT no_s AND NOT no_e THEN names END AS measures, {", ".join(DIFFERENCES.values())}
FROM found WHERE no_s OR no_e OR len(names) > 0
"""
