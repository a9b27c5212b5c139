"""Record types of the ledger: vouchers, items, chart entries, movements, balances."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(16, 2)
QTY = T.DecimalType(20, 8)
RATE = T.DecimalType(20, 8)

# The account name that marks a profit carry-forward voucher ("current-year profit").
CARRY_FORWARD_MARKER = "本年利润"

# Width of one level of the account code hierarchy.
CODE_LEVEL_WIDTH = 4

DEBIT = 1
CREDIT = 2

ITEM = T.StructType([
    T.StructField("voucher_items_id", T.LongType()),
    T.StructField("voucher_id", T.LongType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("account_period", T.IntegerType()),
    T.StructField("voucher_time", T.DateType()),
    T.StructField("voucher_abstract", T.StringType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("subject_code", T.StringType()),
    T.StructField("subject_full_name", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("exchange_rate", RATE),
    T.StructField("original_amount", MONEY),
    T.StructField("subject_amount", MONEY),
    T.StructField("voucher_direction", T.IntegerType()),
    T.StructField("lending_direction", T.IntegerType()),
    T.StructField("sale_unit_name", T.StringType()),
    T.StructField("qty", QTY),
    T.StructField("notax_act_price", RATE),
    T.StructField("subject_sort", T.IntegerType()),
])
JOURNAL_LINE = ITEM

VOUCHER = T.StructType([
    T.StructField("voucher_id", T.LongType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("account_period", T.IntegerType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

CHART = T.StructType([
    T.StructField("subject_id", T.LongType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("subject_code", T.StringType()),
    T.StructField("subject_name", T.StringType()),
    T.StructField("subject_full_name", T.StringType()),
    T.StructField("subject_category", T.IntegerType()),
    T.StructField("lending_direction", T.IntegerType()),
    T.StructField("initial_amount", MONEY),
    T.StructField("initial_qty", QTY),
    T.StructField("subject_parent_code", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
])

MOVEMENT_KEY = ["company_id", "account_period", "subject_code"]
ACCOUNT_KEY = ["company_id", "subject_code"]

# The six measures a posting or a month's movement carries.
MOVEMENT_MEASURES = [
    ("current_debit_amount", MONEY),
    ("current_debit_qty", QTY),
    ("current_credit_amount", MONEY),
    ("current_credit_qty", QTY),
    ("current_debit_nocarry_amount", MONEY),
    ("current_credit_nocarry_amount", MONEY),
]
MOVEMENT_COLUMNS = [name for name, _ in MOVEMENT_MEASURES]

MOVEMENT = T.StructType(
    [T.StructField("company_id", T.IntegerType()),
     T.StructField("account_period", T.IntegerType()),
     T.StructField("subject_code", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in MOVEMENT_MEASURES])

# Every measure of a balance row, in the stored table's order.
BALANCE_MEASURES = [
    ("initial_qty", QTY),
    ("initial_debit_amount", MONEY),
    ("initial_credit_amount", MONEY),
    ("current_debit_amount", MONEY),
    ("current_debit_qty", QTY),
    ("current_credit_amount", MONEY),
    ("current_credit_qty", QTY),
    ("current_debit_nocarry_amount", MONEY),
    ("current_credit_nocarry_amount", MONEY),
    ("ending_debit_amount", MONEY),
    ("ending_credit_amount", MONEY),
    ("ending_qty", QTY),
    ("year_debit_amount", MONEY),
    ("year_debit_qty", QTY),
    ("year_credit_amount", MONEY),
    ("year_credit_qty", QTY),
    ("year_debit_nocarry_amount", MONEY),
    ("year_credit_nocarry_amount", MONEY),
]
BALANCE_MEASURE_TYPES = dict(BALANCE_MEASURES)

BALANCE = T.StructType(
    [T.StructField("sequence_id", T.LongType()),
     T.StructField("company_id", T.IntegerType()),
     T.StructField("account_period", T.IntegerType()),
     T.StructField("subject_id", T.LongType()),
     T.StructField("subject_code", T.StringType()),
     T.StructField("subject_name", T.StringType()),
     T.StructField("subject_full_name", T.StringType()),
     T.StructField("subject_category", T.IntegerType()),
     T.StructField("lending_direction", T.IntegerType())]
    + [T.StructField(name, dtype) for name, dtype in BALANCE_MEASURES]
    + [T.StructField("subject_parent_code", T.StringType()),
       T.StructField("create_time", T.TimestampType())])
BALANCE_COLUMNS = [f.name for f in BALANCE.fields]

# Column order of the batch close (monthly_balances) output.
CLOSE_COLUMNS = [
    "company_id", "account_period", "subject_code", "subject_id", "subject_name",
    "subject_full_name", "subject_category", "lending_direction", "subject_parent_code",
    "initial_debit_amount", "initial_credit_amount", "initial_qty",
    "current_debit_amount", "current_debit_qty", "current_credit_amount",
    "current_credit_qty", "current_debit_nocarry_amount", "current_credit_nocarry_amount",
    "ending_debit_amount", "ending_credit_amount", "ending_qty",
    "year_debit_amount", "year_debit_qty", "year_credit_amount", "year_credit_qty",
    "year_debit_nocarry_amount", "year_credit_nocarry_amount",
]
CLOSE = T.StructType([BALANCE[name] for name in CLOSE_COLUMNS])

# The increments of one account and month.
DELTA = T.StructType([BALANCE[name] for name in CLOSE_COLUMNS if name in MOVEMENT_KEY or name in BALANCE_MEASURE_TYPES])

CHART_ATTRIBUTES = ["subject_id", "subject_name", "subject_full_name", "subject_category",
                    "lending_direction", "subject_parent_code"]

REJECT = T.StructType([
    T.StructField("company_id", T.IntegerType()),
    T.StructField("account_period", T.IntegerType()),
    T.StructField("subject_code", T.StringType()),
    T.StructField("reason", T.StringType()),
])
