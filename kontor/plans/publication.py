"""The journal against the voucher topic: what was never published, is unknown to the journal,
changed on the way, or was published more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators import messages as M
from kontor.session import read_table

MESSAGE = ["topic", "partition", "offset"]


def _line(company: str, period: str) -> Column:
    """What makes two lines equal. Amounts and quantities that are null count as 0."""
    return F.struct(
        "voucher_items_id", F.col(company).alias("company_id"), F.col(period).alias("account_period"),
        "subject_code", "subject_full_name", "lending_direction",
        F.coalesce("subject_amount", F.lit(0)).cast("decimal(16,2)").alias("subject_amount"),
        F.coalesce("qty", F.lit(0)).cast("decimal(20,8)").alias("qty"))


def published_lines(messages: DataFrame) -> DataFrame:
    """Lines of all decodable messages: topic, partition, offset, voucher_id, line.

    An offset that comes again counts once. A voucher object belongs to the voucher it names
    and has one row with a null line if it holds no items; the items of a bare array belong to
    the vouchers they name. Company and period are those that the line posts to.
    """
    decoded = M.decode_vouchers(messages.dropDuplicates(MESSAGE))
    # Emptied rather than filtered: a filter would be moved below the decoding and repeat it.
    good = F.col("reason").isNull()
    items = decoded.select(*MESSAGE, "is_bare", F.when(good, F.col("voucher_id")).alias("named"),
                           F.explode_outer(F.when(good, F.col("items"))).alias("item"))
    return (items.select(*MESSAGE, "item.*", F.col("item").isNotNull().alias("filled"),
                         F.when(F.col("is_bare"), F.col("item.voucher_id")).otherwise(F.col("named")).alias("voucher"))
            .filter("voucher IS NOT NULL")
            .select(*MESSAGE, F.col("voucher").alias("voucher_id"),
                    F.when(F.col("filled"), _line("post_company", "post_period")).alias("line")))


def reconcile_vouchers(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Vouchers on which journal and topic disagree: voucher_id, finding, n_lines, n_messages.

    ``missing`` vouchers are in no message, ``unknown`` ones not in the journal, ``changed``
    ones differ from the journal in some message, and ``repeated`` ones are unchanged but in
    several messages. Journal lines without a voucher id are left out.

    Equal lines are counted on both sides and the counts joined, so no voucher is gathered in
    one place, however many lines or messages it has.
    """
    journal = (lines.filter("voucher_id IS NOT NULL").select("voucher_id", _line("company_id", "account_period").alias("line"))
               .groupBy("voucher_id", "line").agg(F.count("*").alias("times")))
    vouchers = journal.groupBy("voucher_id").agg(F.sum("times").alias("n_lines"), F.count("*").alias("kinds"))
    sent = published_lines(messages).groupBy(*MESSAGE, "voucher_id", "line").agg(F.count("*").alias("times"))
    alike = (sent.join(journal.withColumn("known", F.lit(1)), ["voucher_id", "line", "times"], "left")
             .groupBy(*MESSAGE, "voucher_id").agg(F.count("line").alias("sent_kinds"), F.count("known").alias("equal_kinds")))
    # A message equals the journal if all its kinds of lines do and there are no others.
    published = alike.groupBy("voucher_id").agg(
        F.count("*").alias("n_messages"), F.min("equal_kinds").alias("fewest_equal"), F.max("sent_kinds").alias("most_sent"))
    finding = (F.when(F.col("n_messages").isNull(), "missing").when(F.col("n_lines").isNull(), "unknown")
               .when((F.col("fewest_equal") < F.col("kinds")) | (F.col("most_sent") > F.col("kinds")), "changed")
               .when(F.col("n_messages") > 1, "repeated"))
    zero = F.lit(0).cast("long")
    return (vouchers.join(published, "voucher_id", "full").withColumn("finding", finding).filter("finding IS NOT NULL")
            .select("voucher_id", "finding", F.coalesce("n_lines", zero).alias("n_lines"),
                    F.coalesce("n_messages", zero).alias("n_messages")))


def voucher_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings for the whole journal and voucher topic."""
    return reconcile_vouchers(read_table(spark, tables_dir, "journal_lines"),
                              read_table(spark, tables_dir, "voucher_messages"))
