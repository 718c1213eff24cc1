"""Accounting views of the ledger: trial balance, account statements and posting drill-downs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id, lit, when

from budgetweave.functions.money import cast_to_total_type, sum_or_zero
from budgetweave.operators.joins import null_safe_join
from budgetweave.operators.ledger import filter_booked, with_period
from budgetweave.operators.ordered import top_n_per_group, with_running_sums
from budgetweave.operators.reconcile import JOIN_KEYS

_ACCOUNT_LEVELS = ("level1", "level3", "level4")
_PERIOD_COLUMNS = ("year_num", "month_num")


def trial_balance(ledger: DataFrame) -> DataFrame:
    """Compute monthly movements and balances per class (``depth`` 1), group (2) and account (3).

    The ledger is pre-aggregated by account and month before subtotals and balances are computed.
    """
    amount = col("amount")
    account_totals = (
        with_period(filter_booked(ledger))
        .groupBy(*_ACCOUNT_LEVELS, *_PERIOD_COLUMNS)
        .agg(
            F.sum(when(amount > 0, amount)).alias("increases"),
            F.sum(when(amount < 0, -amount)).alias("decreases"),
        )
    )
    grouping_sets = [
        [*_ACCOUNT_LEVELS[:depth], *_PERIOD_COLUMNS]
        for depth in range(1, len(_ACCOUNT_LEVELS) + 1)
    ]
    subtotals = account_totals.groupingSets(
        grouping_sets, *_ACCOUNT_LEVELS, *_PERIOD_COLUMNS
    ).agg(
        (len(_ACCOUNT_LEVELS) - bit_count(grouping_id())).alias("depth"),
        sum_or_zero("increases").alias("increases"),
        sum_or_zero("decreases").alias("decreases"),
    )
    movement = col("increases") - col("decreases")
    closing_balance = F.sum(movement).over(
        Window.partitionBy("depth", *_ACCOUNT_LEVELS).orderBy(*_PERIOD_COLUMNS)
    )
    return subtotals.withColumn("closing_balance", closing_balance).select(
        "depth",
        *_ACCOUNT_LEVELS,
        *_PERIOD_COLUMNS,
        (col("closing_balance") - movement).alias("opening_balance"),
        "increases",
        "decreases",
        "closing_balance",
    )


def account_statement(entries: DataFrame) -> DataFrame:
    """Return each current entry with its ``line_no`` and running ``balance`` within its account."""
    lines = filter_booked(entries).select(
        "entry_id", "level4", "posting_date", "amount"
    )
    sum_exprs = {"line_no": lit(1), "balance": col("amount")}
    statement = with_running_sums(
        lines, ["level4"], ["posting_date", "entry_id"], sum_exprs
    )
    return statement.withColumn("balance", cast_to_total_type(col("balance")))


def largest_postings(postings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return one year's largest postings per report cell, with the cell's row count and total."""
    output_cols = ["entry_id", "posting_date", "amount"]
    order_by = [F.abs("amount").desc(), *output_cols]
    top_postings = top_n_per_group(
        postings.select(*JOIN_KEYS, *output_cols),
        JOIN_KEYS,
        order_by,
        top_n,
        "posting_rank",
    )
    cell_totals = postings.groupBy(*JOIN_KEYS).agg(
        count("*").alias("cell_rows"), sum_or_zero("amount").alias("cell_amount")
    )
    return null_safe_join(
        top_postings.select(*JOIN_KEYS, "posting_rank", *output_cols),
        cell_totals,
        JOIN_KEYS,
    )
