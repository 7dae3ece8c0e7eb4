"""Data-quality jobs: rule checks on staged rows, model assertions, freshness
and the full test run."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.text import clean_lower
from ledgerline.jobs.core import open_run
from ledgerline.jobs.models import build_dimension, build_health, build_revenue
from ledgerline.operators import cleaning
from ledgerline.operators import quality as q
from ledgerline.plans.quality_run import (
    ACCEPTED_VALUES,
    ACCOUNT_CHILDREN,
    NOT_NULL_RULES,
    run_quality_tests,
)
from ledgerline.plans.revenue import monthly_waterfall
from ledgerline.sources.readers import EmptySourceError
from ledgerline.sources.schemas import CORE_TABLES

c = F.col


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows whose required column is NULL: table_name, column_name, id.

    Trimming and re-casing never turn a value into NULL, so the raw columns
    are tested; each table is scanned once for all of its rules.
    """
    run = open_run(spark, source_dir)
    parts = []
    for table, cols in NOT_NULL_RULES.items():
        df = run.raw(table)
        hits = F.filter(
            F.array(*[F.when(c(col).isNull(), F.lit(col)) for col in cols]),
            lambda x: x.isNotNull(),
        )
        parts.append(
            df.where(reduce(lambda a, b: a | b, [c(col).isNull() for col in cols]))
            .select(F.lit(table).alias("table_name"), F.explode(hits).alias("column_name"), "id")
        )
    return q.stack_violations(*parts)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, every non-NULL id occurring more than once in the staged rows."""
    run = open_run(spark, source_dir)
    return q.stack_violations(*[q.check_unique(run.raw(t), t, "id") for t in CORE_TABLES])


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged values outside each column's accepted list, with counts."""
    run = open_run(spark, source_dir)
    parts = [
        q.check_accepted_values(run.raw(t).select(clean_lower(col).alias(col)), t, col, values)
        for t, col, values in ACCEPTED_VALUES
    ]
    return q.stack_violations(*parts)


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged child rows whose non-NULL account_id names no account."""
    run = open_run(spark, source_dir)
    accounts = run.raw("accounts")
    return q.stack_violations(
        *[q.check_relationship(run.raw(t), t, "account_id", accounts) for t in ACCOUNT_CHILDREN]
    )


def check_mrr_nonnegative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of the health model with negative MRR."""
    return q.check_mrr_nonnegative(build_health(open_run(spark, source_dir)))


def check_mrr_arr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of the dimension with negative MRR or ARR off 12 x MRR."""
    run = open_run(spark, source_dir)
    return q.check_mrr_arr(build_dimension(run), run.cfg)


def check_health_logic(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Accounts whose health status contradicts their own signals."""
    run = open_run(spark, source_dir, config)
    return q.check_health_logic(build_health(run), run.cfg)


def check_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue months that do not reconcile with the previous month plus movements."""
    run = open_run(spark, source_dir)
    return q.check_waterfall(monthly_waterfall(build_revenue(run)), run.cfg)


def duplicate_records_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows ranked 2 or more: repeated tickets, leads and contacts sharing an e-mail."""
    run = open_run(spark, source_dir)
    tickets = cleaning.clean_tickets(run.raw("tickets"))
    leads = cleaning.clean_leads(run.raw("leads"))
    contacts = cleaning.row_number_within(
        cleaning.contact_columns(run.raw("contacts")),
        ["email"],
        cleaning.oldest_first(),
        "email_row_num",
    )
    return q.stack_violations(
        q.rows_ranked_after_first(tickets, "tickets", "ticket_row_num"),
        q.rows_ranked_after_first(leads, "leads", "email_row_num"),
        q.rows_ranked_after_first(contacts, "contacts", "email_row_num"),
    )


def source_freshness_check(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Age of each raw table's latest load against its warn and error limits.

    By default ages count to midnight after the latest load of any table, so a
    table that stopped loading shows, whichever it is.
    """
    run = open_run(spark, source_dir, config)
    try:
        as_of = config.as_of if config else run.sources.run_time_from_loads(*CORE_TABLES)
    except EmptySourceError:
        as_of = dt.datetime(1970, 1, 1)  # no table has an age
    return q.source_freshness({t: run.raw(t) for t in CORE_TABLES}, as_of)


def quality_test_run(
    spark: SparkSession, source_dir: str, target: str | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Run every data test, store the failing rows, report status per rule."""
    return run_quality_tests(open_run(spark, source_dir, config), target)
