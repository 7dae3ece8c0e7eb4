"""Dashboard reports over the account dimension.

Each report is a lazy DataFrame; the caller decides when to collect.  The
top-k reports order by their measure and then by ``account_id`` so the same
input always gives the same rows, whatever the partitioning.

The dimension holds one row per account, so "distinct accounts with X" is a
conditional count: no distinct aggregate, no row expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.classify import churn_risk_level

c = F.col


def exact_mean(total: Column, count: Column, digits: int) -> Column:
    """``total / count`` rounded half away from zero, computed in decimals."""
    # decimal(20,0) / decimal(20,0) keeps 18 fractional digits before rounding.
    q = total.cast("decimal(20,0)") / count.cast("decimal(20,0)")
    return F.round(q, digits).cast("double")


def account_summary(dim: DataFrame) -> DataFrame:
    """One row: accounts in total and per paying segment; open opportunities and tickets."""
    seg = c("account_segment")

    def per_segment(name: str) -> Column:
        return F.count_if(seg == name).cast("bigint").alias(name)

    return dim.agg(
        F.count("account_id").cast("bigint").alias("total_accounts"),
        per_segment("enterprise"),
        per_segment("mid_market"),
        per_segment("smb"),
        F.sum("open_opportunities").cast("bigint").alias("total_opps"),
        F.sum("open_tickets").cast("bigint").alias("total_tickets"),
    )


def _engagement_conditions():
    opps, tix = c("open_opportunities"), c("open_tickets")
    healthy = (opps > 0) & (tix <= 3)
    churning = (opps == 0) & (tix > 3)
    at_risk = ((opps > 0) & (tix > 3)) | ((opps == 0) & (tix <= 3))
    return healthy, at_risk, churning


def engagement_health(dim: DataFrame) -> DataFrame:
    """Counts of engagement-healthy, at-risk and churning accounts (not the model's health)."""
    healthy, at_risk, churning = _engagement_conditions()
    return dim.agg(
        F.count_if(healthy).cast("bigint").alias("healthy"),
        F.count_if(at_risk).cast("bigint").alias("at_risk"),
        F.count_if(churning).cast("bigint").alias("churning"),
    )


def engagement_health_long(dim: DataFrame) -> DataFrame:
    """``engagement_health`` as (status, account_count) rows, zero counts included."""
    wide = engagement_health(dim)
    return wide.select(
        F.expr(
            "stack(3, 'Healthy', healthy, 'At Risk', at_risk, 'Churning', churning)"
            " as (status, account_count)"
        )
    )


def segment_breakdown(dim: DataFrame) -> DataFrame:
    """Per non-NULL segment: accounts, mean open opportunities and tickets, total opportunities."""
    return (
        dim.where(c("account_segment").isNotNull())
        .groupBy(c("account_segment").alias("segment"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            F.sum("open_opportunities").alias("_so"),
            F.count("open_opportunities").alias("_no"),
            F.sum("open_tickets").alias("_st"),
            F.count("open_tickets").alias("_nt"),
            F.sum("open_opportunities").cast("bigint").alias("total_opps"),
        )
        .select(
            "segment",
            "accounts",
            exact_mean(c("_so"), c("_no"), 1).alias("avg_opps"),
            exact_mean(c("_st"), c("_nt"), 1).alias("avg_tickets"),
            "total_opps",
        )
        .orderBy(c("total_opps").desc_nulls_last(), c("segment").asc())
    )


def engagement_summary(dim: DataFrame) -> DataFrame:
    """One row: accounts with open opportunities or tickets, both means, the most opportunities."""
    return dim.agg(
        F.count_if(c("open_opportunities") > 0).cast("bigint").alias("accounts_with_opps"),
        F.count_if(c("open_tickets") > 0).cast("bigint").alias("accounts_with_tickets"),
        F.sum("open_opportunities").alias("_so"),
        F.count("open_opportunities").alias("_no"),
        F.sum("open_tickets").alias("_st"),
        F.count("open_tickets").alias("_nt"),
        F.max("open_opportunities").cast("bigint").alias("max_opps"),
    ).select(
        "accounts_with_opps",
        "accounts_with_tickets",
        exact_mean(c("_so"), c("_no"), 2).alias("avg_opps"),
        exact_mean(c("_st"), c("_nt"), 2).alias("avg_tickets"),
        "max_opps",
    )


REPORT_COLUMNS = [
    "account_id",
    "account_name",
    "account_segment",
    "open_opportunities",
    "open_tickets",
    "primary_contact_name",
]


def top_accounts(df: DataFrame, by: str, k: int) -> DataFrame:
    """First ``k`` rows by ``by`` descending, then ``account_id`` (planned as a top-k, no full sort)."""
    return df.orderBy(c(by).desc_nulls_last(), c("account_id").asc()).limit(k)


def priority_accounts(dim: DataFrame, k: int = 20) -> DataFrame:
    """Accounts with very many (> 5) or no open opportunities, most first."""
    opps = c("open_opportunities")
    return top_accounts(dim.where((opps > 5) | (opps == 0)), "open_opportunities", k).select(
        *REPORT_COLUMNS
    )


def churn_watchlist(dim: DataFrame, k: int = 25) -> DataFrame:
    """Accounts with no open opportunities or more than 5 open tickets, most tickets first."""
    cond = (c("open_opportunities") == 0) | (c("open_tickets") > 5)
    top = top_accounts(dim.where(cond), "open_tickets", k)
    return top.select(
        *REPORT_COLUMNS,
        churn_risk_level(c("open_opportunities"), c("open_tickets")).alias("risk_level"),
    )


def watchlist_level_counts(watchlist: DataFrame) -> DataFrame:
    """Accounts per risk level, counted after the watchlist's limit."""
    return watchlist.groupBy("risk_level").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))


def watchlist_urgent(watchlist: DataFrame) -> DataFrame:
    """The CRITICAL and HIGH rows of the watchlist, after its limit."""
    return watchlist.where(c("risk_level").isin("CRITICAL", "HIGH"))


def portfolio(dim: DataFrame) -> DataFrame:
    """Per segment: accounts, engaged accounts, means, accounts with a primary contact."""
    return (
        dim.groupBy("account_segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("account_count"),
            F.count_if(c("open_opportunities") > 0).cast("bigint").alias("engaged"),
            F.sum("open_opportunities").alias("_so"),
            F.count("open_opportunities").alias("_no"),
            F.sum("open_tickets").alias("_st"),
            F.count("open_tickets").alias("_nt"),
            F.count_if(c("primary_contact_name").isNotNull()).cast("bigint").alias("with_contact"),
        )
        .select(
            "account_segment",
            "account_count",
            "engaged",
            exact_mean(c("_so"), c("_no"), 1).alias("avg_opps"),
            exact_mean(c("_st"), c("_nt"), 1).alias("avg_support"),
            "with_contact",
        )
        .orderBy(c("account_count").desc(), c("account_segment").asc_nulls_last())
    )


def segment_revenue(dim: DataFrame) -> DataFrame:
    """Revenue per account segment: accounts, total and mean MRR, total ARR.

    The mean is exact in decimals, rounded half away from zero to cents.
    Largest total MRR first.
    """
    return (
        dim.groupBy("account_segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("accounts"),
            F.sum("mrr").alias("_mrr"),
            F.count("mrr").alias("_n"),
            F.sum("arr").cast("decimal(18,2)").alias("total_arr"),
        )
        .select(
            "account_segment",
            "accounts",
            c("_mrr").cast("decimal(18,2)").alias("total_mrr"),
            F.round(c("_mrr") / c("_n"), 2).cast("decimal(18,2)").alias("avg_mrr"),
            "total_arr",
        )
        .orderBy(c("total_mrr").desc_nulls_last(), c("account_segment").asc_nulls_last())
    )
