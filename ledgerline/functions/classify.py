"""Rule classifiers as Column expressions.

Each takes the first branch that holds; a NULL condition does not match.
All stay inside Spark's generated code (no Python at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.config import PERSONAL_MAIL_DOMAINS, RunConfig
from ledgerline.functions.dates import days_before


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def email_issue(email: Column, personal_domains=PERSONAL_MAIL_DOMAINS) -> Column:
    """``null_email``, ``invalid_format`` (no '@' followed later by a '.'),
    ``personal_domain`` (lower case ends in '@' + a personal domain; a trailing
    space prevents it) or NULL for a usable company address."""
    lowered = F.lower(email)
    personal = _any([lowered.endswith("@" + d) for d in personal_domains])
    return (
        F.when(email.isNull(), F.lit("null_email"))
        .when(~email.like("%@%.%"), F.lit("invalid_format"))
        .when(personal, F.lit("personal_domain"))
    )


def health_status(cfg: RunConfig, now: Column | None = None) -> Column:
    """The account model's health: churned, at_risk, inactive or healthy.

    Reads ``subscription_status``, ``is_past_due``, ``urgent_open_tickets``,
    ``overdue_invoices``, ``avg_response_hours``, ``open_tickets`` and
    ``last_active_at``.  ``now`` replaces the run time.
    """
    c = F.col
    clock = cfg.as_of if now is None else now
    last = c("last_active_at")
    at_risk = _any(
        [
            c("is_past_due"),
            c("urgent_open_tickets") > 0,
            c("overdue_invoices") > 0,
            c("avg_response_hours") > F.lit(float(cfg.at_risk_response_hours)),
            c("open_tickets") > cfg.at_risk_open_tickets,
            last < days_before(clock, cfg.at_risk_days_since_active),
        ]
    )
    inactive = (last < days_before(clock, cfg.inactive_days_threshold)) & c(
        "subscription_status"
    ).isin("active", "trialing")
    return (
        F.when(c("subscription_status") == "cancelled", F.lit("churned"))
        .when(at_risk, F.lit("at_risk"))
        .when(inactive, F.lit("inactive"))
        .otherwise(F.lit("healthy"))
    )


def account_segment(mrr: Column, cfg: RunConfig | None = None) -> Column:
    """enterprise, mid_market, smb or unmonetized (also for NULL or negative MRR)."""
    hi = cfg.enterprise_mrr_floor if cfg else 2000
    mid = cfg.mid_market_mrr_floor if cfg else 500
    return (
        F.when(mrr >= hi, F.lit("enterprise"))
        .when(mrr >= mid, F.lit("mid_market"))
        .when(mrr > 0, F.lit("smb"))
        .otherwise(F.lit("unmonetized"))
    )


def mrr_type(status: Column, mrr: Column, prev_mrr: Column) -> Column:
    """Movement type of a subscription row against the account's previous one."""
    paying = status.isin("active", "past_due")
    return (
        F.when(status == "cancelled", F.lit("churned"))
        .when(status == "trialing", F.lit("trial"))
        .when(paying & prev_mrr.isNull(), F.lit("new"))
        .when(paying & (mrr > prev_mrr), F.lit("expansion"))
        .when(paying & (mrr < prev_mrr), F.lit("contraction"))
        .when(paying & (mrr == prev_mrr), F.lit("stable"))
        .otherwise(F.lit("unknown"))
    )


def funnel_stage(stage: Column, opportunity_id: Column, lead_status: Column) -> Column:
    return (
        F.when(stage == "closed_won", F.lit("won"))
        .when(stage == "closed_lost", F.lit("lost"))
        .when(opportunity_id.isNotNull(), F.lit("in_pipeline"))
        .when(lead_status == "sql", F.lit("sql"))
        .when(lead_status == "mql", F.lit("mql"))
        .otherwise(F.lit("lead"))
    )


def churn_risk_level(open_opps: Column, open_tickets: Column) -> Column:
    return (
        F.when((open_opps == 0) & (open_tickets > 5), F.lit("CRITICAL"))
        .when((open_opps == 0) & (open_tickets > 0), F.lit("HIGH"))
        .when(open_tickets > 8, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
