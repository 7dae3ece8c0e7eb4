"""Model jobs: accounts, attribution, revenue, usage and the calendar.

Every job reads the raw tables of ``source_dir``, reduces each to the
latest-loaded version of every record, and builds its result lazily.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import RunConfig
from ledgerline.jobs.core import Run, open_run
from ledgerline.operators import rollups
from ledgerline.plans import accounts as acc
from ledgerline.plans import attribution as attr
from ledgerline.plans import calendar as cal
from ledgerline.plans import customers
from ledgerline.plans import revenue as rev
from ledgerline.plans import usage
from ledgerline.operators.history import history_from_loads
from ledgerline.sources.sinks import publish_table, read_table, scratch_location


# --- shared builders -------------------------------------------------------


def build_base(run: Run) -> DataFrame:
    return acc.account_base(
        run.latest("accounts"),
        run.latest("subscriptions"),
        run.latest("product_companies"),
        run.latest("tickets"),
        run.latest("invoices"),
        run.cfg,
    )


def recent_events(run: Run) -> DataFrame:
    """The latest version of every event that was recent in some version: all that health counts."""
    return run.sources.latest("product_events", any_version=rollups.is_recent(run.cfg))


def build_health(run: Run, keep_base: bool = False) -> DataFrame:
    return acc.account_health(build_base(run), run.latest("product_users"), recent_events(run), run.cfg, keep_base)


def build_attribution(run: Run) -> DataFrame:
    return attr.contact_attribution(
        run.latest("contacts"),
        run.latest("leads"),
        run.latest("campaign_members"),
        run.latest("campaigns"),
    )


def build_dimension(run: Run) -> DataFrame:
    return acc.account_dimension(
        build_health(run), build_attribution(run), run.latest("opportunities"), run.cfg
    )


def build_revenue(run: Run, dimension: DataFrame | None = None) -> DataFrame:
    dim = build_dimension(run) if dimension is None else dimension
    return rev.revenue_movements(
        run.latest("subscriptions"), dim, run.cfg
    )


def build_funnel(run: Run) -> DataFrame:
    return attr.lead_funnel(
        run.latest("leads"),
        run.latest("contacts"),
        run.latest("campaign_members"),
        run.latest("campaigns"),
        run.latest("opportunities"),
        run.cfg,
    )


def build_campaign_touches(run: Run) -> DataFrame:
    return attr.campaign_touches(
        run.latest("campaigns"), run.latest("campaign_members"), run.latest("leads")
    )


def build_calendar(run: Run) -> DataFrame:
    return cal.calendar(run.spark, run.cfg)


def _stored(df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Replace table ``name`` in full and read the stored rows back."""
    spark = df.sparkSession
    path = target or scratch_location(spark, name)
    publish_table(df, path)
    return read_table(spark, path)


# --- roll-ups ---------------------------------------------------------------


def ticket_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: total, open and urgent open tickets, mean hours to first response."""
    return rollups.ticket_rollup(open_run(spark, source_dir).latest("tickets"))


def invoice_rollup(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Per account: overdue and zero-amount invoices."""
    run = open_run(spark, source_dir, config)
    return rollups.invoice_rollup(run.latest("invoices"), run.cfg.as_of)


def user_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: distinct and active product users, latest time seen."""
    return rollups.user_rollup(open_run(spark, source_dir).latest("product_users"))


def recent_event_rollup(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Per account: product events in the trailing window, through each event's user."""
    run = open_run(spark, source_dir, config)
    return rollups.recent_event_rollup(
        run.latest("product_events"), run.latest("product_users"), run.cfg
    )


def contact_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: de-duplicated contacts, greatest primary name and lead source."""
    return rollups.contact_rollup(build_attribution(open_run(spark, source_dir)))


def opportunity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: open opportunities, won amount, last won date."""
    return rollups.opportunity_rollup(open_run(spark, source_dir).latest("opportunities"))


# --- accounts ----------------------------------------------------------------


def account_base(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Per account: identity, current subscription, seats, support and invoice signals."""
    return build_base(open_run(spark, source_dir, config))


def account_health(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Per account: base signals, product usage and the health status."""
    return build_health(open_run(spark, source_dir, config))


def account_dimension_build(
    spark: SparkSession, source_dir: str, target: str | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Build the account dimension and replace its table in full."""
    return _stored(build_dimension(open_run(spark, source_dir, config)), "account_dimension", target)


def red_flag_health(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Health that needs two or more red flags for at-risk, beside the model's status."""
    run = open_run(spark, source_dir, config)
    health = build_health(run, keep_base=True)
    return acc.red_flag_health(health, run.cfg)


def health_disagreements(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Accounts whose model health and two-red-flag health disagree."""
    run = open_run(spark, source_dir, config)
    health = build_health(run, keep_base=True)
    return acc.health_disagreements(health, acc.red_flag_health(health, run.cfg))


def health_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts and total MRR per health status."""
    return acc.health_scorecard(build_health(open_run(spark, source_dir)))


def at_risk_accounts(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """At-risk accounts by MRR with the signals that fired."""
    run = open_run(spark, source_dir, config)
    return acc.at_risk_accounts(build_health(run), run.cfg)


def expansion_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Healthy accounts with more active users than paid seats."""
    run = open_run(spark, source_dir)
    health = build_health(run, keep_base=True)
    return acc.expansion_candidates(health.drop("seat_count"), health)


def health_history(
    spark: SparkSession, source_dir: str, days: int = 7, config: RunConfig | None = None
) -> DataFrame:
    """Change history of each account's health status and MRR over ``days``
    nightly runs ending at the run time.

    Each night's health is the account-health model at that night's time, over
    the rows loaded before it; the nights are computed together and replayed
    as loads into a change history keyed by account.
    """
    run = open_run(spark, source_dir, config)
    nights = usage.daily_run_times(run.cfg.as_of, days)
    tables = ("accounts", "subscriptions", "product_companies", "tickets", "invoices", "product_users")
    loads = acc.health_over_nights({t: run.raw(t) for t in tables}, run.cfg, nights)
    return history_from_loads(loads, "account_id", ["health_status", "mrr"])


def health_state_tenure(
    spark: SparkSession, source_dir: str, days: int = 7, config: RunConfig | None = None
) -> DataFrame:
    """Stays in each health state over ``days`` nightly runs: their number,
    length, MRR and the state that follows."""
    run = open_run(spark, source_dir, config)
    return acc.health_state_tenure(health_history(spark, source_dir, days, run.cfg), run.cfg)


# --- attribution and funnel -------------------------------------------------


def canonical_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean lead per e-mail address: the newest with no e-mail issue."""
    return attr.canonical_leads(open_run(spark, source_dir).latest("leads"))


def canonical_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One contact per e-mail address: the oldest of each group."""
    return attr.canonical_contacts(open_run(spark, source_dir).latest("contacts"))


def consistent_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions without an active-yet-cancelled conflict."""
    return acc.consistent_subscriptions(open_run(spark, source_dir).latest("subscriptions"))


def first_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead, the campaign of its earliest valid touch."""
    return attr.first_touch(open_run(spark, source_dir).latest("campaign_members"))


def lead_account_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lead, the account of its oldest contact."""
    return attr.lead_account_link(open_run(spark, source_dir).latest("contacts"))


def contact_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per de-duplicated contact: its canonical lead and first campaign."""
    return build_attribution(open_run(spark, source_dir))


def lead_funnel_build(
    spark: SparkSession, source_dir: str, target: str | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Build the lead funnel and replace its table in full."""
    return _stored(build_funnel(open_run(spark, source_dir, config)), "lead_funnel", target)


def campaign_fact_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build campaign touches and replace their table in full."""
    return _stored(build_campaign_touches(open_run(spark, source_dir)), "campaign_touches", target)


def channel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads and win rate per first-campaign channel."""
    return attr.channel_conversion(build_funnel(open_run(spark, source_dir)))


def campaign_roi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return on campaign spend per channel, by first-touch attribution."""
    run = open_run(spark, source_dir)
    return attr.campaign_roi(
        run.latest("campaigns"), run.latest("campaign_members"), run.latest("opportunities")
    )


# --- revenue -------------------------------------------------------------------


def revenue_fact_build(
    spark: SparkSession, source_dir: str, target: str | None = None, config: RunConfig | None = None
) -> DataFrame:
    """Build recurring-revenue movements and replace their table in full."""
    return _stored(build_revenue(open_run(spark, source_dir, config)), "revenue_movements", target)


def monthly_waterfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per revenue month: total, new, expansion, contraction, churned and previous total MRR."""
    run = open_run(spark, source_dir)
    return rev.monthly_waterfall(rev.movements_with_totals(run.latest("subscriptions"), run.cfg))


def mrr_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total MRR and subscription rows per revenue month."""
    run = open_run(spark, source_dir)
    return rev.mrr_trend(rev.movements_with_totals(run.latest("subscriptions"), run.cfg))


def mrr_bridge(
    spark: SparkSession,
    source_dir: str,
    prior: dt.datetime | None = None,
    config: RunConfig | None = None,
) -> DataFrame:
    """Signed MRR change per account from ``prior`` (default: start of the
    run's year) to the run time."""
    run = open_run(spark, source_dir, config)
    start = prior or dt.datetime(run.cfg.as_of.year, 1, 1)
    return rev.mrr_bridge(run.latest("subscriptions"), start, run.cfg.as_of)


def monthly_churn(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Monthly churn rate of accounts and an MRR waterfall that balances."""
    run = open_run(spark, source_dir, config)
    return rev.monthly_churn(run.latest("subscriptions"), run.cfg)


def account_billing_status(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Per account: money invoiced, received, outstanding, overdue and taken twice."""
    run = open_run(spark, source_dir, config)
    return customers.account_billing_status(
        run.latest("accounts"), run.latest("invoices"), run.latest("payments"), run.cfg
    )


def weekly_account_report(
    spark: SparkSession, source_dir: str, config: RunConfig | None = None
) -> DataFrame:
    """Per account and week: MRR, payments, product use and support tickets."""
    run = open_run(spark, source_dir, config)
    return customers.weekly_account_report(
        run.latest("subscriptions"),
        run.latest("payments"),
        run.latest("product_events"),
        run.latest("product_users"),
        run.latest("tickets"),
        run.cfg,
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly account retention by sign-up cohort."""
    run = open_run(spark, source_dir)
    return rev.cohort_retention(run.latest("accounts"), run.latest("subscriptions"), run.cfg)


# --- calendar and usage -----------------------------------------------------------


def calendar_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the day calendar up to two years after the run and replace its table."""
    return _stored(build_calendar(open_run(spark, source_dir)), "calendar", target)


def daily_account_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and day: product events and distinct active users."""
    run = open_run(spark, source_dir)
    return usage.daily_account_usage(run.latest("product_events"), run.latest("product_users"))


def session_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: product sessions, users and mean session length."""
    run = open_run(spark, source_dir)
    return usage.session_frequency(run.latest("product_events"), run.latest("product_users"))


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: approximate distinct users with events, exact events."""
    run = open_run(spark, source_dir)
    return usage.approx_active_users(run.latest("product_events"), run.latest("product_users"))


def adoption_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product adoption funnel: signed up, activated, engaged, seat-limited."""
    run = open_run(spark, source_dir)
    return usage.adoption_funnel(
        run.latest("product_users"),
        run.latest("product_events"),
        run.latest("product_companies"),
        run.cfg,
    )


def resolve_account_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account of each invoice and product event from its subscription or company id."""
    run = open_run(spark, source_dir)
    return usage.resolve_account_ids(
        run.latest("product_events"),
        run.latest("product_companies"),
        run.latest("subscriptions"),
        run.latest("invoices"),
    )


def resolve_lead_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account of each lead: by exact e-mail of a contact or product user, else by domain."""
    run = open_run(spark, source_dir)
    return usage.resolve_lead_accounts(
        run.latest("leads"), run.latest("contacts"), run.latest("product_users"), run.latest("accounts")
    )


def sales_rep_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales owner: open deals, pipeline, wins, losses, win rate and activity."""
    run = open_run(spark, source_dir)
    return usage.sales_rep_performance(
        run.latest("opportunities"), run.latest("accounts"), run.latest("leads"), run.cfg
    )

