"""Marketing attribution: canonical people, first touches, the lead funnel and
campaign touches.

Campaigns are a small dimension (hundreds of rows); Spark broadcasts them on
its own size check.  Campaign members are heavily skewed toward a few
campaigns, so no step here shuffles members by campaign: they meet campaigns
through a broadcast, and they are shuffled only by lead id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.config import RunConfig
from ledgerline.functions.classify import funnel_stage
from ledgerline.functions.dates import ntz
from ledgerline.functions.text import clean_lower
from ledgerline.operators.cleaning import (
    newest_first,
    oldest_first,
    clean_campaign_members,
    clean_campaigns,
    clean_contacts,
    clean_leads,
    contact_columns,
    lead_columns,
)
from ledgerline.operators.joins import broadcast_if_small, left_join_skip_null_keys
from ledgerline.operators.ranking import first_per_group

c = F.col


def canonical_leads(leads: DataFrame, personal_domains=None) -> DataFrame:
    """One clean lead per e-mail: the newest lead of each e-mail group whose
    address has no issue.

    The issue class is the same for every member of a group (the group key is
    the lower-cased address), so rows with an issue can be dropped before
    ranking; that also keeps the NULL-address group out of the shuffle.
    """
    kw = {} if personal_domains is None else {"personal_domains": personal_domains}
    base = lead_columns(leads, **kw).where(c("email_issue").isNull())
    first = first_per_group(base, ["_email_group"], newest_first())
    return first.drop("_email_group").withColumn("email_row_num", F.lit(1))


def canonical_contact_rows(contacts: DataFrame) -> DataFrame:
    """The oldest contact of each cleaned e-mail (all NULL addresses are one
    group), without the primary-contact rank."""
    first = first_per_group(contact_columns(contacts), ["email"], oldest_first())
    return first.withColumn("email_row_num", F.lit(1))


def canonical_contacts(contacts: DataFrame) -> DataFrame:
    """``clean_contacts`` rows with ``email_row_num = 1``, ranks included."""
    return clean_contacts(contacts).where(c("email_row_num") == 1)


def canonical_leads_full(leads: DataFrame) -> DataFrame:
    """``clean_leads`` rows with ``email_row_num = 1`` and no e-mail issue."""
    return clean_leads(leads).where((c("email_row_num") == 1) & c("email_issue").isNull())


def valid_touches(members: DataFrame) -> DataFrame:
    """Cleaned campaign members whose last touch is not before their first.

    A touch with a missing time has a NULL flag and is not valid.
    """
    return clean_campaign_members(members).where(c("is_touch_date_broken").eqNullSafe(False))


def first_touch(members: DataFrame) -> DataFrame:
    """Per lead, its earliest valid touch: lead_id, campaign_id, first_touch_at."""
    valid = valid_touches(members).where(c("lead_id").isNotNull())
    first = first_per_group(
        valid, ["lead_id"], [c("first_touch_at").asc_nulls_last(), c("id").asc()]
    )
    return first.select("lead_id", "campaign_id", "first_touch_at")


def lead_account_link(contacts: DataFrame) -> DataFrame:
    """Per lead, the account of its oldest contact (any contact, not only
    canonical ones)."""
    linked = contacts.where(c("lead_id").isNotNull())
    first = first_per_group(linked, ["lead_id"], oldest_first())
    return first.select("lead_id", "account_id")


def campaign_labels(campaigns: DataFrame) -> DataFrame:
    cleaned = clean_campaigns(campaigns)
    return cleaned.select(
        c("id").alias("_cmp_id"),
        c("name").alias("_cmp_name"),
        c("channel").alias("_cmp_channel"),
    )


def contact_attribution(
    contacts: DataFrame, leads: DataFrame, members: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Per canonical contact: its canonical lead's source, score, status and
    the first campaign that touched that lead.  No defaults are filled in."""
    con = canonical_contact_rows(contacts).select(
        c("id").alias("contact_id"),
        "account_id",
        c("lead_id").alias("_contact_lead_id"),
        "email",
        "first_name",
        "last_name",
        "job_title",
        "is_primary",
        "is_lead_unlinked",
    )
    lds = canonical_leads(leads).select(
        c("id").alias("_lead_id"),
        c("source").alias("lead_source"),
        "lead_score",
        c("status").alias("lead_status"),
        c("created_at").alias("lead_created_at"),
    )
    ft = first_touch(members).select(
        c("lead_id").alias("_ft_lead_id"), c("campaign_id").alias("first_campaign_id")
    )
    lead_info = lds.join(ft, c("_lead_id") == c("_ft_lead_id"), "left").drop("_ft_lead_id")
    lead_info = lead_info.join(
        campaign_labels(campaigns), c("first_campaign_id") == c("_cmp_id"), "left"
    )
    joined = left_join_skip_null_keys(con, lead_info, "_contact_lead_id", "_lead_id")
    return joined.select(
        "contact_id",
        "account_id",
        "email",
        "first_name",
        "last_name",
        "job_title",
        "is_primary",
        "is_lead_unlinked",
        "lead_source",
        "lead_score",
        "lead_status",
        "lead_created_at",
        "first_campaign_id",
        c("_cmp_name").alias("first_campaign_name"),
        c("_cmp_channel").alias("first_campaign_channel"),
    )


FUNNEL_COLUMNS = [
    "lead_id",
    "email",
    "lead_source",
    "lead_score",
    "lead_status",
    "lead_created_at",
    "lead_country",
    "first_campaign_name",
    "first_campaign_channel",
    "account_id",
    "opportunity_id",
    "opportunity_stage",
    "opportunity_amount",
    "close_date",
    "funnel_stage",
    "days_lead_to_opp",
    "days_opp_to_close",
    "updated_at",
]


def lead_funnel(
    leads: DataFrame,
    contacts: DataFrame,
    members: DataFrame,
    campaigns: DataFrame,
    opps: DataFrame,
    cfg: RunConfig,
) -> DataFrame:
    """Each canonical lead with its first campaign, account and every opportunity.

    A lead with no opportunity keeps one row with NULL opportunity columns.
    """
    lds = canonical_leads(leads).select(
        c("id").alias("lead_id"),
        "email",
        c("source").alias("lead_source"),
        "lead_score",
        c("status").alias("lead_status"),
        F.to_date("created_at").alias("lead_created_at"),
        c("country").alias("lead_country"),
    )
    ft = first_touch(members).select(c("lead_id").alias("_ft_lead_id"), "campaign_id")
    link = lead_account_link(contacts).select(c("lead_id").alias("_ln_lead_id"), "account_id")
    opp = opps.where(c("lead_id").isNotNull()).select(
        c("lead_id").alias("_op_lead_id"),
        c("id").alias("opportunity_id"),
        clean_lower("stage").alias("opportunity_stage"),
        c("amount").alias("opportunity_amount"),
        "close_date",
        F.to_date("created_at").alias("_opp_created"),
    )
    joined = (
        lds.join(ft, c("lead_id") == c("_ft_lead_id"), "left")
        .join(campaign_labels(campaigns), c("campaign_id") == c("_cmp_id"), "left")
        .join(link, c("lead_id") == c("_ln_lead_id"), "left")
        .join(opp, c("lead_id") == c("_op_lead_id"), "left")
    )
    return joined.select(
        "lead_id",
        "email",
        "lead_source",
        "lead_score",
        "lead_status",
        "lead_created_at",
        "lead_country",
        F.coalesce(c("_cmp_name"), F.lit("Organic")).alias("first_campaign_name"),
        F.coalesce(c("_cmp_channel"), F.lit("Direct")).alias("first_campaign_channel"),
        "account_id",
        "opportunity_id",
        "opportunity_stage",
        "opportunity_amount",
        "close_date",
        funnel_stage(c("opportunity_stage"), c("opportunity_id"), c("lead_status")).alias(
            "funnel_stage"
        ),
        F.datediff(c("_opp_created"), c("lead_created_at")).alias("days_lead_to_opp"),
        F.datediff(c("close_date"), c("_opp_created")).alias("days_opp_to_close"),
        ntz(cfg.as_of).alias("updated_at"),
    )


CAMPAIGN_TOUCH_COLUMNS = [
    "campaign_id",
    "campaign_name",
    "campaign_type",
    "campaign_channel",
    "campaign_budget",
    "campaign_spend_actual",
    "campaign_start_date",
    "campaign_end_date",
    "campaign_status",
    "campaign_created_at",
    "is_budget_null",
    "is_date_broken",
    "spend_pct",
    "campaign_member_id",
    "first_touch_at",
    "last_touch_at",
    "responded",
    "converted",
    "campaign_member_created_at",
    "is_touch_date_broken",
    "lead_id",
    "lead_email",
    "lead_first_name",
    "lead_last_name",
    "lead_company",
    "lead_job_title",
    "lead_source",
    "lead_status",
    "lead_score",
    "lead_country",
    "lead_created_at",
    "lead_owner_id",
    "email_issue",
    "source_null",
    "score_status_mismatch",
]


def campaign_touches(campaigns: DataFrame, members: DataFrame, leads: DataFrame) -> DataFrame:
    """Every campaign with each of its members and the member's lead.

    Members meet the (small) campaign table through a broadcast inner join, so
    a campaign holding most members is never one task.  Campaigns without
    members are added back from a per-campaign member count, itself a
    partial aggregate.  Leads are all cleaned leads, not only canonical ones.
    """
    cmp = clean_campaigns(campaigns).select(
        c("id").alias("campaign_id"),
        c("name").alias("campaign_name"),
        c("type").alias("campaign_type"),
        c("channel").alias("campaign_channel"),
        c("budget").alias("campaign_budget"),
        c("spend_actual").alias("campaign_spend_actual"),
        c("start_date").alias("campaign_start_date"),
        c("end_date").alias("campaign_end_date"),
        c("status").alias("campaign_status"),
        c("created_at").alias("campaign_created_at"),
        "is_budget_null",
        "is_date_broken",
        "spend_pct",
    )
    mem = clean_campaign_members(members).select(
        c("campaign_id").alias("_m_campaign_id"),
        c("id").alias("campaign_member_id"),
        c("lead_id").alias("_m_lead_id"),
        "first_touch_at",
        "last_touch_at",
        "responded",
        "converted",
        c("created_at").alias("campaign_member_created_at"),
        "is_touch_date_broken",
    )
    lds = lead_columns(leads).select(
        c("id").alias("lead_id"),
        c("email").alias("lead_email"),
        c("first_name").alias("lead_first_name"),
        c("last_name").alias("lead_last_name"),
        c("company").alias("lead_company"),
        c("job_title").alias("lead_job_title"),
        c("source").alias("lead_source"),
        c("status").alias("lead_status"),
        "lead_score",
        c("country").alias("lead_country"),
        c("created_at").alias("lead_created_at"),
        c("owner_id").alias("lead_owner_id"),
        "email_issue",
        "source_null",
        "score_status_mismatch",
    )
    with_campaign = mem.join(
        broadcast_if_small(cmp), c("_m_campaign_id") == c("campaign_id"), "inner"
    )
    with_lead = left_join_skip_null_keys(with_campaign, lds, "_m_lead_id", "lead_id")
    touched = mem.where(c("_m_campaign_id").isNotNull()).groupBy("_m_campaign_id").count()
    lonely = cmp.join(touched, c("campaign_id") == c("_m_campaign_id"), "left_anti")
    return with_lead.select(*CAMPAIGN_TOUCH_COLUMNS).unionByName(
        lonely, allowMissingColumns=True
    ).select(*CAMPAIGN_TOUCH_COLUMNS)


def channel_conversion(funnel: DataFrame) -> DataFrame:
    """Leads and win rate per first-campaign channel.

    Rows are first reduced to one per (channel, lead) with a won flag, so the
    two distinct counts become plain counts.
    """
    per_lead = funnel.groupBy("first_campaign_channel", "lead_id").agg(
        F.max((c("funnel_stage") == "won").cast("int")).alias("_won")
    )
    return (
        per_lead.where(c("lead_id").isNotNull())
        .groupBy("first_campaign_channel")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("leads"),
            F.coalesce(F.sum("_won"), F.lit(0)).cast("bigint").alias("won_leads"),
        )
        .withColumn("conversion_rate", c("won_leads").cast("double") / c("leads").cast("double"))
    )


def campaign_roi(campaigns: DataFrame, members: DataFrame, opps: DataFrame) -> DataFrame:
    """Return on campaign spend per channel, by first-touch attribution.

    A won opportunity is credited to the campaign of its lead's first valid
    touch.  Per channel: campaigns, spend, leads first touched, won deals,
    won revenue, and ``roi`` = (won revenue - spend) / spend (NULL without
    spend).  Spend is summed once per campaign, never per member.
    """
    cmp = clean_campaigns(campaigns).select(
        c("id").alias("_cmp_id"),
        F.coalesce(c("channel"), F.lit("unknown")).alias("channel"),
        F.coalesce(c("spend_actual"), F.lit(0)).alias("_spend"),
    )
    ft = first_touch(members)
    won = opps.where((clean_lower("stage") == "closed_won") & c("lead_id").isNotNull()).select(
        c("lead_id").alias("_won_lead_id"), c("amount").alias("_won_amount")
    )
    per_lead_won = won.groupBy("_won_lead_id").agg(
        F.count(F.lit(1)).alias("_won_deals"), F.sum("_won_amount").alias("_won_revenue")
    )
    credited = ft.join(per_lead_won, c("lead_id") == c("_won_lead_id"), "left")
    per_campaign = credited.where(c("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("_leads"),
        F.coalesce(F.sum("_won_deals"), F.lit(0)).alias("_deals"),
        F.coalesce(F.sum("_won_revenue"), F.lit(0)).alias("_revenue"),
    )
    per_channel = (
        cmp.join(per_campaign, c("_cmp_id") == c("campaign_id"), "left")
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("campaigns"),
            F.sum("_spend").cast("decimal(18,2)").alias("spend"),
            F.coalesce(F.sum("_leads"), F.lit(0)).cast("bigint").alias("first_touch_leads"),
            F.coalesce(F.sum("_deals"), F.lit(0)).cast("bigint").alias("won_opportunities"),
            F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(18,2)").alias("won_revenue"),
        )
    )
    spend = c("spend").cast("double")
    return per_channel.withColumn(
        "roi",
        F.when(spend > 0, (c("won_revenue").cast("double") - spend) / spend),
    )
