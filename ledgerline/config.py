"""Run configuration: the time of a run and the business thresholds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Mail domains of personal (free) mailboxes; a lead using one is not a company lead.
PERSONAL_MAIL_DOMAINS = ("gmail.com", "yahoo.com", "hotmail.com", "outlook.com")


@dataclass(frozen=True)
class RunConfig:
    """Everything a run depends on besides its input tables.

    ``as_of`` replaces the wall clock: every "now", "today" and ``updated_at``
    of a run is this one value, so a re-run on the same input gives the same
    output.
    """

    as_of: dt.datetime
    # Idle days after which an active or trialing account counts as inactive;
    # also the length of the trailing product-event window.
    inactive_days_threshold: int = 30
    # Mean hours to first support response above which an account is at risk.
    at_risk_response_hours: float = 24.0
    # Open tickets above which an account is at risk.
    at_risk_open_tickets: int = 3
    # Idle days after which an account is at risk.
    at_risk_days_since_active: int = 14
    personal_mail_domains: tuple[str, ...] = PERSONAL_MAIL_DOMAINS
    # MRR floors of the account segments.
    enterprise_mrr_floor: int = 2000
    mid_market_mrr_floor: int = 500
    # Allowed difference between ARR and 12 x MRR.
    arr_tolerance: int = 1
    # Allowed gap between a month's total MRR and the total implied by movements.
    waterfall_tolerance: int = 5000
    # Day calendar: first day, and the years that carry holidays.
    calendar_start: dt.date = dt.date(2020, 1, 1)
    holiday_years: tuple[int, int] = (2020, 2026)
    # Which subscription describes an account: "latest" (one per account) or
    # "all" (one account row per consistent subscription).
    subscription_policy: str = "latest"
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    def with_as_of(self, as_of: dt.datetime) -> "RunConfig":
        from dataclasses import replace

        return replace(self, as_of=as_of)
