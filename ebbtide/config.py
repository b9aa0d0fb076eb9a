"""Business rules and run settings.

``Policy`` holds the rules of the win-back programme (tier thresholds, value
bands, cooldown and attribution windows, phone format).  ``RunConfig`` holds
what changes from run to run: the run date, the web stream that belongs to the
shop, and where the job keeps its tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Policy:
    # A shop customer id: 24 lowercase hexadecimal characters.
    id_pattern: str = r"^[0-9a-f]{24}$"
    # Intent tiers: A needs this many events and at least one key event,
    # B and C need only the event count.
    tier_a_events: int = 40
    tier_b_events: int = 20
    tier_c_events: int = 5
    # Lifetime-spend bands: vip, key and active are lower bounds (inclusive);
    # regular is anything above zero; everything else is prospect.
    vip_spend: int = 100_000
    key_spend: int = 50_000
    active_spend: int = 10_000
    # Value band to message template; unknown bands get the fallback.
    band_messages: tuple[tuple[str, str], ...] = (
        ("vip", "vip_care_exclusive_offer"),
        ("key", "vip_care_exclusive_offer"),
        ("active", "new_arrivals_repurchase_offer"),
        ("regular", "recommendation_free_shipping"),
        ("prospect", "brand_intro_first_order_code"),
    )
    fallback_message: str = "brand_intro_first_order_code"
    # Currency tokens stripped from lifetime-spend text before parsing.
    currency_tokens: tuple[str, ...] = ("HK$", ",", "$")
    # Local phone numbers keep their last 8 digits; the upload list adds 852.
    phone_digits: int = 8
    country_code: str = "852"
    # A send blocks the phone through send date + 10 days inclusive.
    cooldown_days: int = 10
    # Orders from the send date to send date + 3 days inclusive convert.
    attribution_days: int = 3
    # The activity export covers the run date and the two days before.
    lookback_days: int = 3
    # Someone who ordered today is left out if the order has "both" their email
    # and their name, or "either" of them.
    same_day_match: str = "both"
    # Analytics events that count as key events.
    key_event_names: tuple[str, ...] = ("add_to_cart", "begin_checkout")
    purchase_event_name: str = "purchase"
    # Sessions end after this much inactivity (strictly more than it).
    session_gap_minutes: int = 30
    # Batch labels look like 03Apr2025_Batch1.
    batch_suffix: str = "_Batch1"
    # Conversion-rate grades in percent and the tier A lift target.
    excellent_cvr: float = 10.0
    good_cvr: float = 5.0
    tier_a_lift_target: float = 1.5


@dataclass(frozen=True)
class RunConfig:
    """Settings of one run.

    ``as_of`` is the business date of the run; nothing reads the clock.
    ``stream_token`` picks the shop's own web stream out of the analytics
    export (case-sensitive substring).  ``workspace`` is the folder for the
    job's own tables (ledger, lists, reports); when ``None`` a fresh folder
    under the session's checkpoint directory is used.  ``sent_between`` restricts
    measurement to batches of these dates, first and last included.
    """

    as_of: date = date(2025, 4, 30)
    stream_token: str = "www.larkspur-pantry.example"
    policy: Policy = field(default_factory=Policy)
    workspace: str | None = None
    sent_between: tuple[date, date] | None = None
