"""Business rules of the attribution model, as one immutable parameter object.

Every operator takes a ``Rules`` value, so a team can change what counts as a
paid medium, a purchase or a channel without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Media that mark a visit as a paid click, compared exactly (case and spaces matter).
PAID_MEDIA = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# Closing reason that marks a purchase even when the CRM status is not "won"
# ("successfully completed").
PURCHASE_REASON = "Успешно реализовано"

# CRM status of a won lead.
WON_STATUS = 142

# Sources whose payback the payback reports follow.
PAYBACK_SOURCES = ("yandex", "vk")

# Sources compared by the paid-versus-organic report.
PAID_VS_ORGANIC_SOURCES = ("organic", "yandex", "vk")

# Source of the single-source last-touch report.
LAST_TOUCH_SOURCE = "vk"

# Channel rules, checked in this order; the first rule with a matching
# case-sensitive substring names the channel, otherwise the source is kept.
CHANNEL_RULES = (
    (("andex",), "yandex"),
    (("telegram", "tg"), "telegram"),
    (("vc", "vk"), "vk"),
    (("facebook",), "facebook"),
    (("twitter",), "twitter"),
)

# Campaign label for traffic without a campaign tag.
MISSING_CAMPAIGN_LABEL = "organic"

# Number of lag tiles.
LAG_TILES = 10


@dataclass(frozen=True)
class Rules:
    """Parameters of the attribution model; defaults are the model's own values."""

    paid_media: tuple[str, ...] = PAID_MEDIA
    purchase_reason: str = PURCHASE_REASON
    won_status: int = WON_STATUS
    payback_sources: tuple[str, ...] = PAYBACK_SOURCES
    paid_vs_organic_sources: tuple[str, ...] = PAID_VS_ORGANIC_SOURCES
    last_touch_source: str = LAST_TOUCH_SOURCE
    channel_rules: tuple[tuple[tuple[str, ...], str], ...] = field(default=CHANNEL_RULES)
    missing_campaign_label: str = MISSING_CAMPAIGN_LABEL
    lag_tiles: int = LAG_TILES


DEFAULT_RULES = Rules()
