"""A small hand-made data set covering the attribution edge cases.

All rows are made up for the tests: visitors v1..v9, leads L1..L7.
"""

from __future__ import annotations

import datetime as dt

from touchline.sources.tables import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA, Tables


def ts(day: str, hour: str = "00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hour}:00")


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


SESSIONS = [
    # visitor, visit_date, landing_page, source, medium, campaign
    ("v1", ts("2023-06-01", "09:00"), "/a", "vk", "cpc", "a"),            # earlier paid click loses
    ("v1", ts("2023-06-01", "10:00"), "/a", "yandex", "cpc", "a"),        # the winning click
    ("v1", ts("2023-06-02", "10:00"), None, "Yandex", "organic", None),   # later unpaid visit, ignored
    ("v2", ts("2023-06-01", "11:00"), "/b", "yandex", "cpc", "a"),        # click before the lead
    ("v2", ts("2023-06-05", "11:00"), "/b", "vk", "social", "b"),         # click after the lead
    ("v3", ts("2023-06-01", "12:00"), "/c", "yandex", "cpc", "a"),        # two leads follow
    ("v4", ts("2023-06-02", "08:00"), "/d", "vk", "cpc", None),           # NULL campaign meets its spend
    ("v5", ts("2023-06-02", "09:00"), "/e", "tg-channel", "tg", "b"),     # wins a tie
    ("v5", ts("2023-06-02", "09:00"), "/e", "vc-blog", "cpa", "b"),       # loses the tie
    ("v6", ts("2023-07-01", "09:00"), "/f", "vk", "referral", None),      # unpaid vk visit, next month
    ("v7", ts("2023-06-03", "09:00"), "/g", "organic", "organic", None),  # no paid visit
]

LEADS = [
    # lead_id, visitor, created_at, amount, closing_reason, status_id
    ("L1", "v1", ts("2023-06-03", "10:00"), 1000, "Успешная продажа", 142),
    ("L2", "v2", ts("2023-06-02", "11:00"), 500, "Успешная продажа", 142),   # dropped: later click
    ("L3", "v3", ts("2023-06-01", "12:00"), 200, "lost", 143),              # inclusive time bound
    ("L4", "v3", ts("2023-06-04", "12:00"), 900, "Успешная продажа", 142),   # not the first after click
    ("L5", "v4", ts("2023-06-02", "20:00"), 300, "Успешно реализовано", 143),  # purchase by reason only
    ("L6", "v5", ts("2023-06-02", "15:00"), None, "Успешная продажа", 142),  # won, no amount
    ("L7", "v9", ts("2023-06-06", "00:00"), 0, None, 143),                   # lead with no visit
]

VK_ADS = [
    (d("2023-06-02"), "vk", "cpc", None, 40, 1),
    (d("2023-06-03"), "vk", "cpc", "a", 70, 2),
]

YA_ADS = [
    (d("2023-06-01"), "yandex", "cpc", "a", 100, 11),
    (d("2023-06-01"), "yandex", "cpc", "a", 25, 12),
]


def edge_tables(spark, sessions=SESSIONS, leads=LEADS, vk_ads=VK_ADS, ya_ads=YA_ADS) -> Tables:
    return Tables(
        sessions=spark.createDataFrame(list(sessions), SESSIONS_SCHEMA),
        leads=spark.createDataFrame(list(leads), LEADS_SCHEMA),
        ads={"vk": spark.createDataFrame(list(vk_ads), ADS_SCHEMA),
             "yandex": spark.createDataFrame(list(ya_ads), ADS_SCHEMA)},
    )
