"""Specifications shared by the jobs: event families, column lists, payload
paths, clean-up tables and mart keys.

Everything a job needs to know about a report layout or a game lives here as
data, so one function serves every game, platform and event family.
"""

from __future__ import annotations

from dataclasses import dataclass

# Revenue units per top-up amount unit in the operational payment table.
REVENUE_PER_UNIT = 500

# Number of days a daily mart refresh recomputes, run date included (D-7 .. D).
REFRESH_WINDOW_DAYS = 8

# Placeholder texts that stand for an unknown paid media source.
UNKNOWN_SOURCE_VALUES = ("unknown", "", "null")

# Registry ids that do not identify a player.
INVALID_USER_IDS = ("", "unknown", "null")

# Campaign and ad set placeholders that the marts report as 'unknown'.
BLANK_LABEL_VALUES = ("", "nan")

# Carriers whose leading country prefix 'VN ' is removed before lower-casing.
CARRIERS_WITH_COUNTRY_PREFIX = ("VN VINAPHONE", "VN Vietnamobile", "VN MobiFone")

# Spelling fixes applied, in this order, to state names longer than 3 characters.
STATE_NAME_REPLACEMENTS = (
    ("Djong", "Dong"),
    ("Djinh", "Dinh"),
    (" Province", ""),
    (" City", ""),
    ("Hanoi", "Ha Noi"),
    ("Haiphong", "Hai Phong"),
    ("Djak", "Dak"),
)

# Country spelling fix applied before the code lookup.
COUNTRY_NAME_FIXES = {"Vietnam": "Viet Nam"}

# Operational OS codes and the platform each one names; other codes are 'other'.
OS_TYPE_PLATFORMS = {1: "android", 2: "ios", 3: "web"}


@dataclass(frozen=True)
class EventFamily:
    """A family of events chosen by exact names and/or an anchored prefix."""

    name: str
    names: tuple[str, ...] = ()
    prefix: str | None = None


# Mobile in-app event families (names are exact and case-sensitive).
MOBILE_LOGIN = EventFamily(
    "login", ("af_login", "af_login_fail", "af_web_login", "af_h5_login_fail")
)
MOBILE_PURCHASE = EventFamily(
    "purchase",
    (
        "af_start_iap",
        "af_pay_fail",
        "af_pay_success",
        "af_pay_notyet_success",
        "af_h5_pay_notyet_success",
        "af_h5_start_iap",
        "af_h5_pay_success",
    ),
)
MOBILE_LEVEL = EventFamily("level", prefix="af_lev_")
MOBILE_VIP_LEVEL = EventFamily("vip_level", prefix="af_vip_level_")
MOBILE_TUTORIAL = EventFamily("tutorial", ("af_tutorial_completed",))
MOBILE_REGISTRATION = EventFamily(
    "registration", ("af_registration", "af_login", "af_play_now", "af_play_game")
)
MOBILE_FAMILIES = (
    MOBILE_LOGIN,
    MOBILE_PURCHASE,
    MOBILE_LEVEL,
    MOBILE_VIP_LEVEL,
    MOBILE_TUTORIAL,
    MOBILE_REGISTRATION,
)

# Web feed event families.
WEB_LOGIN = EventFamily("login", MOBILE_LOGIN.names)
WEB_PURCHASE = EventFamily("purchase", ("purchase", "web_start_iap", "web_purchase"))
WEB_LEVEL = EventFamily("level", prefix="af_h5_lev_")
WEB_VIP_LEVEL = EventFamily("vip_level", prefix="af_h5_vip_level_")
WEB_PLAY_GAME = EventFamily("play_game", ("af_h5_play_game",))
WEB_TUTORIAL = EventFamily("tutorial", ("af_h5_tutorial_completed",))
WEB_RETENTION = EventFamily("retention", prefix="af_retention_")
WEB_REGISTRATION = EventFamily(
    "registration",
    (
        "af_web_registration",
        "af_login",
        "af_h5_play_game",
        "af_registration",
        "af_h5_tutorial_complete",
    ),
)

# Purchase funnel steps over mobile purchase events.
FUNNEL_STARTS = ("af_start_iap", "af_h5_start_iap")
FUNNEL_SUCCESSES = ("af_pay_success", "af_h5_pay_success")
FUNNEL_FAILURES = ("af_pay_fail",)
FUNNEL_PENDING = ("af_pay_notyet_success", "af_h5_pay_notyet_success")

# The 22 in-app event report columns kept by the event staging jobs, in order.
# The raw 'adset_id' header is published as 'dataset_id'.
MOBILE_EVENT_COLUMNS = (
    "install_time",
    "event_time",
    "event_name",
    "event_value",
    "event_revenue",
    "event_revenue_currency",
    "event_source",
    "media_source",
    "channel",
    "campaign",
    "campaign_id",
    "adset",
    "adset_id",
    "advertising_id",
    "carrier",
    "platform",
    "app_id",
    "app_name",
    "bundle_id",
    "ip",
    "city",
    "is_retargeting",
)

# Header renames applied on top of lower-casing and '_' for spaces.
EVENT_HEADER_OVERRIDES = {"adset_id": "dataset_id"}

# The 29 in-app event columns of the user registry, in output order.
REGISTRY_COLUMNS = (
    "install_time",
    "event_time",
    "event_name",
    "event_value",
    "event_revenue_currency",
    "media_source",
    "campaign",
    "adset",
    "carrier",
    "platform",
    "app_id",
    "ip",
    "city",
    "cost_model",
    "cost_value",
    "cost_currency",
    "attributed_touch_time",
    "partner",
    "campaign_type",
    "region",
    "country_code",
    "state",
    "operator",
    "install_id",
    "customer_user_id",
    "device_type",
    "os_version",
    "device_model",
    "device_category",
)

# The 43 install report columns, in output order.
INSTALL_COLUMNS = (
    "event_time",
    "event_name",
    "event_revenue_currency",
    "cost_model",
    "cost_value",
    "cost_currency",
    "partner",
    "campaign_type",
    "media_source",
    "channel",
    "campaign",
    "adset",
    "adset_id",
    "country_code",
    "state",
    "city",
    "ip",
    "operator",
    "carrier",
    "install_id",
    "advertising_id",
    "idfa",
    "idfv",
    "android_id",
    "imei",
    "os_version",
    "device_model",
    "device_category",
) + tuple(
    f"contributor_{slot}_{field}"
    for slot in (1, 2, 3)
    for field in ("partner", "media_source", "campaign", "touch_type", "touch_time")
)

# Web feed columns dropped by every web job.
WEB_DROPPED_COLUMNS = ("_c0", "postal_code")

# Partner report: the 17 delivered cells in position order with their types.
PARTNER_REPORT_CELLS = (
    ("report_date", "date"),
    ("agency_pmd_af_prt", "string"),
    ("media_source_pid", "string"),
    ("campaign_c", "string"),
    ("impressions", "int"),
    ("clicks", "int"),
    ("ctr", "double"),
    ("installs", "int"),
    ("conversion_rate", "double"),
    ("sessions", "int"),
    ("loyal_users", "int"),
    ("loyal_users_installs", "double"),
    ("total_revenue", "double"),
    ("total_cost", "double"),
    ("roi", "double"),
    ("arpu", "double"),
    ("average_ecpi", "double"),
)


# Partition columns that hold codes: their folder names are read back as text.
TEXT_PARTITIONS = ("game_code", "platform", "report_platform", "report_kind", "traffic", "key_bucket")


@dataclass(frozen=True)
class MartSpec:
    """Storage description of a mart: its key, refresh date column and layout.

    ``bucket_by`` are the key columns that decide the bucket where the key has no date.
    """

    name: str
    key: tuple[str, ...]
    date_column: str
    partition_by: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()


MARTS = {
    "fact_login": MartSpec(
        "fact_login",
        ("account_id", "game_code", "os_type", "login_date"),
        "login_date",
        ("game_code", "login_date"),
    ),
    "fact_transaction": MartSpec(
        "fact_transaction",
        (
            "account_id",
            "game_code",
            "os_type",
            "platform",
            "package_id",
            "topup_date",
            "topup_desc",
            "payment_type",
            "payment_name",
        ),
        "topup_date",
        ("game_code", "topup_date"),
    ),
    "fact_vip_level": MartSpec(
        "fact_vip_level",
        ("account_id", "game_code", "topup_date"),
        "topup_date",
        ("game_code", "topup_date"),
    ),
    "dim_user": MartSpec(
        "dim_user",
        ("account_id", "game_code"),
        "regist_date",
        ("game_code", "key_bucket"),
        bucket_by=("account_id", "game_code"),
    ),
    "fact_device": MartSpec(
        "fact_device",
        ("account_id", "game_code", "install_id", "af_web_id"),
        "install_time",
        ("game_code", "key_bucket"),
        bucket_by=("account_id", "game_code"),
    ),
    "install": MartSpec(
        "install",
        ("game_code", "install_date", "media_source", "campaign", "adset", "platform"),
        "install_date",
        ("game_code", "install_date"),
    ),
    "COHORT_MKT": MartSpec(
        "COHORT_MKT",
        ("game_code", "cohort_date", "media_source", "campaign", "adset"),
        "cohort_date",
        ("game_code", "cohort_date"),
    ),
    "partners_by_date_report": MartSpec(
        "partners_by_date_report",
        ("game_code", "report_date", "partner", "media_source", "campaign", "platform"),
        "report_date",
        ("game_code", "report_date"),
    ),
}
