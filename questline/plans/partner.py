"""Partner performance reports and marketing cohorts.

Partner reports arrive as daily deliveries of text cells; each delivery repeats
the last three report days with revised numbers. Staging types the cells the
way the CSV report reader does, cleans the labels and keeps the latest delivery
of each report day. Cohort exports are re-exported several times per cohort
day; the latest export wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline import config
from questline.functions import clean
from questline.operators.dedupe import first_per_key
from questline.plans import marts, mobile
from questline.sources.tables import Tables

PARTNER_COLUMNS = (
    "game_code",
    "report_date",
    "partner",
    "media_source",
    "campaign",
    "platform",
    "impressions",
    "clicks",
    "ctr",
    "installs",
    "conversion_rate",
    "sessions",
    "loyal_users",
    "loyal_users_installs_rate",
    "total_revenue",
    "total_cost",
    "roi",
    "arpu",
    "average_ecpi",
)
PARTNER_RENAMES = {
    "agency_pmd_af_prt": "partner",
    "media_source_pid": "media_source",
    "campaign_c": "campaign",
    "loyal_users_installs": "loyal_users_installs_rate",
}
COHORT_LABELS = {"media_source": "media_source", "campaign": "campaign", "adset_name": "adset"}


def typed_partner_cells(reports: DataFrame) -> DataFrame:
    """Delivery attributes plus the 17 cells typed by position (unparsable → NULL)."""
    return reports.select(
        "game_code",
        "platform",
        "delivery_date",
        *[clean.typed_cell(F.col(name), kind).alias(name) for name, kind in config.PARTNER_REPORT_CELLS],
    )


def partner_report_staging(reports: DataFrame) -> DataFrame:
    """Typed, cleaned partner report rows; the latest delivery of each report day wins."""
    typed = typed_partner_cells(reports)
    values = {}
    for name, kind in config.PARTNER_REPORT_CELLS:
        c = F.col(name)
        if kind == "int":
            values[name] = F.coalesce(c, F.lit(0)).cast("long")
        elif kind == "double":
            values[name] = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
        elif kind == "string":
            values[name] = F.coalesce(c, F.lit(""))
    rows = typed.withColumns(values).withColumnsRenamed(PARTNER_RENAMES)
    organic = F.col("media_source") == F.lit("Organic")
    rows = rows.withColumns(
        {
            "media_source": F.when(organic, F.lit("organic")).otherwise(F.col("media_source")),
            "campaign": F.when(organic, F.lit("organic")).otherwise(F.col("campaign")),
        }
    )
    key = list(config.MARTS["partners_by_date_report"].key)
    metrics = [c for c in PARTNER_COLUMNS if c not in key]
    latest = first_per_key(rows, key, [F.col("delivery_date").desc(), *[F.col(c).desc() for c in metrics]])
    return latest.select(*PARTNER_COLUMNS)


def partner_daily_report(staged: DataFrame) -> DataFrame:
    """The published report: staged rows with the game first, in mart column order."""
    return staged.select(*PARTNER_COLUMNS)


def partner_report_revisions(reports: DataFrame) -> DataFrame:
    """Installs of the first and last delivery of each report row delivered at least twice."""
    typed = typed_partner_cells(reports)
    grouped = typed.groupBy(
        "game_code",
        "platform",
        "report_date",
        F.col("agency_pmd_af_prt").alias("partner"),
        F.col("media_source_pid").alias("media_source"),
        F.col("campaign_c").alias("campaign"),
    ).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("delivery_date", "installs")).alias("_first"),
        F.max(F.struct("delivery_date", "installs")).alias("_last"),
    )
    return grouped.filter(F.col("deliveries") >= 2).select(
        "game_code",
        "platform",
        "report_date",
        "partner",
        "media_source",
        "campaign",
        "deliveries",
        F.col("_first.delivery_date").alias("first_delivery"),
        F.col("_last.delivery_date").alias("last_delivery"),
        F.col("_first.installs").alias("first_installs"),
        F.col("_last.installs").alias("last_installs"),
        (F.col("_last.installs") - F.col("_first.installs")).alias("installs_change"),
    )


def cohort_ingest(exports: DataFrame) -> DataFrame:
    """Cohort export rows keyed by (game, cohort day, source, campaign, ad set).

    Labels that are NULL or '' become 'unknown'; metrics that are blank,
    unparsable or NaN become 0. The row of the latest export wins.
    """

    def metric(name: str, kind: str):
        typed = clean.typed_cell(F.col(name), kind)
        if kind == "double":
            return F.when(typed.isNull() | F.isnan(typed), F.lit(0.0)).otherwise(typed)
        return F.coalesce(typed.cast("long"), F.lit(0).cast("long"))

    rows = exports.select(
        "game_code",
        "export_date",
        clean.typed_cell(F.col("cohort_day"), "date").alias("cohort_date"),
        *[clean.blank_to(F.col(raw), "unknown").alias(name) for raw, name in COHORT_LABELS.items()],
        F.when(F.col("users").rlike(r"^[+-]?[0-9]+$"), F.col("users").try_cast("long")).alias("_users"),
        metric("cost", "double").alias("cost"),
        metric("average_ecpi", "double").alias("average_ecpi"),
    ).withColumn("users", F.coalesce(F.col("_users"), F.lit(0).cast("long")))
    key = list(config.MARTS["COHORT_MKT"].key)
    latest = first_per_key(
        rows, key, [F.col("export_date").desc(), F.col("users").desc(), F.col("cost").desc(), F.col("average_ecpi").desc()]
    )
    return latest.select(*marts.COHORT_COLUMNS)


def install_reconciliation(staged_reports: DataFrame, installs: DataFrame) -> DataFrame:
    """Partner-reported against export-counted installs per day, source, campaign and platform."""
    keys = ["game_code", "day", "media_source", "campaign", "platform"]
    reported = (
        staged_reports.withColumnRenamed("report_date", "day")
        .groupBy(*keys)
        .agg(F.sum("installs").cast("long").alias("reported"))
    )
    staged = (
        marts.daily_installs(installs)
        .withColumnRenamed("install_date", "day")
        .groupBy(*keys)
        .agg(F.sum("install").cast("long").alias("staged"))
    )
    both = reported.join(staged, keys, "full_outer").fillna(0, ["reported", "staged"])
    return both.withColumn("gap", F.col("staged") - F.col("reported")).select(*keys, "reported", "staged", "gap")


def campaign_cost_revenue_daily(staged_reports: DataFrame, transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Reported cost and installs beside the revenue of players attributed to each campaign.

    Revenue is first summed per (account, game, day), so the join to users is
    one row per account-day against one row per account.
    """
    keys = ["game_code", "day", "media_source", "campaign"]
    reported = (
        staged_reports.withColumnRenamed("report_date", "day")
        .groupBy(*keys)
        .agg(F.sum("total_cost").alias("cost"), F.sum("installs").cast("long").alias("installs"))
    )
    spend = transactions.groupBy("account_id", "game_code", F.col("topup_date").alias("day")).agg(
        F.sum("revenue").alias("revenue")
    )
    attributed = (
        spend.join(users.select("account_id", "game_code", "media_source", "campaign"), ["account_id", "game_code"])
        .groupBy(*keys)
        .agg(F.sum("revenue").cast("long").alias("revenue"))
    )
    both = reported.join(attributed, keys, "full_outer")
    return both.select(
        *keys,
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
        F.coalesce(F.col("installs"), F.lit(0).cast("long")).alias("installs"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("long")).alias("revenue"),
    )


# --------------------------------------------------------------------------
# Jobs over an input folder
# --------------------------------------------------------------------------


def partner_report_staging_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner_report_staging(Tables(spark, tables_dir).partner_reports)


def partner_daily_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner_daily_report(partner_report_staging(Tables(spark, tables_dir).partner_reports))


def partner_report_revisions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partner_report_revisions(Tables(spark, tables_dir).partner_reports)


def cohort_ingest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_ingest(Tables(spark, tables_dir).cohort_exports)


def marketing_cohorts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.marketing_cohorts(cohort_ingest(Tables(spark, tables_dir).cohort_exports))


def install_reconciliation_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return install_reconciliation(
        partner_report_staging(t.partner_reports), mobile.mobile_installs(t.app_installs, t.places)
    )


def campaign_cost_revenue_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    transactions = marts.fact_transaction(t.topups)
    users = marts.dim_user(
        marts.fact_login(t.login_log), transactions, mobile.mobile_registrations(t.inapp_events, t.places)
    )
    return campaign_cost_revenue_daily(partner_report_staging(t.partner_reports), transactions, users)
