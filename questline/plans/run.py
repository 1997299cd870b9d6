"""One day end to end: validate, land, stage, merge registries, refresh marts.

``run_day`` is what a scheduler calls once a day with the run date D. Every
step reads only D's rows of its source (export day, feed day, delivery day,
login and top-up day), writes into the warehouse folder, and is keyed or
partition-overwriting, so a stopped run restarted for the same day, or a
rerun of a finished day, leaves the same tables. The game configuration is checked
first; then steps run in dependency order: landing; staging, registries and event
tables; facts; the marts that build on them. Steps that do not need each other run
side by side. A table that no day has written yet reads as empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questline import config
from questline.functions import clean
from questline.functions.payload import READ_PAYLOAD
from questline.operators import registry
from questline.operators.steps import run_together
from questline.operators.upsert import (
    KEY_BUCKET,
    bucket_digits,
    keyed_upsert,
    overwrite_partitions,
    read_or_empty,
    read_table,
    refresh_mart,
    replace_rows,
    split_buckets,
    window_start,
    with_key_bucket,
)
from questline.plans import audits, events, marts, mobile, partner, web
from questline.session import new_run_path
from questline.sources import landing, operational
from questline.sources.tables import Tables


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one warehouse."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


class DailyRun:
    """The steps of run date ``day`` over the input tables and one warehouse.

    With an earlier ``first`` day the same steps load all days since then at once.
    """

    def __init__(self, spark: SparkSession, tables: Tables, wh: Warehouse, day: date, first: date | None = None):
        self.spark, self.tables, self.wh, self.day, self.first = spark, tables, wh, day, first or day
        self.window = config.REFRESH_WINDOW_DAYS + (day - self.first).days
        self.runnable = events.runnable_on(tables.games)

    def _today(self, rows: DataFrame, column: str) -> DataFrame:
        return rows.filter(F.col(column).between(F.lit(self.first), F.lit(self.day)))

    def _landed(self, kind: str, source: DataFrame) -> DataFrame:
        day = self.day if self.first == self.day else None
        landed = landing.read_landed_kind(self.spark, self.wh.path("landing"), kind, export_date=day)
        if landed is None:
            rows = source.limit(0)
        else:
            read = [c for c in landed.columns if c == READ_PAYLOAD]
            rows = self._today(landed.select(*source.columns, *read), "export_date")
        return events.runnable_rows(rows, self.runnable)

    def _feed(self) -> DataFrame:
        store = self.wh.path("feed")
        if self.first != self.day:
            return self._today(landing.read_feed_store(self.spark, store), "dt")
        feed = landing.read_feed_day(self.spark, store, self.day)
        return self.tables.web_events.limit(0) if feed is None else feed

    def _registry(self, name: str) -> DataFrame:
        """A stored registry, empty before its first load."""
        if name == "registry":
            like = mobile.daily_touches(self.tables.inapp_events, self.tables.places)
        else:
            like = web.daily_touches(self.tables.web_events, self.tables.games)
        return read_or_empty(self.spark, self.wh.path(name), like.schema)

    def _operational(self, name: str) -> DataFrame:
        source = getattr(self.tables, name).withColumn(operational.INGEST_DAY, F.lit(self.day))
        return read_or_empty(self.spark, self.wh.path(name), source.schema)

    def land(self) -> None:
        """Land the day's exports, feed, deliveries and operational rows.

        In-app events land with their payload fields, which several steps of staging take.
        """
        spark, t, wh = self.spark, self.tables, self.wh
        inapp = mobile.with_read_payload(self._today(t.inapp_events, "export_date"))
        end = self.day + timedelta(days=1)
        run_together(
            [
                lambda: landing.land_raw_report(inapp, wh.path("landing"), landing.IN_APP_EVENTS),
                lambda: landing.copy_feed_days(self._today(t.web_events, "dt"), wh.path("feed")),
                lambda: landing.land_partner_reports(self._today(t.partner_reports, "delivery_date"), wh.path("partner_landing")),
                lambda: operational.incremental_ingest(spark, t.login_log, wh.path("login_log"), ["LogID"], "LoginDate", self.first, end),
                lambda: operational.incremental_ingest(spark, t.topups, wh.path("topups"), ["TransID"], "TopupDate", self.first, end),
            ]
        )
        # the same landing folder as the in-app events: one writer at a time
        landing.land_raw_report(self._today(t.app_installs, "export_date"), wh.path("landing"), landing.INSTALLS)

    def stage(self) -> None:
        """Stage installs, events, reports and cohorts; merge both registries; set flagged rows apart."""
        spark, t, wh = self.spark, self.tables, self.wh
        inapp = self._landed(landing.IN_APP_EVENTS, t.inapp_events)
        installs = self._landed(landing.INSTALLS, t.app_installs)
        feed = self._feed()
        web_games = events.runnable_web_games(t.games, self.runnable)
        delivered = self._today(t.partner_reports, "delivery_date")
        cohorts = self._today(t.cohort_exports, "export_date")
        specs = config.MARTS
        day = self.day if self.first == self.day else None
        mobile_events, web_events = events.mobile_table_rows(inapp), events.web_table_rows(feed, web_games)

        def upsert(name: str, rows: DataFrame, key: tuple[str, ...], day: str) -> None:
            keyed_upsert(spark, wh.path(name), rows, key, ("game_code", day))

        run_together(
            [
                lambda: registry.merge_registry_table(
                    spark, wh.path("registry"), mobile.daily_touches(inapp, t.places), wh.path("registry_upgrades")
                ),
                lambda: registry.merge_registry_table(
                    spark, wh.path("web_registry"), web.daily_touches(feed, web_games), wh.path("web_registry_upgrades")
                ),
                lambda: overwrite_partitions(
                    mobile.mobile_installs(installs, t.places), wh.path("install_staging"), ("game_code", "export_date")
                ),
                lambda: upsert(
                    "partner_staging", partner.partner_report_staging(delivered), specs["partners_by_date_report"].key, "report_date"
                ),
                lambda: upsert("cohort_staging", partner.cohort_ingest(cohorts), specs["COHORT_MKT"].key, "cohort_date"),
                lambda: audits.store_quarantine(inapp, wh.path("quarantine")),
                lambda: events.store_event_tables(mobile_events, wh.path("mobile_events"), "export_date", day),
                lambda: events.store_event_tables(web_events, wh.path("web_events"), "dt", day),
            ]
        )

        for name in ("registry", "web_registry"):
            split_buckets(spark, wh.path(name), registry.PLAYER, registry.PARTITIONS)

    def refresh(self) -> None:
        """Refresh every mart over D-7..D, and any older date that the day's load touched."""
        t, wh = self.tables, self.wh
        logins, topups = self._operational("login_log"), self._operational("topups")
        installs = read_or_empty(
            self.spark, wh.path("install_staging"), mobile.mobile_installs(t.app_installs, t.places).schema
        )
        reports = read_or_empty(self.spark, wh.path("partner_staging"), partner.partner_report_staging(t.partner_reports).schema)
        cohorts = read_or_empty(self.spark, wh.path("cohort_staging"), partner.cohort_ingest(t.cohort_exports).schema)
        recent = F.col(operational.INGEST_DAY) >= window_start(self.day, self.window)
        cohort_day = clean.typed_cell(F.col("cohort_day"), "date")

        def refresh(name: str, rows: DataFrame, touched: DataFrame | None = None, date_column: str = "") -> None:
            dates = [] if touched is None else [r[0] for r in touched.distinct().collect() if r[0] is not None]
            extra = F.col(date_column).isin(dates) if dates else None
            refresh_mart(self.spark, wh.path(name), rows, config.MARTS[name], self.day, self.window, extra_rows=extra)

        run_together(
            [
                # a day's facts come from that day's log alone, so the window's partitions are enough
                lambda: refresh("fact_login", marts.fact_login(logins.filter(recent))),
                lambda: refresh("fact_transaction", marts.fact_transaction(topups.filter(recent))),
                lambda: refresh("fact_vip_level", marts.fact_vip_level(topups, t.games)),
                lambda: refresh(
                    "install",
                    marts.daily_installs(installs),
                    self._today(installs, "export_date").select(F.to_date("event_time")),
                    "install_date",
                ),
                lambda: refresh(
                    "COHORT_MKT",
                    marts.marketing_cohorts(cohorts),
                    self._today(t.cohort_exports, "export_date").select(cohort_day),
                    "cohort_date",
                ),
                lambda: refresh(
                    "partners_by_date_report",
                    partner.partner_daily_report(reports),
                    partner.typed_partner_cells(self._today(t.partner_reports, "delivery_date")).select("report_date"),
                    "report_date",
                ),
            ]
        )
        run_together([self._refresh_users, lambda: self._refresh_devices(installs)])

    def _refresh_users(self) -> None:
        """Recompute the players who logged in or paid in the window, or whose registry row is of the day."""
        games, spec = self.tables.games, config.MARTS["dim_user"]
        facts = {
            name: read_or_empty(self.spark, self.wh.path(name), rows.schema)
            for name, rows in (
                ("fact_login", marts.fact_login(self.tables.login_log)),
                ("fact_transaction", marts.fact_transaction(self.tables.topups)),
            )
        }
        app_registry, web_registry = self._registry("registry"), self._registry("web_registry")
        player = ["account_id", "game_code"]
        start = window_start(self.day, self.window)
        active = (
            facts["fact_login"].filter(F.col("login_date") >= start).select(*player)
            .unionByName(facts["fact_transaction"].filter(F.col("topup_date") >= start).select(*player))
            .unionByName(self._merged_today(app_registry))
            .unionByName(self._merged_today(web_registry))
            .distinct()
            .checkpoint(eager=True)
        )
        logins, payments = (facts[name].join(active, player, "left_semi") for name in ("fact_login", "fact_transaction"))
        web_codes = [r.game_code for r in marts.is_web_game_codes(games).collect()]
        users = marts.dim_user(logins, payments, app_registry).filter(~F.col("game_code").isin(web_codes))
        users = users.unionByName(marts.dim_user_cross_platform(logins, payments, app_registry, web_registry, games))
        path = self.wh.path("dim_user")
        rows = with_key_bucket(users, spec.bucket_by, bucket_digits(self.spark, path))
        keyed_upsert(self.spark, path, rows, spec.key, spec.partition_by)
        split_buckets(self.spark, path, spec.bucket_by, spec.partition_by)

    def _merged_today(self, players: DataFrame) -> DataFrame:
        """Players whose stored registry row is new or was replaced by the day's merge."""
        return self._today(players, registry.LOADED_DAY).select(F.col("user_id").alias("account_id"), "game_code")

    def _refresh_devices(self, installs: DataFrame) -> None:
        """Replace the device rows of players whose registry row or device is of the day's load.

        A registry upgrade can move a player to another device, so all rows of a player go together.
        """
        games, spec, path = self.tables.games, config.MARTS["fact_device"], self.wh.path("fact_device")
        app_registry, web_registry = self._registry("registry"), self._registry("web_registry")
        player, device = ["account_id", "game_code"], ["game_code", "install_id"]
        installed = self._today(installs, "export_date").select(*device).distinct()
        moved = (
            self._merged_today(app_registry)
            .unionByName(self._merged_today(web_registry))
            .unionByName(app_registry.join(installed, device, "left_semi").select(F.col("user_id").alias("account_id"), "game_code"))
            .distinct()
        )
        moved = with_key_bucket(moved, spec.bucket_by, bucket_digits(self.spark, path)).checkpoint(eager=True)
        users = moved.select(F.col("account_id").alias("user_id"), "game_code")
        app_registry = app_registry.join(users, ["user_id", "game_code"], "left_semi")
        web_registry = web_registry.join(users, ["user_id", "game_code"], "left_semi")
        devices = marts.fact_device(installs.join(app_registry.select(*device), device, "left_semi"), app_registry)
        web_codes = [r.game_code for r in marts.is_web_game_codes(games).collect()]
        rows = devices.filter(~F.col("game_code").isin(web_codes)).unionByName(
            marts.fact_device_cross_platform(devices, web_registry, games)
        )
        rows = rows.join(moved, player).select(*marts.FACT_DEVICE_COLUMNS, KEY_BUCKET).checkpoint(eager=True)
        replace_rows(self.spark, path, rows, moved, player, spec.partition_by)
        split_buckets(self.spark, path, spec.bucket_by, spec.partition_by)


def run_day(spark: SparkSession, tables: Tables, wh: Warehouse, day: date, first: date | None = None) -> None:
    """Run day D: check the configuration, land, stage, merge registries, refresh the marts.

    ``first`` catches up all days from then to D in one run, which leaves the same
    tables as running them one by one.
    """
    run = DailyRun(spark, tables, wh, day, first)
    run.land()
    run.stage()
    run.refresh()


def data_days(tables: Tables) -> list[date]:
    """Every day on which any source has rows, ascending."""
    days = (
        tables.inapp_events.select(F.col("export_date").alias("d"))
        .unionByName(tables.app_installs.select(F.col("export_date").alias("d")))
        .unionByName(tables.web_events.select(F.col("dt").alias("d")))
        .unionByName(tables.partner_reports.select(F.col("delivery_date").alias("d")))
        .unionByName(tables.cohort_exports.select(F.col("export_date").alias("d")))
        .unionByName(tables.login_log.select(F.to_date("LoginDate").alias("d")))
        .unionByName(tables.topups.select(F.to_date("TopupDate").alias("d")))
        .distinct()
        .orderBy("d")
    )
    return [r.d for r in days.collect() if r.d is not None]


def mart_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rows per (mart, game) of the stored marts."""
    out = spark.createDataFrame([], "mart string, game_code string, rows long")
    for name in config.MARTS:
        stored = read_table(spark, wh.path(name))
        if stored is not None:
            counts = stored.groupBy("game_code").agg(F.count(F.lit(1)).alias("rows"))
            out = out.unionByName(counts.withColumn("mart", F.lit(name)))
    return out


def daily_run_from_tables(spark: SparkSession, tables_dir: str, single_days: int = 1) -> DataFrame:
    """Fill a fresh warehouse with every day of the data; count mart rows.

    History is caught up in one run. The last ``single_days`` days then run one by
    one on top of it, as a scheduler would.
    """
    tables = Tables(spark, tables_dir)
    wh = Warehouse(new_run_path(spark, "warehouse"))
    days = data_days(tables)
    history, recent = days[: max(0, len(days) - single_days)], days[max(0, len(days) - single_days) :]
    if history:
        run_day(spark, tables, wh, history[-1], history[0])
    for day in recent:
        run_day(spark, tables, wh, day)
    return mart_row_counts(spark, wh)
