"""The scheduled-event registry stored as JSON in the 'cron' option.

Shape: {run time in epoch seconds: {hook: {event key: {schedule, interval, args}}},
"version": 2}. The registry is parsed into Spark's VARIANT type and unnested level by
level (variant objects cast to map<string, variant> and exploded), so hooks and keys
of any name, a `false` schedule and arrays of mixed arguments survive exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepkit.functions.stamps import epoch_to_local_text

REGISTRY_OPTION = "cron"

# Core maintenance hooks that must never be listed as orphans, even when no handler
# is registered at the moment the list is built.
PROTECTED_HOOKS = (
    "delete_expired_transients", "do_pings", "jetpack_clean_nonces",
    "recovery_mode_clean_expired_keys", "wp_delete_temp_updater_backups",
    "wp_https_detection", "wp_privacy_delete_old_export_files",
    "wp_scheduled_auto_draft_delete", "wp_scheduled_delete",
    "wp_site_health_scheduled_check", "wp_update_plugins", "wp_update_themes",
    "wp_update_user_counts", "wp_version_check",
)

# Display names of the built-in recurrences.
SCHEDULE_NAMES = {"hourly": "Every hour", "twicedaily": "Twice a day",
                  "daily": "Every day", "weekly": "Every week"}
ONE_TIME = "One-time"

EVENT_COLUMNS = ["run_at", "hook", "event_key", "schedule", "interval", "args"]


class RegistryError(ValueError):
    """The registry value is not a JSON object."""


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string, variant>")


def registry_value(options: DataFrame, name: str = REGISTRY_OPTION) -> DataFrame:
    """The registry row(s) parsed as VARIANT; fails the job if a value is not an object."""
    v = F.try_parse_json(F.col("option_value"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    checked = F.when(is_obj, v).otherwise(F.raise_error(
        F.lit(f"the '{name}' option value is not a JSON object")).cast("variant"))
    return options.where(F.col("option_name") == name).select(
        "option_id", checked.alias("__reg"))


def flatten_events(options: DataFrame, name: str = REGISTRY_OPTION, keep_raw: bool = False) -> DataFrame:
    """One row per scheduled event: run_at, hook, event_key, schedule, interval, args.

    Top-level keys that are not all digits ('version') are ignored. schedule is NULL
    when false, null or missing, else the string (even ''); interval NULL when missing;
    args is the array as compact JSON ('[]' when absent).
    """
    reg = registry_value(options, name)
    times = reg.select("option_id", F.explode(_as_map(F.col("__reg"))).alias("__rk", "__hooks")) \
        .where(F.col("__rk").rlike("^[0-9]+$"))
    hooks = times.select("option_id", "__rk", F.explode(_as_map(F.col("__hooks"))).alias("hook", "__evs"))
    evs = hooks.select("option_id", "__rk", "hook",
                       F.explode(_as_map(F.col("__evs"))).alias("event_key", "__ev"))
    ev = F.col("__ev")
    sched = F.try_variant_get(ev, "$.schedule", "variant")
    args = F.try_variant_get(ev, "$.args", "variant")
    cols = [F.col("__rk").try_cast("bigint").alias("run_at"), "hook", "event_key",
            F.when(F.schema_of_variant(sched) == "STRING",
                   F.try_variant_get(ev, "$.schedule", "string")).alias("schedule"),
            F.try_variant_get(ev, "$.interval", "bigint").alias("interval"),
            F.coalesce(F.to_json(args), F.lit("[]")).alias("args")]
    if keep_raw:
        cols += ["option_id", "__rk", "__ev"]
    return evs.select(*cols)


def recurrence(schedule: Column, names: Mapping[str, str] = SCHEDULE_NAMES) -> Column:
    out = F.when(schedule.isNull() | (schedule == ""), F.lit(ONE_TIME))
    for k, v in names.items():
        out = out.when(schedule == k, F.lit(v))
    return out.otherwise(schedule)


def unhandled_events(events: DataFrame, handlers: Iterable[str] | DataFrame,
                     tz: str, protected: Sequence[str] = PROTECTED_HOOKS) -> DataFrame:
    """Events whose hook matches no handler and no protected hook (exact, case matters;
    an empty hook is an orphan), with local next_run text and a readable recurrence.

    handlers -- the registered hook names, a list or a DataFrame with column `hook`.
    """
    ev = events.where(~F.col("hook").isin(list(protected)))
    if isinstance(handlers, DataFrame):
        h = handlers.select(F.col("hook").alias("__h")).distinct()
        ev = ev.join(h, ev["hook"] == h["__h"], "left_anti")
    else:
        ev = ev.where(~F.col("hook").isin(list(handlers)))
    return ev.select("hook", "event_key", "run_at",
                     epoch_to_local_text("run_at", tz).alias("next_run"),
                     recurrence(F.col("schedule")).alias("recurrence"), "args")


def select_pairs(orphans: DataFrame, limit: int = 50) -> DataFrame:
    """The `limit` earliest distinct (hook, run_at) pairs (run_at, then hook), without
    pairs whose hook is empty or whose run_at is 0."""
    pairs = orphans.select("hook", "run_at").distinct().orderBy("run_at", "hook").limit(limit)
    return pairs.where((F.col("hook") != "") & (F.col("run_at") != 0))


def events_of_pairs(events: DataFrame, pairs: DataFrame, max_pairs: int = 50) -> DataFrame:
    """Every event (any key, any arguments) of the selected (hook, run_at) pairs.

    The selection is at most `max_pairs` rows, so it is broadcast."""
    p = pairs.select(F.col("hook").alias("__ph"), F.col("run_at").alias("__pr")).distinct()
    cond = (events["hook"] == p["__ph"]) & (events["run_at"] == p["__pr"])
    return events.join(F.broadcast(p), cond, "left_semi")



def rebuild_registry(options: DataFrame, removed: DataFrame, name: str = REGISTRY_OPTION) -> DataFrame:
    """The registry value without the removed (run_at, hook, event_key) events, as JSON.

    Emptied hooks and run times are dropped; other top-level keys stay. Returns one row
    per registry option: option_id, option_value. Variant objects keep their keys
    sorted, so the rebuilt text does not depend on the order events are gathered in.
    The work is bounded by the size of the one option value being rewritten.
    """
    ev = flatten_events(options, name, keep_raw=True)
    r = removed.select(F.col("run_at").alias("__r_at"), F.col("hook").alias("__r_h"),
                       F.col("event_key").alias("__r_k"))
    kept = ev.join(r, (ev["run_at"] == r["__r_at"]) & (ev["hook"] == r["__r_h"]) &
                   (ev["event_key"] == r["__r_k"]), "left_anti")
    by_hook = kept.groupBy("option_id", "__rk", "hook").agg(
        F.to_variant_object(F.map_from_entries(F.collect_list(
            F.struct(F.col("event_key"), F.col("__ev"))))).alias("__v"))
    by_time = by_hook.groupBy("option_id", "__rk").agg(
        F.to_variant_object(F.map_from_entries(F.collect_list(
            F.struct(F.col("hook"), F.col("__v"))))).alias("__v"))
    reg = registry_value(options, name)
    others = reg.select("option_id", F.explode(_as_map(F.col("__reg"))).alias("__rk", "__v")) \
        .where(~F.col("__rk").rlike("^[0-9]+$"))
    top = by_time.unionByName(others).groupBy("option_id").agg(
        F.to_json(F.to_variant_object(F.map_from_entries(F.collect_list(
            F.struct(F.col("__rk"), F.col("__v")))))).alias("option_value"))
    # A registry left with no keys at all is an empty object.
    return reg.select("option_id").join(top, "option_id", "left") \
        .select("option_id", F.coalesce(F.col("option_value"), F.lit("{}")).alias("option_value"))
