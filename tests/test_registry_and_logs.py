"""Scheduler registry and cleanup-log parsing on hand-written input (made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from sweepkit.jobs import manual
from sweepkit.operators import registry

# A made-up registry: DST switch on 2025-03-30, a false schedule, an empty hook,
# a missing interval, mixed arguments and a version key.
REGISTRY = {
    "1743296399": {"old_sync": {"k1": {"schedule": "daily", "args": [], "interval": 86400}}},
    "1743296400": {"old_sync": {"k2": {"schedule": "", "args": [1, "a b"]}},
                   "wp_version_check": {"k3": {"schedule": "hourly", "args": [], "interval": 3600}}},
    "1751414400": {"": {"k4": {"schedule": False, "args": []}},
                   "mailer_queue_run": {"k5": {"schedule": "weekly", "args": [], "interval": 604800}},
                   "Mailer_Queue_Run": {"k6": {"schedule": "every_ten_minutes", "args": [{"x": 1}],
                                               "interval": 600},
                                        "k7": {"args": [2]}}},
    "0": {"zero_hook": {"k8": {"schedule": None, "args": []}}},
    "version": 2,
}


def flat_by_python(reg):
    out = []
    for t, hooks in reg.items():
        if not t.isdigit():
            continue
        for hook, evs in hooks.items():
            for key, ev in evs.items():
                s = ev.get("schedule")
                out.append((int(t), hook, key, s if isinstance(s, str) else None, ev.get("interval"),
                            json.dumps(ev.get("args", []), separators=(",", ":"))))
    return sorted(out)


def options_with(reg_text):
    return [(1, "siteurl", "https://example.test", "yes"), (2, "cron", reg_text, "yes")]


def test_flatten_matches_python(spark, site_dir):
    d = site_dir({"site_options": options_with(json.dumps(REGISTRY))})
    got = sorted(tuple(r) for r in manual.cron_flatten(spark, d).collect())
    assert got == flat_by_python(REGISTRY)


def test_flatten_rejects_non_object(spark, site_dir):
    d = site_dir({"site_options": options_with("[1, 2]")})
    with pytest.raises(Exception, match="not a JSON object"):
        manual.cron_flatten(spark, d).collect()
    d2 = site_dir({"site_options": options_with("not json")})
    with pytest.raises(Exception, match="not a JSON object"):
        manual.cron_flatten(spark, d2).collect()
    none = site_dir({"site_options": [(1, "siteurl", "x", "yes")]})
    assert manual.cron_flatten(spark, none).count() == 0


def test_orphans_local_time_and_recurrence(spark, site_dir):
    d = site_dir({"site_options": options_with(json.dumps(REGISTRY))})
    got = {(r["hook"], r["event_key"]): (r["next_run"], r["recurrence"])
           for r in manual.cron_orphans(spark, d).collect()}
    assert got[("old_sync", "k1")] == ("30/03/2025 at 01:59", "Every day")
    assert got[("old_sync", "k2")] == ("30/03/2025 at 03:00", "One-time")
    assert got[("", "k4")][1] == "One-time"
    assert got[("Mailer_Queue_Run", "k6")][1] == "every_ten_minutes"
    assert got[("Mailer_Queue_Run", "k7")][1] == "One-time"
    assert ("mailer_queue_run", "k5") not in got and ("wp_version_check", "k3") not in got


def test_delete_events_rewrites_registry(spark, site_dir):
    d = site_dir({"site_options": options_with(json.dumps(REGISTRY))})
    removed = sorted(tuple(r) for r in manual.delete_cron_events(spark, d).collect())
    # Orphan pairs, earliest first: (old_sync, ...399), (old_sync, ...400),
    # (Mailer_Queue_Run, 1751414400); the empty hook and run time 0 are skipped.
    assert removed == [(1743296399, "old_sync", "k1"), (1743296400, "old_sync", "k2"),
                       (1751414400, "Mailer_Queue_Run", "k6"), (1751414400, "Mailer_Queue_Run", "k7")]
    with pytest.raises(PermissionError):
        manual.delete_cron_events(spark, d, confirmed=False)


def test_rebuild_registry_drops_emptied_levels(spark):
    opts = spark.createDataFrame(options_with(json.dumps(REGISTRY)),
                                 "option_id bigint, option_name string, option_value string, autoload string")
    removed = spark.createDataFrame([(1743296399, "old_sync", "k1"), (1751414400, "", "k4")],
                                    "run_at bigint, hook string, event_key string")
    new = json.loads(registry.rebuild_registry(opts, removed).first()["option_value"])
    want = json.loads(json.dumps(REGISTRY))
    del want["1743296399"]
    del want["1751414400"][""]
    assert new == want


LINES = [
    ("cleanup-log.txt", "[2025-06-01 10:00:00] AUTO | Weekly database pass | 12 deleted"),
    ("cleanup-log.txt", "[2025-06-01 10:00:00] AUTO | Weekly database pass | 12 deleted"),
    ("cleanup-log.txt", "[2025-06-02 11:00:00] MANUAL | Attributes: manual removal | 5 deleted | 7 remaining"),
    ("cleanup-log.txt", "[2025-06-03 12:00:00] AUTO | mystery_rule | 3 deleted | site:Demo Shop"),
    ("cleanup-log.txt", "[2025-06-03 12:00:01] DETAIL | color: 4 | Größe: 1"),
    ("cleanup-log.txt", "[2025-06-04 00:00:00] AUTO | Monthl"),
    ("cleanup-log.txt", "[2025-02-30 00:00:00] AUTO | Bad date | 1 deleted"),
    ("cleanup-log.txt", ""),
    ("cleanup-log.txt", "[2025-01-05 09:00:00] AUTO | Old entry | 2 deleted"),
    ("cleanup-log-archive-00.txt", "[2024-12-31 23:59:59] MANUAL | Old entry | 9 deleted | 1 remaining | site:X"),
    ("cleanup-log.txt", "[2025-06-05 08:00:00] INFO | unknown kind | 1 deleted"),
]
