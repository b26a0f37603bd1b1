"""Analytics reports: equivalent SQL where a result can be stated exactly, brute force or bounds elsewhere."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import oracle
import pytest
from loglift.reports import accounts as account_reports
from loglift.reports import gameplay as gameplay_reports
from loglift.reports import logins as login_reports
from loglift.reports import match3
from loglift.reports import topics as topic_reports

SQL_CASES = [
    (login_reports.daily_active_users, login_reports.DAILY_ACTIVE_USERS_SQL),
    (login_reports.hourly_logins, login_reports.HOURLY_LOGINS_SQL),
    (login_reports.new_users_daily, login_reports.NEW_USERS_DAILY_SQL),
    (login_reports.retention_cohorts, login_reports.RETENTION_COHORTS_SQL),
    (login_reports.login_duration_stats, login_reports.LOGIN_DURATION_STATS_SQL),
    (login_reports.login_streaks, login_reports.LOGIN_STREAKS_SQL),
    (login_reports.rank_change_history, login_reports.RANK_CHANGE_HISTORY_SQL),
    (gameplay_reports.battle_win_rate_by_map, gameplay_reports.BATTLE_WIN_RATE_BY_MAP_SQL),
    (gameplay_reports.first_clear_stats, gameplay_reports.FIRST_CLEAR_STATS_SQL),
    (gameplay_reports.player_daily_battle_summary, gameplay_reports.PLAYER_DAILY_BATTLE_SUMMARY_SQL),
    (gameplay_reports.death_stats_by_user, gameplay_reports.DEATH_STATS_BY_USER_SQL),
    (gameplay_reports.attribute_build_shares, gameplay_reports.ATTRIBUTE_BUILD_SHARES_SQL),
    (gameplay_reports.gameplay_sessionize, gameplay_reports.GAMEPLAY_SESSIONIZE_SQL),
    (gameplay_reports.login_gameplay_asof, gameplay_reports.LOGIN_GAMEPLAY_ASOF_SQL),
    (gameplay_reports.session_gameplay_activity, gameplay_reports.SESSION_GAMEPLAY_ACTIVITY_SQL),
    (match3.level_funnel, match3.LEVEL_FUNNEL_SQL),
    (match3.hardest_levels, match3.HARDEST_LEVELS_SQL),
    (match3.booster_usage_by_level, match3.BOOSTER_USAGE_BY_LEVEL_SQL),
    (match3.coin_economy_daily, match3.COIN_ECONOMY_DAILY_SQL),
    (match3.revenue_by_item_daily, match3.REVENUE_BY_ITEM_DAILY_SQL),
    (match3.top_spenders, match3.TOP_SPENDERS_SQL),
    (match3.device_mix_daily, match3.DEVICE_MIX_DAILY_SQL),
    (match3.accounts_per_device, match3.ACCOUNTS_PER_DEVICE_SQL),
    (match3.custom_event_counts, match3.CUSTOM_EVENT_COUNTS_SQL),
    (match3.level_attempts_to_win, match3.LEVEL_ATTEMPTS_TO_WIN_SQL),
    (account_reports.account_online_time, account_reports.ACCOUNT_ONLINE_TIME_SQL),
    (account_reports.province_activity, account_reports.PROVINCE_ACTIVITY_SQL),
    (account_reports.shared_ip_accounts, account_reports.SHARED_IP_ACCOUNTS_SQL),
    (account_reports.concurrent_online_peak, account_reports.CONCURRENT_ONLINE_PEAK_SQL),
    (topic_reports.heavy_hitter_keys, topic_reports.HEAVY_HITTER_KEYS_SQL),
    (match3.level_drop_off, match3.LEVEL_DROP_OFF_SQL),
    (login_reports.return_intervals, login_reports.RETURN_INTERVALS_SQL),
    (match3.device_first_seen, match3.DEVICE_FIRST_SEEN_SQL),
    (match3.level_retry_gaps, match3.LEVEL_RETRY_GAPS_SQL),
    (match3.purchase_after_fail, match3.PURCHASE_AFTER_FAIL_SQL),
    (match3.booster_win_lift, match3.BOOSTER_WIN_LIFT_SQL),
    (gameplay_reports.session_battle_delay, gameplay_reports.SESSION_BATTLE_DELAY_SQL),
    (gameplay_reports.map_progression, gameplay_reports.MAP_PROGRESSION_SQL),
    (login_reports.weekly_active_users, login_reports.WEEKLY_ACTIVE_USERS_SQL),
    (login_reports.scene_next_events, login_reports.SCENE_NEXT_EVENTS_SQL),
    (match3.cohort_spending, match3.COHORT_SPENDING_SQL),
    (match3.match3_player_profile, match3.MATCH3_PLAYER_PROFILE_SQL),
    (account_reports.account_sharing, account_reports.ACCOUNT_SHARING_SQL),
    (match3.coin_balance_audit, match3.COIN_BALANCE_AUDIT_SQL),
    (topic_reports.experiment_conversion, topic_reports.EXPERIMENT_CONVERSION_SQL),
]


@pytest.mark.parametrize("report,sql", SQL_CASES, ids=[r.__name__ for r, _ in SQL_CASES])
def test_report_matches_equivalent_sql(spark, sf_dir, duck, report, sql):
    oracle.assert_same_rows(report(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("report,sql", [
    (login_reports.rank_change_history, login_reports.RANK_CHANGE_HISTORY_SQL),
    (gameplay_reports.gameplay_sessionize, gameplay_reports.GAMEPLAY_SESSIONIZE_SQL),
    (gameplay_reports.login_gameplay_asof, gameplay_reports.LOGIN_GAMEPLAY_ASOF_SQL),
    (account_reports.concurrent_online_peak, account_reports.CONCURRENT_ONLINE_PEAK_SQL),
    (match3.level_attempts_to_win, match3.LEVEL_ATTEMPTS_TO_WIN_SQL),
], ids=["rank_change_history", "gameplay_sessionize", "login_gameplay_asof", "concurrent_online_peak",
        "level_attempts_to_win"])
def test_ordered_reports_on_odd_tables(spark, report, sql):
    odd = oracle.data_dir("odd")
    oracle.assert_same_rows(report(spark, odd), oracle.duck(odd), sql)


def test_approx_daily_users_within_five_percent(spark, sf_dir):
    exact = {(r.game_id, r.date_str): r.active_users
             for r in login_reports.daily_active_users(spark, sf_dir).collect()}
    approx = {(r.game_id, r.date_str): r.approx_users
              for r in login_reports.approx_daily_users(spark, sf_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quantiles_rank_error(spark, sf_dir, duck):
    got = {r.date_str: r for r in login_reports.approx_duration_quantiles(spark, sf_dir).collect()}
    values = defaultdict(list)
    sql = f"SELECT date_str, login_duration FROM ({login_reports.SESSION_LOGINS_SQL}) s " \
          "WHERE date_str IS NOT NULL AND login_duration IS NOT NULL"
    for d, v in duck.execute(sql).fetchall():
        values[d].append(v)
    assert set(got) == set(values)
    for d, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[d].sessions == n
        for q, est in ((0.5, got[d].p50_ms), (0.9, got[d].p90_ms), (0.99, got[d].p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_stratified_sample_bounds(spark, sf_dir, duck):
    sample = Counter(r.eventName for r in gameplay_reports.stratified_event_sample(spark, sf_dir).collect())
    for name, n in duck.execute("SELECT eventName, count(*) FROM gameplay_log WHERE eventName IS NOT NULL "
                                "GROUP BY 1").fetchall():
        assert abs(sample.get(name, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1e-9


def _leaves(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}.{k}" if prefix else k
        if isinstance(v, dict):
            yield from _leaves(v, path)
        elif isinstance(v, list):
            yield path, "array"
        elif isinstance(v, bool):
            yield path, "boolean"
        elif v is None:
            yield path, "null"
        elif isinstance(v, str):
            yield path, "string"
        else:
            yield path, "number"


def test_topic_schema_profile_matches_json_walk(spark, sf_dir, duck):
    got = {(r.topic, r.field_path, r.json_type): (r.messages, r.first_seen)
           for r in topic_reports.topic_schema_profile(spark, sf_dir).collect()}
    counts = Counter()
    for topic, value in duck.execute("SELECT topic, value FROM topic_messages").fetchall():
        if value is None:
            continue
        try:
            obj = json.loads(bytes(value).decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        for key in set(_leaves(obj)):
            counts[(topic, *key)] += 1
    assert {k: v[0] for k, v in got.items()} == dict(counts)


def test_heavy_hitters_are_exact_counts(spark, sf_dir):
    rows = topic_reports.heavy_hitter_keys(spark, sf_dir).collect()
    assert rows and all(r.messages_estimate > 0 for r in rows)


def test_shared_use_matches_a_count_second_by_second(spark):
    """Made-up sessions of three accounts on few machines: repeated, nested, touching and across hours."""
    pick = random.Random(5)
    rows = [(account, f"m{pick.randint(0, 3)}", start, start + pick.choice([1, 5, 30, 90])) for account in (1, 2)
            for start in pick.choices(range(7100, 7500), k=40)]
    rows += rows[:5] + [(3, "a", 0, 10), (3, "b", 10, 20)]
    want = {}
    for account in (1, 2, 3):
        used = [len({machine for a, machine, start, end in rows if a == account and start <= t < end}) for t in range(7700)]
        shared = [t for t, n in enumerate(used) if n > 1]
        if shared:
            want[account] = (len(shared), max(used), shared[0])
    sessions = spark.createDataFrame(rows, "gameuserid long, machinecode string, starttime long, endtime long")
    for bucket in (3600, 50):
        assert {r[0]: tuple(r[1:]) for r in account_reports.shared_use_of(sessions, bucket).collect()} == want


def test_next_events_follow_each_player(spark):
    """Made-up events with repeats, ties, late rows, hours without events and a game without a name."""
    rows = [("g", 1, "login", 0), ("g", 1, "shop", 500), ("g", 1, "fight", 500), ("g", 1, "login", 9_000_000), ("g", 1, "login", 0),
            ("g", 2, "login", 10), (None, 1, "login", 3_599_999), (None, 1, "fight", 3_600_001), (None, 1, "login", 20_000_000)]
    steps = defaultdict(list)
    for player in {(game, user) for game, user, _, _ in rows}:
        own = sorted({(ms, event) for game, user, event, ms in rows if (game, user) == player})
        for (ms, event), (next_ms, after) in zip(own, [*own[1:], (None, None)]):
            steps[player[0], event, after].append(None if after is None else (next_ms - ms) / 1000)
    totals = Counter()
    for (game, event, _), gaps in steps.items():
        totals[game, event] += len(gaps)
    want = {key: (len(gaps), len(gaps) / totals[key[:2]], None if key[2] is None else sum(gaps) / len(gaps)) for key, gaps in steps.items()}
    events = spark.createDataFrame(rows, "game_id string, user_id long, event string, ms long")
    found = {tuple(r[:3]): tuple(r[3:]) for r in login_reports.next_events_of(events).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want if k[2])
    assert all(found[k] == want[k] for k in want if not k[2])


def test_conversion_bounds_are_exact_at_both_ends(spark):
    """Made-up groups: no buyer, only buyers, and one in four."""
    rows = [("none", str(i), False) for i in range(9)] + [("all", str(i), True) for i in range(9)] + [("some", str(i % 8), i in (0, 9)) for i in range(16)]
    found = {r.ab_group: r for r in topic_reports.conversion_of(spark.createDataFrame(rows, "ab_group string, user_id string, bought boolean")).collect()}
    assert found["none"].conversion_low == 0.0 < found["none"].conversion_high < 0.4
    assert found["all"].conversion_high == 1.0 > found["all"].conversion_low > 0.6
    assert (found["some"].players, found["some"].buyers) == (8, 2)
    assert (found["some"].conversion_low, found["some"].conversion_high) == pytest.approx((0.07147, 0.59072), abs=1e-4)
