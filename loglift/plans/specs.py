"""The table specs of the loading jobs.

Column names, order and spellings (``auciliary``, ``iP``, ``ComsumeReport``) are
part of the target tables' definitions and are kept as the sources use them.  Times
are written as UTC text.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from loglift.functions.casts import lenient_long
from loglift.functions.packed import is_full_stamp, packed_date, packed_time
from loglift.functions.timefmt import elapsed_ms, epoch_date, epoch_time
from loglift.plans.spec import OutputColumn, TableSpec


def copy(name: str, type_: str, path: str) -> OutputColumn:
    return OutputColumn(name, type_, path)


def computed(name: str, type_: str, fn) -> OutputColumn:
    return OutputColumn(name, type_, fn)


LOGIN_COLUMNS = ("game_id", "user_id", "user_name", "rank_level", "login_duration", "time_str", "date_str")

# Login-scene events of the snake_case game log -> login detail table.
SCENE_LOGINS = TableSpec(
    name="scene_logins",
    tag_column="event_name",
    tag_value="MAIN_SCENE",
    columns=(
        copy("game_id", "string", "tracking_id"),
        copy("user_id", "bigint", "event_payload.userInfo.id"),
        copy("user_name", "string", "event_payload.userInfo.name"),
        copy("rank_level", "bigint", "event_payload.userInfo.rank_lev"),
        copy("login_duration", "bigint", "event_payload.userInfo.accLoginTime"),
        computed("time_str", "string", lambda: epoch_time("event_created_at", "ms")),
        computed("date_str", "string", lambda: epoch_date("event_created_at", "ms")),
    ),
    partition_by=("date_str",),
    description="Login-scene events of the snake_case log, dated by event time.",
)

# Session reports of the camelCase log -> the same login table, dated by session start.
SESSION_LOGINS = TableSpec(
    name="session_logins",
    tag_column="eventName",
    tag_value="userinfo",
    columns=(
        copy("game_id", "string", "trackingId"),
        copy("user_id", "bigint", "eventPayload.simple.uid"),
        computed("user_name", "string", lambda: F.lit("NaN")),
        copy("rank_level", "bigint", "eventPayload.simple.level"),
        computed("login_duration", "bigint",
                 lambda: elapsed_ms("eventCreatedAt", "eventPayload.simple.loginTime")),
        computed("time_str", "string", lambda: epoch_time("eventPayload.simple.loginTime", "s")),
        computed("date_str", "string", lambda: epoch_date("eventPayload.simple.loginTime", "s")),
    ),
    partition_by=("date_str",),
    description="Session reports of the camelCase log, dated by session start, with session length in ms.",
)

# Gameplay 'attribute' events -> game-play detail table.
BATTLE_PLAYS = TableSpec(
    name="battle_plays",
    tag_column="eventName",
    tag_value="attribute",
    columns=(
        copy("game_id", "string", "trackingId"),
        copy("user_id", "bigint", "eventPayload.login.uid"),
        copy("map_id", "bigint", "eventPayload.check.mapId"),
        copy("check_id", "bigint", "eventPayload.check.checkId"),
        copy("battle_time", "bigint", "eventPayload.battle.battleTime"),
        copy("online_time", "bigint", "eventPayload.battle.onlineTime"),
        copy("battle_isFirst", "boolean", "eventPayload.battle.isFirst"),
        copy("battle_result", "string", "eventPayload.battle.battleResult"),
        computed("time_str", "string", lambda: epoch_time("eventCreatedAt", "ms")),
        computed("date_str", "string", lambda: epoch_date("eventCreatedAt", "ms")),
    ),
    partition_by=("date_str",),
    description="Map, checkpoint and battle result of gameplay events.",
)

# The same gameplay events -> death detail table.
PLAYER_DEATHS = TableSpec(
    name="player_deaths",
    tag_column="eventName",
    tag_value="attribute",
    columns=(
        copy("game_id", "string", "trackingId"),
        copy("user_id", "bigint", "eventPayload.login.uid"),
        copy("core_points", "bigint", "eventPayload.attribute.core"),
        copy("attack_points", "bigint", "eventPayload.attribute.attack"),
        copy("defense_points", "bigint", "eventPayload.attribute.defense"),
        copy("auciliary_points", "bigint", "eventPayload.attribute.auciliary"),
        copy("deaths_count", "bigint", "eventPayload.deaths.deathsCount"),
        computed("time_str", "string", lambda: epoch_time("eventCreatedAt", "ms")),
        computed("date_str", "string", lambda: epoch_date("eventCreatedAt", "ms")),
    ),
    partition_by=("date_str",),
    description="Stat points and death counts of gameplay events.",
)

ACCOUNT_FIELDS = ("id", "servername", "userid", "username", "starttime", "endtime", "ip", "accountdbid",
                  "province", "city", "ipint", "machinecode", "gameuserid")
ACCOUNT_TYPES = {"id": "string", "servername": "string", "userid": "string", "username": "string",
                 "starttime": "bigint", "endtime": "bigint", "ip": "string", "accountdbid": "bigint",
                 "province": "string", "city": "string", "ipint": "string", "machinecode": "string",
                 "gameuserid": "string"}
# The four id fields that the session load turns into integers.
ACCOUNT_LONG_FIELDS = ("id", "userid", "ipint", "gameuserid")

# Account records, stamp decoded strictly, nothing filtered or cast (a preview load).
ACCOUNT_PREVIEW = TableSpec(
    name="account_preview",
    tag_column=None,
    tag_value=None,
    columns=(
        computed("date", "string", lambda: packed_date("timestamp", on_short="error")),
        computed("time", "string", lambda: packed_time("timestamp", on_short="error")),
        *(copy(f, ACCOUNT_TYPES[f], f) for f in ACCOUNT_FIELDS),
    ),
    partition_by=("date",),
    description="Account records with the packed stamp decoded; a short stamp fails the job.",
)

# Account records with a full stamp, decoded tolerantly, with four ids cast leniently.
ACCOUNT_SESSIONS = TableSpec(
    name="account_sessions",
    tag_column=None,
    tag_value=None,
    extra_filter=lambda: is_full_stamp("timestamp"),
    columns=(
        computed("date", "string", lambda: packed_date("timestamp")),
        computed("time", "string", lambda: packed_time("timestamp", on_short="empty")),
        *(computed(f, "bigint", (lambda f=f: lenient_long(f))) if f in ACCOUNT_LONG_FIELDS
          else copy(f, ACCOUNT_TYPES[f], f) for f in ACCOUNT_FIELDS),
    ),
    partition_by=("date",),
    description="Account session records with full stamps, ids cast to integers.",
)


def _record_spec(name: str, tag: str, time_field: str, date_name: str, time_name: str,
                 fields: list[tuple[str, str]], description: str) -> TableSpec:
    cols = []
    for fname, ftype in fields:
        if fname == date_name:
            cols.append(computed(date_name, "string", (lambda t=time_field: epoch_date(f"value.{t}", "s"))))
        elif fname == time_name:
            cols.append(computed(time_name, "string", (lambda t=time_field: epoch_time(f"value.{t}", "s"))))
        else:
            cols.append(copy(fname, ftype, f"value.{fname}"))
    return TableSpec(name=name, tag_column="name", tag_value=tag, columns=tuple(cols),
                     partition_by=(date_name,), description=description)


B, S = "bigint", "string"

# Match-3 level attempts.
LEVEL_PROGRESS = _record_spec(
    "level_progress", "BurPointRecord", "triggerTime", "triggerDate", "triggerTime",
    [("bugSteps", B), ("triggerDate", S), ("triggerTime", S), ("buildingID", B), ("buyLives", B),
     ("channelCode", S), ("deviceID", S), ("deviceModel", S), ("eventID", B), ("failLevel", B), ("getCoins", B),
     ("levelNum", B), ("platform", S), ("playerID", B), ("plotID", B), ("quitLevel", B), ("surplusSteps", B),
     ("useBoosterBig", B), ("useBoosterBomb", B), ("useBoosterSmall", B), ("usePrePropColorBomb", B),
     ("usePrePropLuck", B), ("usePrePropPlane", B), ("winLevel", B)],
    "Level attempts with level, coin and booster telemetry, by trigger date.",
)

# Custom report records.
CUSTOM_EVENTS = _record_spec(
    "custom_events", "CustomReport", "createTime", "createDate", "createTime",
    [("accountID", S), ("appKey", S), ("channelCode", S), ("createDate", S), ("createTime", S),
     ("deviceID", S), ("deviceModel", S), ("eventCnt", B), ("eventID", B), ("eventValue", S),
     ("platform", S), ("serverID", B), ("userID", B)],
    "Custom report records, by creation date.",
)

# Login records with device and network details.
DEVICE_LOGINS = _record_spec(
    "device_logins", "LoginRecord", "createTime", "createDate", "createTime",
    [("accountID", S), ("appKey", S), ("actType", B), ("appVer", S), ("channelCode", S), ("createDate", S),
     ("createTime", S), ("deviceID", S), ("deviceModel", S), ("deviceVer", S), ("iP", S), ("netMode", S),
     ("platform", S), ("screenX", B), ("screenY", B), ("serverID", B), ("sessionID", S), ("userID", B)],
    "Login records with device and network details, by creation date.",
)

# Item purchases; the feed tags them with a misspelled name.
ITEM_PURCHASES = _record_spec(
    "item_purchases", "ComsumeReport", "statTime", "statDate", "statTime",
    [("accountID", S), ("appKey", S), ("itemCnt", B), ("itemType", S), ("moneyType", S), ("statDate", S),
     ("statTime", S), ("number", B), ("price", B), ("serverID", B), ("type", B), ("userID", B)],
    "Item purchase records, by stat date.",
)

RECORD_SPECS = (LEVEL_PROGRESS, CUSTOM_EVENTS, DEVICE_LOGINS, ITEM_PURCHASES)
GAMEPLAY_SPECS = (BATTLE_PLAYS, PLAYER_DEATHS)

ALL_SPECS = {s.name: s for s in (SCENE_LOGINS, SESSION_LOGINS, BATTLE_PLAYS, PLAYER_DEATHS, ACCOUNT_PREVIEW,
                                 ACCOUNT_SESSIONS, *RECORD_SPECS)}
