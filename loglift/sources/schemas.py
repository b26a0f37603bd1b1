"""Declared read schemas of the raw feeds.

Declaring the schema avoids the extra full pass that JSON inference costs, keeps
a field that is absent from a whole day as NULL instead of failing analysis, and
lets a feed's shape be checked.  Keys match case-sensitively, so odd spellings
of the sources (``auciliary``, ``iP``) are part of the feeds' definition.  The day-folder
logs carry ``landing_day`` (the folder a line was read from) and the permissive
reader's ``_corrupt_record`` column.
"""

from __future__ import annotations

SCENE_LOG_DDL = (
    "landing_day STRING, event_name STRING, event_created_at BIGINT, tracking_id STRING, "
    "event_payload STRUCT<userInfo: STRUCT<id: BIGINT, name: STRING, rank_lev: BIGINT, accLoginTime: BIGINT>>, "
    "_corrupt_record STRING"
)

SESSION_LOG_DDL = (
    "landing_day STRING, eventName STRING, eventCreatedAt BIGINT, trackingId STRING, "
    "eventPayload STRUCT<simple: STRUCT<uid: BIGINT, level: BIGINT, loginTime: BIGINT>>, "
    "_corrupt_record STRING"
)

GAMEPLAY_LOG_DDL = (
    "landing_day STRING, eventName STRING, eventCreatedAt BIGINT, trackingId STRING, "
    "eventPayload STRUCT<login: STRUCT<uid: BIGINT>, check: STRUCT<mapId: BIGINT, checkId: BIGINT>, "
    "battle: STRUCT<battleTime: BIGINT, onlineTime: BIGINT, isFirst: BOOLEAN, battleResult: STRING>, "
    "attribute: STRUCT<core: BIGINT, attack: BIGINT, defense: BIGINT, auciliary: BIGINT>, "
    "deaths: STRUCT<deathsCount: BIGINT>>, "
    "_corrupt_record STRING"
)

ACCOUNT_LOG_DDL = (
    "timestamp BIGINT, id STRING, servername STRING, userid STRING, username STRING, starttime BIGINT, "
    "endtime BIGINT, ip STRING, accountdbid BIGINT, province STRING, city STRING, ipint STRING, "
    "machinecode STRING, gameuserid STRING"
)

# The union of the four record payloads of the name/value feed.
RECORD_VALUE_DDL = (
    "STRUCT<accountID: STRING, actType: BIGINT, appKey: STRING, appVer: STRING, bugSteps: BIGINT, "
    "buildingID: BIGINT, buyLives: BIGINT, channelCode: STRING, createTime: BIGINT, deviceID: STRING, "
    "deviceModel: STRING, deviceVer: STRING, eventCnt: BIGINT, eventID: BIGINT, eventValue: STRING, "
    "failLevel: BIGINT, getCoins: BIGINT, iP: STRING, itemCnt: BIGINT, itemType: STRING, levelNum: BIGINT, "
    "moneyType: STRING, netMode: STRING, number: BIGINT, platform: STRING, playerID: BIGINT, plotID: BIGINT, "
    "price: BIGINT, quitLevel: BIGINT, screenX: BIGINT, screenY: BIGINT, serverID: BIGINT, sessionID: STRING, "
    "statTime: BIGINT, surplusSteps: BIGINT, triggerTime: BIGINT, type: BIGINT, useBoosterBig: BIGINT, "
    "useBoosterBomb: BIGINT, useBoosterSmall: BIGINT, usePrePropColorBomb: BIGINT, usePrePropLuck: BIGINT, "
    "usePrePropPlane: BIGINT, userID: BIGINT, winLevel: BIGINT>"
)

RECORD_FEED_DDL = f"landing_year STRING, name STRING, value {RECORD_VALUE_DDL}, _corrupt_record STRING"

# One decoded record of the name/value feed (what a landed text line holds).
RECORD_DDL = f"name STRING, value {RECORD_VALUE_DDL}"

RECORD_LINES_DDL = "line STRING"

# The columns a message-broker source yields.
TOPIC_MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT"
)

# One scene log line as carried in a topic message (no landing folder, no corrupt column).
SCENE_LINE_DDL = (
    "event_name STRING, event_created_at BIGINT, tracking_id STRING, "
    "event_payload STRUCT<userInfo: STRUCT<id: BIGINT, name: STRING, rank_lev: BIGINT, accLoginTime: BIGINT>>"
)

FEED_DDL = {
    "scene_log": SCENE_LOG_DDL,
    "session_log": SESSION_LOG_DDL,
    "gameplay_log": GAMEPLAY_LOG_DDL,
    "account_log": ACCOUNT_LOG_DDL,
    "record_feed": RECORD_FEED_DDL,
    "record_lines": RECORD_LINES_DDL,
    "topic_messages": TOPIC_MESSAGE_DDL,
}

