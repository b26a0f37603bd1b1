"""Match-3 record loads: the mixed name/value feed into four detail tables.

Each record type has its own table, partitioned by the date of its own time
field, created or wholly replaced on each run.  ``record_feed_tables`` writes
all four from one scan; ``escaped_record_tables`` does the same for records
landed as escaped JSON text lines, and keeps lines that do not decode, with
their raw text, in a reject table instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.jobs.loads import feed_path, load, load_routed, read_back, show_preview, write_spec_rows
from loglift.plans.route import Routed
from loglift.plans.spec import TableSpec, apply_spec
from loglift.plans.specs import CUSTOM_EVENTS, DEVICE_LOGINS, ITEM_PURCHASES, LEVEL_PROGRESS, RECORD_SPECS
from loglift.plans.workspace import scratch_table
from loglift.sinks.tables import replace_table
from loglift.sources.files import parse_escaped_lines, read_landed
from loglift.sources.schemas import RECORD_DDL

TABLE_NAMES = {"level_progress": "bur_point_record", "custom_events": "custom_report",
               "device_logins": "login_record", "item_purchases": "consume_report"}


def _record_sql(spec: TableSpec, time_field: str) -> str:
    cols = []
    for c in spec.columns:
        if isinstance(c.source, str):
            cols.append(f'value."{c.source.split(".", 1)[1]}" AS "{c.name}"')
        else:
            fmt = "%Y-%m-%d" if c.name.endswith("Date") else "%Y-%m-%d %H:%M:%S"
            cols.append(f"CASE WHEN value.{time_field} BETWEEN -62135596800 AND 253402300799 THEN "
                        f"strftime(make_timestamp(value.{time_field} * 1000000), '{fmt}') END AS \"{c.name}\"")
    return f"SELECT {', '.join(cols)} FROM record_feed WHERE name = '{spec.tag_value}'"


# Equivalent SQL of each detail table's rows (DuckDB dialect), built from the specs' column lists.
LEVEL_PROGRESS_SQL = _record_sql(LEVEL_PROGRESS, "triggerTime")
CUSTOM_EVENTS_SQL = _record_sql(CUSTOM_EVENTS, "createTime")
DEVICE_LOGINS_SQL = _record_sql(DEVICE_LOGINS, "createTime")
ITEM_PURCHASES_SQL = _record_sql(ITEM_PURCHASES, "statTime")

# Equivalent SQL of the rows written per record table.
RECORD_FEED_TABLES_SQL = """
SELECT CASE name WHEN 'BurPointRecord' THEN 'level_progress' WHEN 'CustomReport' THEN 'custom_events'
                 WHEN 'LoginRecord' THEN 'device_logins' WHEN 'ComsumeReport' THEN 'item_purchases' END AS target,
       count(*) AS rows
FROM record_feed
WHERE name IN ('BurPointRecord', 'CustomReport', 'LoginRecord', 'ComsumeReport')
GROUP BY 1
"""


def _single(spark: SparkSession, root: str, spec: TableSpec, table: str | None, preview_rows: int = 0):
    raw = read_landed(spark, feed_path(root, "record_feed"))
    if preview_rows:
        show_preview(apply_spec(raw, spec), preview_rows)
    target = table or scratch_table(TABLE_NAMES[spec.name])
    load(raw, spec, target, mode="replace")
    return read_back(spark, target, spec)


def level_progress(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Level attempts into the level table (replaced), after a 10-row preview."""
    return _single(spark, root, LEVEL_PROGRESS, table, preview_rows=10)


def custom_events(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Custom report records into the custom report table (replaced)."""
    return _single(spark, root, CUSTOM_EVENTS, table)


def device_logins(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Login records with device details into the login record table (replaced)."""
    return _single(spark, root, DEVICE_LOGINS, table)


def item_purchases(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Item purchase records into the consume table (replaced)."""
    return _single(spark, root, ITEM_PURCHASES, table)


def _scratch_tables() -> dict[str, str]:
    return {name: scratch_table(t) for name, t in TABLE_NAMES.items()}


def record_feed_tables(spark: SparkSession, root: str, tables: dict[str, str] | None = None) -> DataFrame:
    """All four record tables from one scan of the feed; returns rows written per target."""
    raw = read_landed(spark, feed_path(root, "record_feed"))
    return load_routed(raw, RECORD_SPECS, tables or _scratch_tables(), mode="replace")


def decoded_records(lines: DataFrame, column: str = "line") -> DataFrame:
    """Landed text lines decoded into records; adds ``_raw_line`` and ``_rejected``."""
    return parse_escaped_lines(lines, column, RECORD_DDL, keep_rejected=True)


def escaped_record_tables(spark: SparkSession, root: str, tables: dict[str, str] | None = None,
                          reject_table: str | None = None) -> DataFrame:
    """Route escaped text lines into the four record tables; returns lines per target.

    Targets are the four tables, ``other`` (decoded, no table takes its name)
    and ``rejected`` (not one JSON object); the counts add up to the lines read.
    """
    tables = tables or _scratch_tables()
    reject_table = reject_table or scratch_table("record_line_rejects")
    records = decoded_records(read_landed(spark, feed_path(root, "record_lines")))
    target = F.when(F.col("_rejected"), F.lit("rejected"))
    for spec in RECORD_SPECS:
        target = target.when(F.col("name") == spec.tag_value, F.lit(spec.name))
    # One decoding pass; the cache holds only the projected table columns, a routing label, and the
    # raw text of rejected lines.
    routed = Routed(records, RECORD_SPECS, keep_all=True,
                    extra=[target.otherwise(F.lit("other")).alias("__target"),
                           F.when(F.col("_rejected"), F.col("_raw_line")).alias("raw_text")])
    try:
        for spec in RECORD_SPECS:
            write_spec_rows(routed.table(spec.name), spec, tables[spec.name], mode="replace")
        replace_table(routed.wide.where(F.col("__target") == "rejected").select("raw_text"), reject_table)
        counts = dict(map(tuple, routed.wide.groupBy("__target").agg(F.count(F.lit(1))).collect()))
    finally:
        routed.release()
    return spark.createDataFrame([(target, counts.get(target, 0)) for target in (*TABLE_NAMES, "other", "rejected")],
                                 "target string, rows bigint")


# Equivalent SQL of the lines per target of the escaped-line routing (DuckDB dialect).
ESCAPED_RECORD_TABLES_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS tr FROM record_lines),
d AS (SELECT CASE WHEN starts_with(tr, '"')
                  THEN try(json_extract_string('"' || regexp_replace(regexp_replace(tr, '^"+', ''), '"$', '') || '"', '$'))
                  ELSE tr END AS j FROM t),
k AS (SELECT j, (CASE WHEN json_valid(j) THEN json_type(j) END) = 'OBJECT' AS ok FROM d)
SELECT CASE WHEN ok IS NOT TRUE THEN 'rejected'
            WHEN json_extract_string(j, '$.name') = 'BurPointRecord' THEN 'level_progress'
            WHEN json_extract_string(j, '$.name') = 'CustomReport' THEN 'custom_events'
            WHEN json_extract_string(j, '$.name') = 'LoginRecord' THEN 'device_logins'
            WHEN json_extract_string(j, '$.name') = 'ComsumeReport' THEN 'item_purchases'
            ELSE 'other' END AS target,
       count(*) AS rows
FROM k GROUP BY 1
"""
