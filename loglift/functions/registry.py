"""Register the decoders as SQL functions, so SQL users can call them by name.

The functions are SQL-bodied temporary functions: Catalyst inlines their bodies,
so a call costs the same as writing the expression out and stays in codegen.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameter list, return type, body)
SQL_FUNCTIONS = {
    "packed_date": (
        "stamp STRING", "STRING",
        "CASE WHEN length(stamp) >= 8 THEN concat(substr(stamp, 1, 4), '-', substr(stamp, 5, 2), '-', "
        "substr(stamp, 7, 2)) END",
    ),
    "packed_time": (
        "stamp STRING", "STRING",
        "CASE WHEN stamp IS NULL THEN NULL WHEN length(stamp) >= 14 THEN concat(substr(stamp, 1, 4), '-', "
        "substr(stamp, 5, 2), '-', substr(stamp, 7, 2), ' ', substr(stamp, 9, 2), ':', substr(stamp, 11, 2), "
        "':', substr(stamp, 13, 2)) ELSE '' END",
    ),
    "lenient_long": (
        "txt STRING", "BIGINT",
        "CASE WHEN trim(txt) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)\\\\z' THEN "
        "try_cast(concat(regexp_extract(trim(txt), '^([+-]?)', 1), "
        "CASE WHEN regexp_extract(trim(txt), '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        "ELSE regexp_extract(trim(txt), '^[+-]?([0-9]*)', 1) END) AS BIGINT) END",
    ),
    "epoch_ms_time": (
        "ms BIGINT", "STRING",
        "CASE WHEN (ms - ms % 1000) div 1000 BETWEEN -62135596800 AND 253402300799 THEN "
        "CAST(timestampadd(SECOND, (ms - ms % 1000) div 1000, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS STRING) END",
    ),
    "epoch_s_time": (
        "s BIGINT", "STRING",
        "CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN "
        "CAST(timestampadd(SECOND, s, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS STRING) END",
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the temporary SQL functions; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
