"""SQL functions callable by name from queries over any table.

They are SQL-bodied temporary functions, so Catalyst inlines them into the plan like any
built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from loglens.functions.jsontext import RATING_KEYS
from loglens.functions.phone import DEFAULT_PROVINCE, PROVINCE_BY_PREFIX


def _province_case(arg: str) -> str:
    whens = " ".join(f"WHEN substring({arg}, 1, 3) = '{p}' THEN '{v}'" for p, v in PROVINCE_BY_PREFIX.items())
    return f"CASE WHEN {arg} IS NULL THEN NULL {whens} ELSE '{DEFAULT_PROVINCE}' END"


def _rating_line(arg: str) -> str:
    keys = ", ".join(f"'{k}'" for k in RATING_KEYS)
    schema = ", ".join(f"`{k}` string" for k in RATING_KEYS)
    fields = ", ".join(f"coalesce(from_json({arg}, '{schema}').`{k}`, 'null')" for k in RATING_KEYS)
    good = f"json_object_keys({arg}) IS NOT NULL AND forall(json_object_keys({arg}), k -> array_contains(array({keys}), k))"
    return f"CASE WHEN {good} THEN concat_ws('\\t', {fields}) ELSE '' END"


FUNCTIONS = {
    "to_lower_case": ("s STRING", "STRING", "lower(s)"),
    "to_province": ("phone STRING", "STRING", _province_case("phone")),
    "parse_rating": ("line STRING", "STRING", _rating_line("line")),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Creates (or replaces) the temporary SQL functions; returns their names."""
    for name, (args, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
