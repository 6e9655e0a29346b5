"""Wide-column store jobs over the ``cell_puts`` history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import cells as ops
from loglens.sources.tables import read_table, stored


def store(spark: SparkSession, base: str) -> DataFrame:
    """The store's current cells folded from all recorded puts."""
    return ops.current_cells(read_table(spark, base, "cell_puts"))


def current_cells(spark: SparkSession, base: str) -> DataFrame:
    """Every cell of the store with its newest value and timestamp."""
    return store(spark, base).select(*ops.COLUMNS)


def scan_cells(spark: SparkSession, base: str, start: str = "row-0000000100", stop: str = "row-0000000200") -> DataFrame:
    """Store cells in a row-key range, numbered in byte order of (row, family, qualifier)."""
    return ops.scan_cells(store(spark, base), start, stop)


def select_rows_any(spark: SparkSession, base: str, equals=(("info", "city", "Arvonia"), ("stats", "tag_a", "mi"))) -> DataFrame:
    """Whole rows passing any column-equals-value condition (missing columns pass)."""
    return ops.select_rows_any(store(spark, base), list(equals)).select(*ops.COLUMNS)


# Conditions of the row filter: age above '50' by bytes, tag_b not 'KA', name containing 'ka'.
WHERE_CONDITIONS = (
    ("info", "age", ">", "50"),
    ("stats", "tag_b", "!=", "KA"),
    ("info", "name", "contains", "ka"),
)


def select_rows_where(spark: SparkSession, base: str, conditions=WHERE_CONDITIONS) -> DataFrame:
    """Whole rows passing all comparisons (missing columns pass)."""
    return ops.select_rows(store(spark, base), list(conditions), combine="all").select(*ops.COLUMNS)


def select_qualifiers(spark: SparkSession, base: str, prefixes=("tag_", "click")) -> DataFrame:
    """Cells whose qualifier starts with one of the prefixes."""
    return ops.select_qualifiers(store(spark, base), prefixes).select(*ops.COLUMNS)


def select_row_keys(spark: SparkSession, base: str, pattern: str = "42$") -> DataFrame:
    """All cells of rows whose key matches the regular expression."""
    return ops.select_row_keys(store(spark, base), pattern).select(*ops.COLUMNS)


#: The profile columns of the store: name, family, qualifier and type.
PROFILE_COLUMNS = {
    "name": ("info", "name", "string"), "age": ("info", "age", "bigint"), "city": ("info", "city", "string"),
    "click": ("info", "click", "bigint"), "click_ts": ("info", "click_ts", "bigint"),
    "views": ("stats", "views", "bigint"), "score": ("stats", "score", "bigint"),
    "tag_a": ("stats", "tag_a", "string"), "tag_b": ("stats", "tag_b", "string"), "avatar": ("blob", "avatar", "string"),
}


def store_as_table(spark: SparkSession, base: str, output: str | None = None, columns=None) -> DataFrame:
    """The store as an ordinary typed table, one row per row key; written as Parquet."""
    puts = read_table(spark, base, "cell_puts")
    return stored(ops.cells_as_table(puts, columns or PROFILE_COLUMNS), "store-as-table", output)


# The store: newest put per cell, equal ts broken by the greater value.
STORE_SQL = """
WITH store AS (
  SELECT row_key, family, qualifier, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM cell_puts) WHERE rn = 1
)
"""

CURRENT_CELLS_SQL = STORE_SQL + "SELECT * FROM store"

SCAN_CELLS_SQL = STORE_SQL + """
SELECT *, row_number() OVER (ORDER BY row_key, family, qualifier) AS pos FROM store
WHERE row_key >= 'row-0000000100' AND row_key < 'row-0000000200'
"""

SELECT_ROWS_ANY_SQL = STORE_SQL + """
, rows AS (
  SELECT row_key,
    (NOT bool_or(family = 'info' AND qualifier = 'city') OR bool_or(family = 'info' AND qualifier = 'city' AND value = 'Arvonia'))
    OR (NOT bool_or(family = 'stats' AND qualifier = 'tag_a') OR bool_or(family = 'stats' AND qualifier = 'tag_a' AND value = 'mi')) AS ok
  FROM store GROUP BY row_key)
SELECT s.* FROM store s JOIN rows r USING (row_key) WHERE r.ok
"""

SELECT_ROWS_WHERE_SQL = STORE_SQL + """
, rows AS (
  SELECT row_key,
    (NOT bool_or(family = 'info' AND qualifier = 'age') OR bool_or(family = 'info' AND qualifier = 'age' AND value > '50'))
    AND (NOT bool_or(family = 'stats' AND qualifier = 'tag_b') OR bool_or(family = 'stats' AND qualifier = 'tag_b' AND value <> 'KA'))
    AND (NOT bool_or(family = 'info' AND qualifier = 'name') OR bool_or(family = 'info' AND qualifier = 'name' AND contains(lower(value), 'ka'))) AS ok
  FROM store GROUP BY row_key)
SELECT s.* FROM store s JOIN rows r USING (row_key) WHERE r.ok
"""

SELECT_QUALIFIERS_SQL = STORE_SQL + """
SELECT * FROM store WHERE starts_with(qualifier, 'tag_') OR starts_with(qualifier, 'click')
"""

SELECT_ROW_KEYS_SQL = STORE_SQL + "SELECT * FROM store WHERE regexp_matches(row_key, '42$')"

def _profile_column_sql(name: str, family: str, qualifier: str, kind: str) -> str:
    value = f"max(value) FILTER (WHERE family = '{family}' AND qualifier = '{qualifier}')"
    if kind == "bigint":
        value = f"CASE WHEN regexp_full_match({value}, '[0-9]+') THEN TRY_CAST({value} AS BIGINT) END"
    return f"{value} AS {name}"


STORE_AS_TABLE_SQL = STORE_SQL + (
    "SELECT row_key, " + ", ".join(_profile_column_sql(name, *spec) for name, spec in PROFILE_COLUMNS.items())
    + " FROM store GROUP BY row_key")
