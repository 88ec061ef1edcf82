"""DuckDB SQL reference implementations that tests compare the Spark jobs against.

Each `.sql` file in `plans/sql` and `streaming/sql` defines one relation over the exports. A file
may select from another by name, and may apply the parser macros below to a string column. The SQL
is written for clarity rather than speed, and shares no logic with the Spark code.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

_DATE_PATTERN = r"\d\d?/\d\d?/(19|20)\d\d"
_TIME_OF_DAY_PATTERN = r"(0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_IS_NUMBER_SQL = r"regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_TO_DOUBLE_SQL = "try_cast(trim({0}) AS DOUBLE)"
_GRID_X_SQL = "(try_cast({1} AS FLOAT)::DOUBLE + 74.25559::DOUBLE) / {2}::DOUBLE"
_GRID_Y_SQL = "(40.91553::DOUBLE - try_cast({0} AS FLOAT)::DOUBLE) / {2}::DOUBLE"

PARSER_MACROS = {
    "as_number": f"CASE WHEN {_IS_NUMBER_SQL} AND isfinite({_TO_DOUBLE_SQL}) THEN {_TO_DOUBLE_SQL} END",
    "as_integer": (
        f"CASE WHEN {_IS_NUMBER_SQL} AND {_TO_DOUBLE_SQL} = floor({_TO_DOUBLE_SQL}) THEN try_cast({_TO_DOUBLE_SQL} AS INT) END"
    ),
    "as_date": (
        f"CASE WHEN regexp_full_match({{0}}, '{_DATE_PATTERN}') "
        "THEN try_strptime({0}, '%m/%d/%Y')::DATE END"
    ),
    "as_iso_date": (
        r"CASE WHEN regexp_full_match({0}, '(19|20)\d\d-\d\d-\d\d') THEN try_cast({0} AS DATE) END"
    ),
    "as_time": (
        f"CASE WHEN regexp_full_match({{0}}, '{_DATE_PATTERN} {_TIME_OF_DAY_PATTERN}') "
        "THEN try_strptime(upper({0}), '%m/%d/%Y %I:%M:%S %p') END"
    ),
    "as_clock": (
        r"CASE WHEN regexp_full_match({0}, '([01]?\d|2[0-3]):[0-5]\d') "
        "THEN try_strptime({0}, '%H:%M')::TIME END"
    ),
    # Arguments: latitude, longitude, cell size, columns, rows.
    "as_cell": (
        f"CASE WHEN {_GRID_X_SQL} > 0 AND {_GRID_X_SQL} < {{3}} AND {_GRID_X_SQL} <> floor({_GRID_X_SQL}) "
        f"AND {_GRID_Y_SQL} > 0 AND {_GRID_Y_SQL} < {{4}} AND {_GRID_Y_SQL} <> floor({_GRID_Y_SQL}) "
        f"THEN ({{4}} * floor({_GRID_X_SQL}) + floor({_GRID_Y_SQL}))::INT END"
    ),
}


def has_sql_equivalent(name: str) -> bool:
    """Return whether reference SQL exists for a job or relation."""
    return name in _SQL_FILES


def build_query(name: str) -> str:
    """Build a self-contained query for a relation, with its dependencies defined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _SQL_FILES[relation].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = re.sub(
            r"\b(as_\w+)\(([^()]*)\)",
            lambda match: "("
            + PARSER_MACROS[match[1]].format(*match[2].split(", "))
            + ")",
            sql,
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{body})" for relation, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
