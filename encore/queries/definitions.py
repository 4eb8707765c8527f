"""DuckDB SQL reference implementations of the queries, used to cross-check the Spark results.

Each file in ``sql`` defines one relation, which can read the input tables and reference other relations by file name.
The SQL favours clarity over performance, for example by using window functions over a dense panel.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_sql(name: str, product_line: str = "Broadway", frequency: str = "W") -> str:
    """Build a query for the named relation with its dependencies as CTEs. Expects views named after the input tables."""
    ctes = {
        "settings": f"SELECT {_quote_literal(product_line)} AS product_line, {_quote_literal(frequency)} AS freq"
    }

    def add_cte(relation: str) -> None:
        sql = (_SQL_DIR / f"{relation}.sql").read_text(encoding="utf-8")
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency not in ctes and (_SQL_DIR / f"{dependency}.sql").is_file():
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
