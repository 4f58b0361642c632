"""Loader for the reference SQL kept beside the jobs.

Each ``<name>.sql`` file in this package states, in DuckDB SQL over the raw
datasets (registered as views under their dataset names), what the job of that
name returns.  A file may use another by writing ``{{other}}``, which is replaced
by that file's query as a parenthesised subquery.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def reference_sql(name: str) -> str:
    text = resources.files("pitwall.plans").joinpath(f"sql/{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)).rstrip().rstrip(";") + ")", text)


def reference_sql_names() -> list[str]:
    folder = resources.files("pitwall.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
