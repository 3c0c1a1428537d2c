"""Reference SQL definitions of the queries, in the DuckDB dialect, used to test the Spark jobs.

Each definition is stored in its package's `sql` folder and favors simplicity over scalability. A definition
may select from others by name and may call the parsing macros below, for example `$date(close_date)`.
"""

import re
from pathlib import Path

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_SPACES = r"[\t-\r\x{85}\p{Z}]+"

CELL_PARSERS = {
    "int": r"try_cast(regexp_extract(@, '^ *([+-]?\d+) *$', 1) as int)",
    "number": r"""nullif(nullif(
        try_cast(regexp_extract(@, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) as double),
        'inf'::double), '-inf'::double)""",
    "date": rf"if(trim(@) like '0000%', null, try_cast(regexp_extract(@, '^ *({_DATE}) *$', 1) as date))",
    "moment": rf"""if(
        regexp_full_match(@, '{_DATE}({_TIME}(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?') and @ not like '0000%',
        try_cast(regexp_extract(@, '^{_DATE}({_TIME})?') as timestamp) - to_minutes(if(
            regexp_matches(@, '[+-]\d\d:\d\d$'),
            if(@[-6] = '-', -1, 1) * (60 * try_cast(@[-5:-4] as int) + try_cast(@[-2:] as int)),
            0)),
        null)""",
    "strip": f"regexp_replace(@, '^{_SPACES}|{_SPACES}$', '', 'g')",
    "name": "trim(regexp_replace(coalesce(@, ''), '[^ [:alnum:]]', '', 'g')).lower()",
}


def find_definition_files(*folders: Path) -> dict[str, Path]:
    """Map definition names to SQL file paths, searching this library and any additional `folders`."""
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *folders)
        for path in sorted(folder.rglob("*.sql"))
    }


def definition(name: str, *folders: Path) -> str:
    """Build a self-contained SQL statement over the raw tables, including dependencies as CTEs."""
    files = find_definition_files(*folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:from|join) (\w+)", sql):
            if source in files and source not in ctes:
                add_cte(source)
        ctes[cte_name] = re.sub(
            r"\$(\w+)\(([\w.]+)\)",
            lambda match: CELL_PARSERS[match[1]].replace("@", match[2]),
            sql,
        )

    add_cte(name)
    return (
        "with "
        + ",\n".join(f"{cte_name} as (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nselect * from {name}"
    )
