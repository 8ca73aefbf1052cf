"""Reference DuckDB SQL for each job's output, over views named after the input tables.

The statements favor clarity over speed and share no code with the jobs, so tests can use them as
an independent oracle. There is one folder for each module of ``shopdex.plans``.

``{{name}}`` expands to the contents of ``name.sql``. A statement in ``shared`` works like a
function: its input is a CTE that the including statement defines in its ``WITH`` clause.
"""

import re
from functools import cache
from pathlib import Path

_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Unicode whitespace, as the body of a regex character class and as an argument to ``trim``.
_TEMPLATE_VARIABLES = {
    "SPACE": r"\t-\r\x{85}\p{Z}",
    "BLANKS": f"concat({', '.join(f'chr({code})' for code in _WHITESPACE_CODE_POINTS)})",
}


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    paths = Path(__file__).parent.glob("*/*.sql")
    return sorted(path.stem for path in paths if path.parent.name != "shared")


@cache
def statement(name: str) -> str:
    """Return the named SQL statement with template variables and includes expanded."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _TEMPLATE_VARIABLES.get(match[1]) or statement(match[1]),
        template,
    )
