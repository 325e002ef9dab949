"""DuckDB reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is run over views named after the tables and
compared with the Spark job in the tests. A file may use another query's SQL
as a sub-query by writing ``{{<query>}}``.
"""

import pathlib
import re

_HERE = pathlib.Path(__file__).parent / "sql"
_RAW: dict[str, str] = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


def _expand(name: str, seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"reference SQL includes itself: {' -> '.join(seen + (name,))}")
    text = _RAW[name]
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{_expand(m.group(1), seen + (name,))}\n)", text)


ORACLES: dict[str, str] = {name: _expand(name) for name in _RAW}
