"""Independent statements of the jobs' results in DuckDB's SQL, for checking the Spark plans on small data.

A job's statement is `sql/<job>.sql` beside its module. It reads the exports as views under their own names, and
takes in another statement by naming it as `{{name}}`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_crosscheck_sql(job: Callable) -> str | None:
    """One self-contained query for what a job returns with its default options, or None if SQL can't state that."""
    own_file = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not own_file.exists():
        return None
    files = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
    included: dict[str, str] = {}

    def expand(file: Path) -> str:
        text = file.read_text(encoding="utf-8")
        for name in _INCLUDE_PATTERN.findall(text):
            if name not in included:
                included[name] = expand(files[name])
        return _INCLUDE_PATTERN.sub(r"\1", text)

    included["result"] = expand(own_file)
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{text})" for name, text in included.items())
        + "\nSELECT * FROM result"
    )
