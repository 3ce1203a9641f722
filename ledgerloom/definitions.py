"""Plain SQL definitions of the queries, used to validate their results on a second engine (DuckDB).

Each package stores its definitions in ``sql/<name>.sql``. A definition can reference raw tables and other
definitions by name.
"""

import re
from pathlib import Path

PACKAGE_ROOT = Path(__file__).parent


class SqlDefinitions:
    """Registry of the SQL definitions found in the packages under ``roots``."""

    def __init__(self, *roots: Path):
        paths = (path for root in roots for path in root.glob("*/sql/*.sql"))
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str, **overrides: str) -> str:
        """Build a single statement for ``name`` over the raw tables, with its dependencies as CTEs.

        ``overrides`` maps definition names to complete statements that replace them.
        """
        definitions = {**self._texts, **overrides}
        ctes = ",\n".join(
            f"{cte} AS (\n{definitions[cte]})"
            for cte in dict.fromkeys(self._steps(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[name])
        return [
            cte
            for source in dict.fromkeys(sources)
            if source in self
            for cte in self._steps(source)
        ] + [name]
