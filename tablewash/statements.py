"""Reference implementations of the jobs in DuckDB SQL, used to validate their results.

Each statement is stored in the ``sql`` directory next to its job and references the source tables by name. It
may also depend on other statements, declared in lines of the form ``-- uses: first second``.
"""

import re
from importlib import resources

_SQL_FOLDERS = ("jobs/sql", "streaming/sql")


def statement(name: str) -> str:
    """Return the named statement as a single query, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = _read_sql(cte_name)
        for dependency in " ".join(
            re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)
        ).split():
            add_with_dependencies(dependency)
        ctes.setdefault(cte_name, sql)

    add_with_dependencies(name)
    body = ctes.pop(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{body}" if ctes else body


def list_statement_names() -> set[str]:
    """Return the names of all statements, covering both jobs and shared intermediate results."""
    root = resources.files("tablewash")
    return {
        file.name.removesuffix(".sql")
        for folder in _SQL_FOLDERS
        for file in root.joinpath(folder).iterdir()
    }


def _read_sql(name: str) -> str:
    for folder in _SQL_FOLDERS:
        if (
            file := resources.files("tablewash").joinpath(folder, f"{name}.sql")
        ).is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(name)
