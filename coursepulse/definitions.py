"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They are written for clarity rather
than scale, and the tests compare the output of the Spark jobs against them.
"""

from importlib import resources


def load_sql_definitions(*packages: str) -> dict[str, str]:
    """Return the SQL definitions in the given packages, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in packages
        for file in sorted(
            (resources.files(package) / "sql").iterdir(), key=lambda f: f.name
        )
        if file.name.endswith(".sql")
    }
