"""End-to-end jobs over a folder of landed tables.

Each job takes ``(spark, tables_dir)`` (plus optional parameters), reads the
tables it needs from ``tables_dir`` and returns a DataFrame; nothing is
collected to the driver except model parameters and scalar totals.
"""

from importlib import resources


def expected_sql(name: str) -> str | None:
    """The DuckDB statement that states what job ``name`` returns, if one exists.

    The statements live beside the jobs as ``<name>.sql`` and read the landed
    tables as views named after them. Tests run them to check the Spark plans.
    """
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
