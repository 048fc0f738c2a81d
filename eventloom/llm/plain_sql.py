"""DuckDB SQL reference implementations of selected corpus queries, run on views of the tables."""

from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


ARCHIVED_PAGES = _read_sql("archived_pages")
DOCUMENTS_WITHOUT_BOILERPLATE = _read_sql("documents_without_boilerplate")
DUPLICATE_GROUPS = _read_sql("duplicate_groups")
