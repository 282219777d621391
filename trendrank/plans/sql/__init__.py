"""Brute-force DuckDB SQL reference implementations of the queries, not designed to scale.

``<query>.sql`` may use the relations that ``shared_relations.sql`` defines over the tables.
"""

from importlib.resources import files


def get_standalone_sql(query_name: str) -> str | None:
    """Return self-contained reference SQL for a query, or ``None`` if it has no exact SQL equivalent."""
    sql_file = files(__name__) / f"{query_name}.sql"
    return (
        with_shared_relations(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Wrap ``statement`` in a query that defines the shared relations."""
    shared_sql = (files(__name__) / "shared_relations.sql").read_text("utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement}\n)"
