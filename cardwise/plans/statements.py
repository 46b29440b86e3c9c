"""Plain SQL statements of the reports, for checking the Spark jobs against an
independent engine.

Each ``sql/<name>.sql`` file states one report's result in DuckDB SQL over the
raw tables registered as views under their own names. ``card_warehouse.sql``
holds the shared load rules as common table expressions; edit and loan-feed
reports add the expressions of ``normalized_edits.sql`` or ``feed_objects.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PREFIX_FILES = {"card_warehouse", "normalized_edits", "feed_objects"}
# Statements whose own expressions are recursive: the shared WITH becomes WITH RECURSIVE.
_RECURSIVE = {"shared_contact_groups"}
_EDIT_REPORTS = {
    "normalize_customer_edits", "apply_customer_edits", "customer_by_ssn", "update_customer_field",
    "stream_customer_edits", "customer_edit_history",
}
_FEED_REPORTS = {"loan_payload_validation", "load_loan_feed", "upsert_loan_applications", "stream_loan_feed"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def report_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _PREFIX_FILES)


def report_sql(name: str) -> str:
    """The full statement for one report: shared expressions, then its SELECT."""
    parts = [_read("card_warehouse")]
    if name in _RECURSIVE:
        parts[0] = parts[0].replace("\nWITH\n", "\nWITH RECURSIVE\n", 1)
    if name in _EDIT_REPORTS:
        parts.append(_read("normalized_edits"))
    if name in _FEED_REPORTS:
        parts.append(_read("feed_objects"))
    parts.append(_read(name))
    return "\n".join(parts)
