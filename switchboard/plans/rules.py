"""The network's business rules, kept as data so jobs can be re-parameterised without code changes."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field, fields, replace


@dataclass(frozen=True)
class Rules:
    # Reporting calendar, both ends inclusive.
    first_day: dt.date = dt.date(2023, 1, 2)
    last_day: dt.date = dt.date(2024, 12, 31)
    # Answering lines whose calls are shared between offices and therefore left out of office counts.
    specialist_lines: tuple[str, ...] = ("Employment Specialist Line", "Private Tenancy Line")
    # Office numbers whose calls the phone system files under a shared-line code instead.
    shared_line_codes: dict[str, str] = field(default_factory=lambda: {
        "60/0117": "SHARED-ALDER",
        "60/0106": "SHARED-BIRCH",
        "60/0129": "SHARED-CEDAR",
        "60/0103": "SHARED-DALE",
    })
    # Subsidiary office numbers whose emails are found by the assignee office's name.
    email_team_names: dict[str, str] = field(default_factory=lambda: {
        "60/0152-1": "Remote Service Vale",
        "60/0117-1": "Pilot Project Alder",
        "20/0103-1": "Specialist Gateway North",
    })
    # Line group for an office that no history interval covers on a day.
    group_overrides: dict[str, str] = field(default_factory=lambda: {"70/0122": "Riverside"})
    default_group: str = "Not in network"
    # Which tasks are national emails.
    email_list_title: str = "National email task list"
    completed_status: str = "completed"
    # Service levels, in working days.
    sla_long_days: int = 4
    sla_short_days: int = 2


DEFAULT_RULES = Rules()


def read_rules(text: str, base: Rules = DEFAULT_RULES) -> Rules:
    """Rules from a JSON object with some of their fields; dates as 'yyyy-MM-dd'. Unknown fields are errors."""
    given = json.loads(text)
    kinds = {f.name: type(getattr(base, f.name)) for f in fields(base)}
    convert = {dt.date: dt.date.fromisoformat, tuple: tuple}
    return replace(base, **{k: convert.get(kinds.get(k), lambda v: v)(v) for k, v in given.items()})
