"""Audit parameters shared by every report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# The audited category, and the statuses that count as a settled sale.
HOODIES = "Fashion Hoodies & Sweatshirts"
SETTLED_STATUSES = ("Complete", "Returned")
RETURNED = "Returned"
COMPLETE = "Complete"

# The five order statuses the shop writes; any other spelling is reported as odd.
STANDARD_STATUSES = ("Processing", "Shipped", "Complete", "Cancelled", "Returned")


@dataclass(frozen=True)
class AuditScope:
    """Which sales a report looks at, and the return-cost assumption.

    ``end`` of ``None`` means today.  It is fixed when the scope is made, so every report
    given the same scope sees the same end date, even across midnight.
    """

    category: str | None = HOODIES
    start: dt.date = dt.date(2025, 1, 1)
    end: dt.date | None = dt.date(2026, 2, 28)
    return_cost_rate: float = 0.15

    def __post_init__(self) -> None:
        if self.end is None:
            object.__setattr__(self, "end", dt.date.today())

    def with_category(self, category: str | None) -> "AuditScope":
        return replace(self, category=category)


# The audit period the shop's published figures cover: January 2025 to February 2026.
DEFAULT_SCOPE = AuditScope()
