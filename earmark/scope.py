"""The reporting date and business codes used to filter a run's input."""

from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Scope:
    """Filter parameters for one run. Jobs never read the system clock, so runs are reproducible."""

    as_of: date = date(2025, 6, 30)
    years_back: int = 2

    # Business unit identifiers in each source system.
    plant_prefix: str = "A"
    sales_org: str = "2900"
    customer_org: str = "CAN"
    seller_team_prefix: str = "AM"

    # Codes that identify order lines as sales, and rejection codes that indicate a missed sale.
    sales_doc_types: tuple[str, ...] = ("ZOR", "ZFOR", "ZFIL", "ZISU")
    shipping_conditions: tuple[str, ...] = ("WC", "CO", "SH")
    missed_sale_codes: tuple[str, ...] = ("30", "32", "35", "65")

    # Commitment reason codes: account commitments, plant requests, and those validated but not reported.
    account_reasons: tuple[int, ...] = (90003, 90005, 90012, 90013)
    plant_reasons: tuple[int, ...] = (90019,)
    unreported_reasons: tuple[int, ...] = (90014,)

    # Discontinued sales statuses, and the number of days after a start date in which discontinuation counts as early.
    discontinued_statuses: tuple[str, ...] = ("DV", "DG")
    early_discontinuation_days: int = 28

    @property
    def first_year(self) -> int:
        """The earliest commitment start year and sales fiscal year to report."""
        return self.as_of.year - self.years_back

    @property
    def reported_reasons(self) -> tuple[int, ...]:
        return self.account_reasons + self.plant_reasons

    def on(self, as_of: date) -> "Scope":
        """Return a copy of this scope with the given reporting date."""
        return replace(self, as_of=as_of)


DEFAULT_SCOPE = Scope()
