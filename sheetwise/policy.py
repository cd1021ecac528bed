"""Business constants of the benefit run, kept together as presets.

Operators take these as parameters; the defaults below are the rules of the
monthly meal-benefit payroll.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Union codes in match order, each with the state whose rate applies.
UNION_CODES: tuple[tuple[str, str], ...] = (
    ("SINDPD SP", "São Paulo"),
    ("SINDPD RJ", "Rio de Janeiro"),
    ("SINDPPD RS", "Rio Grande do Sul"),
    ("SITEPD PR", "Paraná"),
)

# Job-title substrings that mark an executive (excluded from the benefit).
EXECUTIVE_KEYWORDS: tuple[str, ...] = (
    "DIRETOR", "DIRECTOR", "CEO", "CFO", "CTO", "COO", "PRESIDENTE", "VICE-PRESIDENTE", "VP",
)

# Exclusion lists in priority order: the first list an employee is on gives the reason.
EXCLUSION_LISTS: tuple[str, ...] = ("on_leave", "intern", "apprentice", "abroad")

# Flat-rate tiers of the simplified run: union-text substring, days, daily rate, state label.
FLAT_TIERS: tuple[tuple[str, int, str, str], ...] = (
    ("RS", 20, "28.88", "Rio Grande do Sul"),
    ("RJ", 21, "34.00", "Rio de Janeiro"),
)
FLAT_DEFAULT_TIER: tuple[int, str, str] = (22, "35.00", "Other")

# Expected landed sheet files per pay period.
EXPECTED_FILES: tuple[str, ...] = (
    "ATIVOS.xlsx", "FERIAS.xlsx", "DESLIGADOS.xlsx", "ADMISSAO.xlsx",
    "AFASTAMENTOS.xlsx", "ESTAGIO.xlsx", "APRENDIZ.xlsx", "EXTERIOR.xlsx",
)

# Ledger accounts of the two cost shares.
EMPLOYER_ACCOUNT = "2.1.01.003"
EMPLOYEE_ACCOUNT = "1.2.01.015"

# Placeholder for a missing union text, and the stray header marker of the working-days sheet.
UNION_PLACEHOLDER = "NAO INFORMADO"
WORKING_DAYS_HEADER = "SINDICADO"

# Amount bands of payout totals: upper edges, then the open top band.
AMOUNT_BANDS: tuple[tuple[str, int | None], ...] = (
    ("<=200", 200), ("<=400", 400), ("<=600", 600), ("<=800", 800), (">800", None),
)


@dataclass(frozen=True)
class BenefitPolicy:
    """Rules of one monthly benefit run."""

    anchor_day: int = 15
    proration_basis: float = 30.0
    vacation_cap: int = 22
    default_rate: str = "35.00"
    employer_share: str = "0.80"
    cutoff_day: int = 15
    future_horizon_days: int = 365
    date_floor: str = "2000-01-01"
    remove_listed: bool = True
    executive_keywords: tuple[str, ...] = EXECUTIVE_KEYWORDS
    executive_match: str = "substring"
    union_codes: tuple[tuple[str, str], ...] = UNION_CODES
    exclusion_lists: tuple[str, ...] = EXCLUSION_LISTS
    quality_gate: int = 30
    # 'stop' raises when the base quality score is at or below the gate; 'record' writes the gate result and goes on.
    on_gate_fail: str = "stop"
    stop_on_critical: bool = False
    extra: dict = field(default_factory=dict)


DEFAULT_POLICY = BenefitPolicy()
