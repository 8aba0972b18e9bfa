"""Batch job that loads CSV exports through bronze, silver and gold, then runs diagnostics."""

from datetime import date

from ledgerlake.operators.checks import PersonalDataLeak
from ledgerlake.plans.bank.bronze import load_bronze
from ledgerlake.plans.bank.diagnostics import DiagnosticResult, diagnose
from ledgerlake.plans.bank.gold import build_gold
from ledgerlake.plans.bank.landing import LandingZone
from ledgerlake.plans.bank.silver import build_silver
from ledgerlake.steps import with_retry
from ledgerlake.tables.warehouse import BRONZE, GOLD, SILVER, Warehouse

RETRY_DELAY_SECONDS = 60


def run_batch_job(
    warehouse: Warehouse,
    landing: LandingZone,
    as_of: date,
    retry_pause_seconds: float = RETRY_DELAY_SECONDS,
) -> DiagnosticResult:
    """Build each layer after the previous one succeeds, retrying a failed layer once.

    Diagnostics run and are logged even after a failure. The job fails if gold contains unmasked
    PII or cannot be checked for it.
    """
    try:
        with_retry(BRONZE, lambda: load_bronze(warehouse, landing), retry_pause_seconds)
        with_retry(SILVER, lambda: build_silver(warehouse, as_of), retry_pause_seconds)
        with_retry(GOLD, lambda: build_gold(warehouse, as_of), retry_pause_seconds)
    finally:
        diagnostics = diagnose(warehouse, as_of)
    unmasked_count = diagnostics.findings.get("unmasked_values")
    if unmasked_count != 0:
        error_detail = (
            "could not be checked for"
            if unmasked_count is None
            else f"has {unmasked_count}"
        )
        raise PersonalDataLeak(f"gold {error_detail} clear personal values")
    return diagnostics
