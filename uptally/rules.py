"""Codes and amounts that configure the pay schemes."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class Rules:
    """Site-specific configuration for a pay run. Override fields to support another tracker."""

    # The tracker's codes for statuses, issue types, resolutions, links and custom fields.
    open_status: int = 1
    closed_status: int = 5
    incident_type: int = 32
    change_type: int = 38
    incident_name: str = "Инцидент"
    change_name: str = "Изменение"
    done_resolution: int = 1
    rejected_resolution: int = 2
    priorities: tuple[int, ...] = (1, 2, 3, 4, 5)
    component_link: str = "IssueComponent"
    responsible_field: int = 10510
    override_field: int = 11020

    # Sentinel values of sla_factor.priority_id for rows holding an amount, not a priority weight.
    guaranteed_code: int = 995
    scaled_code: int = 996
    target_code: int = 997
    change_price_code: int = 998
    incident_price_code: int = 999
    fixed_amount_code: int = 1000

    # Values of sla_owner.sla_type.
    penalty_sla_type: int = 0
    piece_rate_sla_type: int = 1
    fixed_sla_type: int = 3

    # Payroll bonus types assigned to ledger rows.
    tracker_bonus_type: int = 20
    uptime_bonus_type: int = 21
    fixed_bonus_type: int = 22

    # Availability is measured against 30 days, regardless of the period's actual length.
    period_minutes: int = 43200

    # The uptime bonus decreases from its maximum at 100% uptime to zero at the target.
    uptime_max_bonus: float = 7000.0
    uptime_target: float = 0.996
    # Time zone for the uptime scheme's month boundaries. Other alert analytics use UTC.
    uptime_timezone: str = "UTC"

    # Deadline scheme: amounts, project, exempt issues and eligible user group.
    on_time_reward: int = 50
    late_fine: int = 500
    main_project: int = 10070
    deadline_exempt: tuple[str, ...] = (
        "INFR-12134",
        "INFR-11157",
        "INFR-8686",
        "INFR-12393",
        "INFR-12418",
        "INFR-12403",
        "INFR-8223",
    )
    engineer_group: str = "infr-engineers"

    # The first paid months, and the cutover date from the old monitor to the new one.
    tracker_pay_start: date = date(2013, 1, 1)
    uptime_pay_start: date = date(2013, 2, 1)
    cutover: date = date(2014, 2, 1)

    # Ignore case and trailing spaces when matching manually entered person and component names.
    loose_names: bool = False
    # How a report or pay run handles duplicate lookup keys: "warn", "fail" or "ignore".
    on_repeated_keys: str = "warn"

    def __post_init__(self) -> None:
        if self.on_repeated_keys not in ("warn", "fail", "ignore"):
            raise ValueError(f"unknown on_repeated_keys: {self.on_repeated_keys!r}")

    @property
    def amount_codes(self) -> dict[str, int]:
        """Mapping of tariff sheet columns to their sla_factor codes."""
        return {
            "guaranteed": self.guaranteed_code,
            "scaled": self.scaled_code,
            "target": self.target_code,
            "change_price": self.change_price_code,
            "incident_price": self.incident_price_code,
            "fixed_amount": self.fixed_amount_code,
        }

    @classmethod
    def from_toml(cls, path: str) -> Rules:
        """Load rules from a TOML file whose top-level keys override the defaults."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )
