"""Business rules that can be configured per deployment."""

from dataclasses import dataclass
from datetime import time, timedelta

from routeloom.schemas import MAX_LENGTHS, TEXT_FIELDS


@dataclass(frozen=True)
class RouteRules:
    """Configuration for transforming events into stored routes.

    The first three settings affect the route id. Re-key a populated table before changing any of
    them, or redeliveries will no longer match their existing rows.

    Attributes:
        slot: Departures are floored to a multiple of this, so a small retiming keeps the same id.
        default_departure: Time of day used when a route has no departure time.
        id_length: Number of hex digits of the identity hash used as the id.
        required_fields: String columns that must not be blank. Empty by default.
        audit_user: Username recorded in audit columns and revisions.
    """

    slot: timedelta = timedelta(minutes=15)
    default_departure: time = time(6, 0)
    id_length: int = 32
    required_fields: tuple[str, ...] = ()
    audit_user: str = "system"

    def __post_init__(self) -> None:
        minute = timedelta(minutes=1)
        day = timedelta(days=1)
        if self.slot < minute or self.slot % minute or day % self.slot:
            raise ValueError(
                f"slot must be whole minutes that divide a day, not {self.slot}"
            )
        if not 0 < self.id_length <= MAX_LENGTHS["id"]:
            raise ValueError(f"id_length must be from 1 to {MAX_LENGTHS['id']}")
        if not set(self.required_fields) <= set(TEXT_FIELDS):
            raise ValueError(f"required_fields must be among {', '.join(TEXT_FIELDS)}")
        if len(self.audit_user) > MAX_LENGTHS["updated_by"]:
            raise ValueError(
                f"audit_user must fit in {MAX_LENGTHS['updated_by']} characters"
            )


DEFAULT_RULES = RouteRules()
