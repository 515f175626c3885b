"""Feed definitions: the two shipment event feeds and their naming rules."""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib import resources

# Enumerations fixed by the feed schemas.
SHIPMENT_TYPES = ("ecommerce", "wholesale", "return")
SHIPMENT_STATUSES = ("start", "complete", "cancel")
LEDGER_STATUSES = ("success", "failed")


@dataclass(frozen=True)
class Feed:
    """One event feed: its name, table names, child key and schema."""

    name: str
    short: str
    child_field: str
    unique_items: tuple[tuple[str, str], ...] = ()

    @property
    def landing_table(self) -> str:
        return f"{self.short}_landing"

    @property
    def raw_table(self) -> str:
        return f"{self.short}_raw"

    def job_name(self, stage: str, env: str = "dev") -> str:
        """Ledger job name, ``<stage>_<feed>_<env>``."""
        return f"{stage}_{self.name}_{env}"

    def schema(self) -> dict:
        """The feed's JSON Schema as shipped with the library."""
        text = resources.files("waybill.schemas").joinpath(f"{self.name}.json").read_text()
        return json.loads(text)


STATUS = Feed("shipment_status", "status", "status")
PRODUCTS = Feed(
    "shipment_products",
    "products",
    "product_id",
    unique_items=(("event_data.products", "product_id"),),
)
FEEDS = (STATUS, PRODUCTS)


def feed_by_name(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(f"unknown feed {name!r}")
