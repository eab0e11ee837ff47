"""Every job by name, for the command-line runner."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabflow.plans import (
    archives, campaign, contact_structure, exports, groupings, landed_contacts, listing_checks, listing_titles,
    listing_updates, listings, mailing, parties, passengers, splits,
)

_MODULES = [
    campaign, contact_structure, mailing, landed_contacts, listings, listing_checks, listing_titles, listing_updates,
    passengers, parties, groupings, exports, archives, splits,
]
_HELPERS = {"contacts", "raw_listings", "raw_passengers", "export_lines", "assembled_features"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the plan modules that take ``(spark, data_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
