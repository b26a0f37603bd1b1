"""Table specs, routing of one feed into many tables, and job workspace helpers."""

from loglift.plans.route import Routed, route
from loglift.plans.spec import OutputColumn, TableSpec, apply_spec, conform, derive, keep_event, preview, project

__all__ = ["OutputColumn", "Routed", "TableSpec", "apply_spec", "conform", "derive", "keep_event", "preview",
           "project", "route"]
