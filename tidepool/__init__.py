"""tidepool: Spark jobs for the ingest layer of a real-time e-commerce warehouse.

Behaviour logs are decoded, validated, repaired (one new-visitor claim per device)
and split into launch, page and impression outputs. Database change feeds are
normalised, typed, turned into changelogs and folded into current-state tables.
Collector access logs are turned into payloads and archived by day.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
