"""Deliveries: truck trips, plant performance, on-time in-full (OTIF) metrics and fleet utilisation."""
