"""End-to-end pipelines from the landing area to gold, and control totals to verify each layer's completeness."""
