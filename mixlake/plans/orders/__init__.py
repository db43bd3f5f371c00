"""Order demand by day and location, with monthly and quarterly rollups, trends and market rankings."""
