"""Inventory turnover and revenue for stocked goods, a secondary line of business."""
