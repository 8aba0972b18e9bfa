"""Pipelines for the rewards shop's product catalogue, orders and inventory."""
