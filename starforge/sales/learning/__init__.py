"""Lightweight models trained on the sales data. Holdout periods are always excluded from training."""
