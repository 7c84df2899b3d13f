"""Column expressions shared by the queries."""

from marketlens.functions.columns import keyed_split, safe_ratio

__all__ = ["keyed_split", "safe_ratio"]
