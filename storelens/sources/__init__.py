"""Declared schemas and typed loaders for the shop and loyalty tables."""

from storelens.sources.schemas import SCHEMAS
from storelens.sources.tables import SchemaMismatch, conform, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "conform", "read_table"]
