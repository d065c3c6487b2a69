"""Earmark: Spark jobs that compare stock commitments with subsequent sales."""

from earmark.scope import Scope
from earmark.sources.warehouse import Warehouse

__all__ = ["Scope", "Warehouse"]
