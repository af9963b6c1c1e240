"""Connected components and stored intermediate tables, as the corpus operators use them."""

from ledgerlens.operators.components import connected_components, saved

__all__ = ["connected_components", "saved"]
