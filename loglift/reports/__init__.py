"""Analytics over the loaded tables."""
