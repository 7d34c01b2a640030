"""Analytics implemented as DataFrame transformations keyed by series."""
