"""Analytical DataFrame transformations. A *view* is an action with the counted behavior, an item ID and a timestamp."""
