"""Models trained on exactly solved graphs, using only count and degree features."""
