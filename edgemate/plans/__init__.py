"""Common utilities for the operators: checkpoints, size-aware joins and shared directories."""
