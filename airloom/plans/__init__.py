"""Batch jobs. Each publishes its results to a ``Workspace`` and is safe to rerun after an interruption."""
