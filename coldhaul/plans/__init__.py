"""Batch jobs that move data between lake layers. Each is safe to rerun after an interruption."""
