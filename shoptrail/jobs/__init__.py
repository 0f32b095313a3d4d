"""Batch jobs that load, modify or publish stored data. Each is safe to rerun after an interruption."""
