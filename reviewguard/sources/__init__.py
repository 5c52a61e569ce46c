"""Readers and writers for raw tables, marts, models and metrics."""
