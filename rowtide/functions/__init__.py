"""Shared column expressions for timestamps, monetary values, JSON and row comparison."""
