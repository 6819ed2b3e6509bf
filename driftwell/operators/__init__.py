"""Reusable DataFrame operators, parameterized by keys and columns, with no weather-specific logic."""
