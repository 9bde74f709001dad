"""Validation and type casting of rows before they are loaded into the operational tables."""
