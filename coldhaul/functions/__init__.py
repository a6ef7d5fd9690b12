"""Scalar column expressions for parsing, calculation and encoding."""
