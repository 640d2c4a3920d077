"""Readers: input tables, the raw and processed zones, the rates service."""
