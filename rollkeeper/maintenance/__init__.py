"""Repair and housekeeping operations for the current and history tables."""
