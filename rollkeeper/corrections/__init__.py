"""Corrections for data issues that the audits detect but the status job's rules do not fix."""
