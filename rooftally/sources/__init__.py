"""Readers for the site's tables, and atomic writers that never expose partial output from an interrupted job."""
