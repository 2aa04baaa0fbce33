"""Publish the marts to dashboards as CSV exports and as tabs that accumulate history."""
