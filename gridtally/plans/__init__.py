"""Data models defined as lazy DataFrames: staging, attribution and the five marts."""
