"""Inputs: report tables, landed archive lines, listing pages, and comma-separated round trips."""
