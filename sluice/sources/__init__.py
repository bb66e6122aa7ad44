"""Readers for the tables and feeds the jobs consume."""
