"""Breakdowns, diagnostics and estimates for the clients-per-franchise KPI."""
