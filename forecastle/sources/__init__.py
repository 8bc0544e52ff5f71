"""Scans and sinks: raw tables, extract staging, fold and result writers, manifests."""
