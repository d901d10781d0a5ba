"""Declared source feeds, readers, sinks and run folders."""
