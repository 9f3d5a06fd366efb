"""Readers and writers: typed scans of the landed tables, seeds, CSV exports,
dated snapshots and table materialisation."""
