"""Plans: named table builds over a landed root, and the batch jobs that
compose them (refresh, ingest, wage estimation, archetypes, monitoring)."""
