"""DataFrame operators: payload extraction, bronze unions, silver
deduplication, gold facts and dimensions, entity linking, wage model,
archetypes, scouting queries and data-quality checks."""
