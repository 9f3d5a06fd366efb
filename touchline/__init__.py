"""touchline: football scouting and performance analytics on Spark.

Landed match, valuation and wage data are refined into deduplicated silver
tables and gold facts, aggregates and dimensions; players and clubs are linked
across providers; wages are estimated with a regression; players are grouped
into archetypes; and scouting queries and data-quality checks run over whole
tables.  Every operator is a plain ``DataFrame -> DataFrame`` function.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
