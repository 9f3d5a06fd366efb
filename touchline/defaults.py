"""Default parameters that callers may replace."""

# Tournaments whose landed league name is always replaced by the league
# table's name, in every match-feed table.
ALWAYS_RENAMED_TOURNAMENTS = ["35", "44", "17", "8", "23", "34"]

# Placeholder names repaired in the match table only when equal to these.
MATCH_PLACEHOLDER_RENAMES = {"16": "tournament_16", "239": "tournament_239"}

# In the player, team-statistic and shot tables, 239 is always renamed and 16
# keeps its landed name.
DETAIL_ALWAYS_RENAMED_TOURNAMENTS = ALWAYS_RENAMED_TOURNAMENTS + ["239"]

# The focal club: a case-insensitive substring of its valuation-feed name and
# its match-feed team id.
FOCAL_CLUB_TEXT = "atlético jarepri"
FOCAL_TEAM_ID = "1001"

# Minutes a player-season needs to count in benchmarks, pools and profiles.
MIN_MINUTES = 450

# Wage multiplier and league quality when a league has none.
DEFAULT_WAGE_MULTIPLIER = 0.30
DEFAULT_LEAGUE_QUALITY = 1.2

# Date used by date-dependent queries when none is given.
DEFAULT_AS_OF = "2026-08-01"
