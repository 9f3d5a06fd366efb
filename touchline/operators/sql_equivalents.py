"""Plain SQL statements of the main table builds, for cross-checking.

Each constant computes one named table straight from the landed tables
(registered as views under their own names) in DuckDB's dialect.  They are
written from the tables' definitions, independently of the DataFrame code,
and the tests compare both engines' results row for row.  Rounding uses the
same half-away-from-zero formula as :func:`touchline.functions.common.round_half_up`.
"""

from __future__ import annotations

from touchline.sources.schemas import RAW_SCHEMAS


def _names(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields]


def _round(expr: str, digits: int) -> str:
    scale = f"{float(10 ** digits)!r}"
    return f"(sign({expr}) * floor(abs({expr}) * {scale} + 0.5 + 1e-9) / {scale} + 0.0)"


def _div(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


def _norm(expr: str) -> str:
    return f"lower(trim({expr}, ' '))"


# Tournaments whose match-feed league name is always replaced.
_ALWAYS = "('35', '44', '17', '8', '23', '34')"

_LEAGUE_NAMES = "(SELECT tournament_id AS lp_tid, min(league_name) AS lp_name FROM league_params GROUP BY tournament_id)"


def _bronze(table: str, cup_placeholders: bool) -> str:
    cols = [c for c in _names(table) if c != "dataset"]
    if cup_placeholders:
        rule = (f"(r.tournament_id IN {_ALWAYS} OR (r.tournament_id = '16' AND r.league_name = 'tournament_16')"
                " OR (r.tournament_id = '239' AND r.league_name = 'tournament_239'))")
    else:
        rule = f"(r.tournament_id IN {_ALWAYS} OR r.tournament_id = '239')"
    select = ", ".join(
        f"CASE WHEN {rule} AND lp.lp_name IS NOT NULL THEN lp.lp_name ELSE r.league_name END AS league_name"
        if c == "league_name" else f"r.{c}" for c in cols
    )
    return f"SELECT {select}, r.dataset AS dataset_source FROM {table} r LEFT JOIN {_LEAGUE_NAMES} lp ON r.tournament_id = lp.lp_tid"


def _cols(table: str, drop=("dataset",), add=("dataset_source",)) -> list[str]:
    return [c for c in _names(table) if c not in drop] + list(add)


_MATCH_COLS = _cols("fixtures_raw")
_PLAYER_COLS = _cols("player_match_raw")
_TEAM_COLS = _cols("team_match_raw")
_SHOT_COLS = _cols("shots_raw")
_INGEST = ("ingested_date", "ingested_at")


def _latest(source: str, cols: list[str], keys: str, order: str) -> str:
    """Newest row per key; remaining ties go to the smallest whole row."""
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}, {ties}) AS rn_ "
        f"FROM {source}) WHERE rn_ = 1"
    )


def _team_join(rows: str, cols: list[str]) -> str:
    picked = ", ".join(
        "CASE WHEN m.match_id IS NULL THEN NULL WHEN r.is_home THEN m.home_team_id ELSE m.away_team_id END AS team_id"
        if c == "team_id" else
        "CASE WHEN m.match_id IS NULL THEN NULL WHEN r.is_home THEN m.home_team_name ELSE m.away_team_name END AS team_name"
        if c == "team_name" else f"r.{c}"
        for c in cols
    )
    return f"SELECT {picked} FROM {rows} r LEFT JOIN silver_matches m ON r.match_id = m.match_id"


_SILVER_MATCH_COLS = [c for c in _MATCH_COLS if c not in _INGEST]
_SILVER_PLAYER_COLS = [c for c in _PLAYER_COLS if c not in _INGEST]

_CTE_MATCHES = (
    f"bronze_matches AS ({_bronze('fixtures_raw', True)}),\n"
    f"silver_matches AS ({_latest('bronze_matches', _SILVER_MATCH_COLS, 'match_id', 'ingested_at DESC NULLS LAST, dataset_source ASC NULLS LAST, league_name ASC NULLS LAST')})"
)
_CTE_PLAYERS = (
    f"{_CTE_MATCHES},\n"
    f"bronze_players AS ({_bronze('player_match_raw', False)}),\n"
    f"picked_players AS ({_latest('bronze_players', _PLAYER_COLS, 'match_id, player_id', 'ingested_at DESC NULLS LAST, player_name ASC NULLS LAST')}),\n"
    f"silver_players AS ({_team_join('picked_players', _SILVER_PLAYER_COLS)})"
)

# (output, summed statistic)
_SUMS = [
    ("total_minutes", "minutes_played"), ("goals", "goals"), ("assists", "goal_assists"),
    ("shots", "total_shots"), ("shots_on_target", "shots_on_target"), ("key_passes", "key_passes"),
    ("passes", "total_passes"), ("acc_passes", "accurate_passes"), ("long_balls", "total_long_balls"),
    ("crosses", "total_crosses"), ("tackles", "total_tackle"), ("tackles_won", "won_tackle"),
    ("interceptions", "interceptions"), ("clearances", "total_clearance"),
    ("aerials_won", "aerial_won"), ("aerials_lost", "aerial_lost"), ("duels_won", "duel_won"),
    ("duels_lost", "duel_lost"), ("touches", "touches"), ("fouls_committed", "fouls"),
    ("fouls_won", "was_fouled"), ("yellows", "yellow_cards"), ("reds", "red_cards"),
]
_RATES = [
    ("goals_p90", "goals", 2), ("assists_p90", "assists", 2), ("shots_p90", "shots", 2),
    ("key_passes_p90", "key_passes", 2), ("interceptions_p90", "interceptions", 2),
    ("tackles_p90", "tackles", 2), ("touches_p90", "touches", 2), ("yellows_p90", "yellows", 3),
]
_PCTS = [
    ("conversion_pct", "goals", "shots"), ("pass_acc_pct", "acc_passes", "passes"),
    ("long_ball_acc_pct", "acc_long", "long_balls"), ("cross_acc_pct", "acc_cross", "crosses"),
    ("tackle_win_pct", "tackles_won", "tackles"), ("aerial_win_pct", "aerials_won", "aerials_won + aerials_lost"),
    ("duel_win_pct", "duels_won", "duels_won + duels_lost"),
]
_PS_KEYS = "player_id, team_name, league_name, dataset_source, tournament_id, season_id"

_CTE_PLAYER_SEASON = (
    f"{_CTE_PLAYERS},\n"
    "player_sums AS (SELECT " + _PS_KEYS + ", min(player_name) AS player_name, min(position) AS position, "
    "count(DISTINCT match_id) AS matches, avg(rating) AS avg_r, avg(expected_goals) AS avg_x, "
    + ", ".join(f"CAST(sum({src}) AS BIGINT) AS {out}" for out, src in _SUMS)
    + ", CAST(sum(accurate_long_balls) AS BIGINT) AS acc_long, CAST(sum(accurate_crosses) AS BIGINT) AS acc_cross "
    "FROM silver_players WHERE minutes_played > 0 GROUP BY ALL),\n"
    "player_season AS (SELECT " + _PS_KEYS + ", player_name, position, matches, "
    + f"{_round('avg_r', 2)} AS avg_rating, {_round('avg_x', 3)} AS avg_xg_per_match, "
    + ", ".join(out for out, _ in _SUMS) + ", "
    + ", ".join(f"{_round(_div(src, 'total_minutes') + ' * 90.0', d)} AS {out}" for out, src, d in _RATES) + ", "
    + ", ".join(f"{_round(_div(num, den) + ' * 100.0', 1)} AS {out}" for out, num, den in _PCTS)
    + " FROM player_sums)"
)

UNION_MATCHES = _bronze("fixtures_raw", True)

UNION_PLAYER_STATS = _bronze("player_match_raw", False)

UNION_TEAM_STATS = _bronze("team_match_raw", False)

UNION_SHOTS = _bronze("shots_raw", False)

LATEST_MATCHES = f"WITH {_CTE_MATCHES}\nSELECT * FROM silver_matches"

LATEST_PLAYER_STATS = f"WITH {_CTE_PLAYERS}\nSELECT * FROM silver_players"

LATEST_TEAM_STATS = (
    f"WITH bronze_teams AS ({_bronze('team_match_raw', False)})\n"
    + _latest("bronze_teams", _TEAM_COLS, "match_id, team_id", "ingested_at DESC NULLS LAST, side ASC NULLS LAST")
)

LATEST_SHOTS = (
    f"WITH {_CTE_MATCHES},\n"
    f"bronze_shots AS ({_bronze('shots_raw', False)}),\n"
    f"picked_shots AS ({_latest('bronze_shots', _SHOT_COLS, 'shot_id', 'ingested_at DESC NULLS LAST, match_id ASC NULLS LAST')})\n"
    + _team_join("picked_shots", [c for c in _SHOT_COLS if c not in _INGEST] + ["team_id", "team_name"])
)

_VALUATION_COLS = _names("squad_snapshots")
_SHIFTED = "coalesce(regexp_full_match(foot, '\\d+,\\d+m'), false)"

_CTE_VALUATIONS = (
    "picked_values AS ("
    + _latest("(SELECT * FROM squad_snapshots WHERE player_id IS NOT NULL)", _VALUATION_COLS, "player_id, club_id, season_id",
              "ingested_date DESC NULLS LAST, ingested_at DESC NULLS LAST, name ASC NULLS LAST")
    + "),\nsilver_values AS (SELECT "
    + ", ".join(
        f"CASE WHEN {_SHIFTED} AND height IS NULL THEN foot ELSE height END AS height" if c == "height" else
        f"CASE WHEN {_SHIFTED} THEN NULL ELSE foot END AS foot" if c == "foot" else c
        for c in _VALUATION_COLS
    )
    + " FROM picked_values)"
)

LATEST_VALUATIONS = f"WITH {_CTE_VALUATIONS}\nSELECT * FROM silver_values"

MARKET_VALUES = f"WITH {_CTE_VALUATIONS}\nSELECT * EXCLUDE (ingested_at) FROM silver_values"

_WAGE_COLS = _names("wage_reports")
_CTE_WAGES = (
    "reported AS (SELECT * FROM wage_reports WHERE wage_eur_weekly > 0 AND on_loan IS DISTINCT FROM true),\n"
    "silver_wages AS (SELECT " + ", ".join(_WAGE_COLS) + f", CAST({_round('wage_eur_weekly * 52.0', 0)} AS BIGINT) AS wage_eur_annual FROM ("
    + _latest("reported", _WAGE_COLS, f"{_norm('player_name')}, {_norm('club_name')}, league_name",
              "ingested_date DESC NULLS LAST, wage_eur_weekly DESC NULLS LAST")
    + "))"
)

LATEST_WAGES = f"WITH {_CTE_WAGES}\nSELECT * FROM silver_wages"

_ESTIMATE_COLS = _names("wage_estimates_raw")
_CTE_ESTIMATES = (
    "silver_estimates AS (SELECT "
    + ", ".join(f"{_norm('player_name')} AS player_name" if c == "player_name" else c for c in _ESTIMATE_COLS)
    + " FROM ("
    + _latest("wage_estimates_raw", _ESTIMATE_COLS, _norm("player_name"),
              "prediction_date DESC NULLS LAST, predicted_wage_eur_weekly DESC NULLS LAST, club_name ASC NULLS LAST")
    + "))"
)

LATEST_WAGE_ESTIMATES = f"WITH {_CTE_ESTIMATES}\nSELECT * FROM silver_estimates"

PLAYER_SEASON_STATS = f"WITH {_CTE_PLAYER_SEASON}\nSELECT * FROM player_season"

_TEAM_MEANS = [
    ("avg_possession", "possession_pct", 1), ("avg_shots", "total_shots", 1),
    ("avg_sot", "shots_on_target", 1), ("avg_tackles", "total_tackles", 1),
    ("avg_interceptions", "interceptions", 1), ("avg_corners", "corners", 1),
    ("avg_fouls", "fouls", 1), ("avg_big_chances", "big_chances", 1),
    ("avg_dribbles_completed", "dribbles_completed", 1), ("avg_aerial_won", "aerial_duels_won", 1),
    ("avg_passes", "total_passes", 0), ("avg_yellows", "yellow_cards", 2),
]

TEAM_SEASON_STATS = (
    f"WITH bronze_teams AS ({_bronze('team_match_raw', False)}),\n"
    f"silver_teams AS ({_latest('bronze_teams', _TEAM_COLS, 'match_id, team_id', 'ingested_at DESC NULLS LAST, side ASC NULLS LAST')})\n"
    "SELECT team_id, team_name, league_name, dataset_source, tournament_id, season_id, count(DISTINCT match_id) AS matches, "
    + ", ".join(f"{_round(f'avg({c})', d)} AS {o}" for o, c, d in _TEAM_MEANS)
    + f", {_round(_div('avg(accurate_passes)', 'avg(total_passes)') + ' * 100.0', 1)} AS avg_pass_acc_pct"
    + f", {_round('avg(CASE WHEN total_aerial_duels > 0 THEN aerial_duels_won * 100.0 / total_aerial_duels END)', 1)} AS avg_aerial_win_pct"
    + " FROM silver_teams GROUP BY ALL"
)

_BENCHMARK_MEANS = [
    ("avg_rating", "avg_rating", 2), ("avg_touches_p90", "touches_p90", 2),
    ("avg_goals_p90", "goals_p90", 3), ("avg_assists_p90", "assists_p90", 3),
    ("avg_shots_p90", "shots_p90", 3), ("avg_xg", "avg_xg_per_match", 3),
    ("avg_key_passes_p90", "key_passes_p90", 3), ("avg_tackles_p90", "tackles_p90", 3),
    ("avg_interceptions_p90", "interceptions_p90", 3), ("avg_yellows_p90", "yellows_p90", 3),
    ("avg_pass_acc_pct", "pass_acc_pct", 1), ("avg_aerial_win_pct", "aerial_win_pct", 1),
    ("avg_duel_win_pct", "duel_win_pct", 1),
]

LEAGUE_BENCHMARKS = (
    f"WITH {_CTE_PLAYER_SEASON}\n"
    "SELECT league_name, tournament_id, season_id, position, count(DISTINCT player_id) AS players, "
    + ", ".join(f"{_round(f'avg({src})', d)} AS {out}" for out, src, d in _BENCHMARK_MEANS)
    + " FROM player_season WHERE total_minutes >= 450 GROUP BY ALL"
)

_CTE_SCOUTING = (
    f"{_CTE_PLAYER_SEASON},\n{_CTE_VALUATIONS},\n{_CTE_WAGES},\n{_CTE_ESTIMATES},\n"
    "value_per_name AS ("
    + _latest(f"(SELECT *, {_norm('name')} AS nk, {_norm('club_name')} AS ck FROM silver_values)",
              ["nk", "ck", "player_id", "position", "nationality", "age", "market_value_eur", "contract_expiry"],
              "nk, ck", "season_id DESC NULLS LAST, market_value_eur DESC NULLS LAST")
    + "),\nscouting AS (SELECT ps.*, al.tm_club_name, v.player_id AS tm_player_id, "
    "coalesce(v.position, ps.position) AS tm_position, v.nationality, v.age, v.market_value_eur, v.contract_expiry, "
    f"coalesce(w.wage_eur_annual, CAST({_round('e.predicted_wage_eur_annual', 0)} AS BIGINT)) AS wage_eur_annual, "
    "CASE WHEN w.wage_eur_annual IS NOT NULL THEN 'capology_actual' "
    "WHEN e.predicted_wage_eur_annual IS NOT NULL THEN 'bqml_estimate' END AS wage_source "
    "FROM player_season ps "
    f"LEFT JOIN club_aliases al ON {_norm('ps.team_name')} = {_norm('al.sofascore_team_name')} "
    f"AND {_norm('ps.league_name')} = {_norm('al.league_name')} "
    f"LEFT JOIN value_per_name v ON {_norm('ps.player_name')} = v.nk "
    f"AND coalesce({_norm('al.tm_club_name')}, {_norm('ps.team_name')}) = v.ck "
    f"LEFT JOIN silver_wages w ON {_norm('ps.player_name')} = {_norm('w.player_name')} "
    f"AND {_norm('ps.team_name')} = {_norm('w.club_name')} "
    f"LEFT JOIN silver_estimates e ON {_norm('ps.player_name')} = e.player_name)"
)

SCOUTING_PLAYER_SEASON = f"WITH {_CTE_SCOUTING}\nSELECT * FROM scouting"

VALUATION_HISTORY = (
    "SELECT player_id, name, club_id, club_name, season_id, market_value_eur, ingested_date, "
    "CAST(row_number() OVER (PARTITION BY player_id, club_id, season_id "
    "ORDER BY ingested_date DESC NULLS LAST, ingested_at DESC NULLS LAST, player_id ASC NULLS FIRST, name ASC NULLS FIRST, "
    "club_id ASC NULLS FIRST, club_name ASC NULLS FIRST, season_id ASC NULLS FIRST, market_value_eur ASC NULLS FIRST"
    ") AS BIGINT) AS snapshot_rank "
    "FROM squad_snapshots WHERE market_value_eur IS NOT NULL"
)

WAGE_HISTORY = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY "
    f"{_norm('player_name')}, {_norm('club_name')}, league_name "
    "ORDER BY ingested_date DESC NULLS LAST, wage_eur_weekly DESC NULLS LAST, player_name ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _names("wage_reports"))
    + ") AS BIGINT) AS snapshot_rank "
    f"FROM (SELECT DISTINCT *, CAST({_round('wage_eur_weekly * 52.0', 0)} AS BIGINT) AS wage_eur_annual FROM wage_reports "
    "WHERE wage_eur_weekly > 0 AND on_loan IS DISTINCT FROM true)"
)

WAGE_BENCHMARKS = (
    f"WITH {_CTE_VALUATIONS},\n{_CTE_WAGES},\n"
    "joined AS (SELECT w.*, v.market_value_eur FROM silver_wages w LEFT JOIN silver_values v "
    f"ON {_norm('w.player_name')} = {_norm('v.name')} AND {_norm('w.club_name')} = {_norm('v.club_name')})\n"
    "SELECT league_name, position_group, min(league_tier) AS league_tier, count(*) AS player_count, "
    f"{_round('avg(wage_eur_annual)', 0)} AS avg_wage_eur, {_round('avg(market_value_eur)', 0)} AS avg_value_eur, "
    f"{_round(_div('avg(wage_eur_annual)', 'avg(market_value_eur)') + ' * 100.0', 2)} AS wage_to_value_pct, "
    "quantile_cont(wage_eur_annual, 0.25) AS p25_wage_eur, quantile_cont(wage_eur_annual, 0.5) AS p50_wage_eur, "
    "quantile_cont(wage_eur_annual, 0.75) AS p75_wage_eur "
    "FROM joined WHERE league_name IS NOT NULL AND position_group IS NOT NULL GROUP BY ALL"
)

# The focal club's valuation-feed name, lower-cased.
_FOCAL = "atlético jarepri"

CLUB_ROWS = f"SELECT * FROM squad_snapshots WHERE contains(lower(club_name), '{_FOCAL}')"

_CTE_CLUB_SQUAD = (
    "club_squad AS ("
    + _latest(f"({CLUB_ROWS})", _VALUATION_COLS, "player_id",
              "ingested_date DESC NULLS LAST, ingested_at DESC NULLS LAST, season_id DESC NULLS LAST")
    + ")"
)

LATEST_CLUB_SQUAD = f"WITH {_CTE_CLUB_SQUAD}\nSELECT * FROM club_squad"

SQUAD_FINANCES = (
    f"WITH {_CTE_CLUB_SQUAD}\n"
    "SELECT player_id, name, position, age, nationality, height, foot, jersey_number, date_of_birth, joined_date, "
    "signed_from, signing_fee, contract_expiry, market_value_eur, club_name, season_id FROM club_squad"
)

CURRENT_SQUAD = (
    f"WITH {_CTE_CLUB_SQUAD}\n"
    "SELECT name, position, age, nationality, height, market_value_eur, jersey_number, player_id, "
    "CAST(CASE WHEN contains(position, 'Portero') THEN 1 "
    "WHEN contains(position, 'entral') OR contains(position, 'efensa') THEN 2 "
    "WHEN contains(position, 'entro') OR contains(position, 'Pivote') OR contains(position, 'Medio') THEN 3 "
    "ELSE 4 END AS BIGINT) AS bucket "
    "FROM club_squad WHERE ingested_date = (SELECT max(ingested_date) FROM club_squad)"
)

# Query name -> statement.
STATEMENTS = {
    "union_matches": UNION_MATCHES,
    "union_player_stats": UNION_PLAYER_STATS,
    "union_team_stats": UNION_TEAM_STATS,
    "union_shots": UNION_SHOTS,
    "latest_matches": LATEST_MATCHES,
    "latest_player_stats": LATEST_PLAYER_STATS,
    "latest_team_stats": LATEST_TEAM_STATS,
    "latest_shots": LATEST_SHOTS,
    "latest_valuations": LATEST_VALUATIONS,
    "latest_wages": LATEST_WAGES,
    "latest_wage_estimates": LATEST_WAGE_ESTIMATES,
    "market_values": MARKET_VALUES,
    "player_season_stats": PLAYER_SEASON_STATS,
    "team_season_stats": TEAM_SEASON_STATS,
    "league_benchmarks": LEAGUE_BENCHMARKS,
    "scouting_player_season": SCOUTING_PLAYER_SEASON,
    "valuation_history": VALUATION_HISTORY,
    "wage_history": WAGE_HISTORY,
    "wage_benchmarks": WAGE_BENCHMARKS,
    "club_rows": CLUB_ROWS,
    "latest_club_squad": LATEST_CLUB_SQUAD,
    "squad_finances": SQUAD_FINANCES,
    "current_squad": CURRENT_SQUAD,
}

# The focal club's match-feed team id.
_FOCAL_TEAM = "1001"

_CTE_TEAMS = (
    f"bronze_teams AS ({_bronze('team_match_raw', False)}),\n"
    f"silver_teams AS ({_latest('bronze_teams', _TEAM_COLS, 'match_id, team_id', 'ingested_at DESC NULLS LAST, side ASC NULLS LAST')})"
)

CLUB_MATCHES = (
    f"WITH {_CTE_MATCHES},\n{_CTE_TEAMS},\n"
    "own AS (SELECT *, home_team_id = '" + _FOCAL_TEAM + "' AS at_home FROM silver_matches "
    "WHERE home_team_id = '" + _FOCAL_TEAM + "' OR away_team_id = '" + _FOCAL_TEAM + "'),\n"
    "sides AS (SELECT match_id, match_date, tournament_id, season_id, league_name, "
    "CASE WHEN at_home THEN 'home' ELSE 'away' END AS venue, "
    "CASE WHEN at_home THEN away_team_name ELSE home_team_name END AS opponent, "
    "CASE WHEN at_home THEN home_score ELSE away_score END AS goals_for, "
    "CASE WHEN at_home THEN away_score ELSE home_score END AS goals_against FROM own)\n"
    "SELECT s.*, CASE WHEN s.goals_for > s.goals_against THEN 'W' WHEN s.goals_for = s.goals_against THEN 'D' ELSE 'L' END AS result, "
    "t.possession_pct, t.total_shots, t.shots_on_target, t.total_passes, t.accurate_passes, t.total_tackles, "
    "t.interceptions, t.fouls, t.big_chances, t.corners "
    "FROM sides s LEFT JOIN (SELECT * FROM silver_teams WHERE team_id = '" + _FOCAL_TEAM + "') t ON s.match_id = t.match_id"
)

DIM_TEAM = (
    f"WITH {_CTE_MATCHES},\n"
    "sides AS (SELECT home_team_id AS team_id, home_team_name AS team_name, match_date, match_id FROM silver_matches "
    "UNION ALL SELECT away_team_id, away_team_name, match_date, match_id FROM silver_matches)\n"
    "SELECT team_id, team_name FROM ("
    + _latest("(SELECT * FROM sides WHERE team_id IS NOT NULL)", ["team_id", "team_name", "match_date", "match_id"], "team_id",
              "match_date ASC NULLS LAST, match_id ASC NULLS LAST")
    + ")"
)

DIM_LEAGUE = (
    f"WITH {_CTE_MATCHES},\n"
    "newest AS ("
    + _latest("(SELECT tournament_id, league_name, dataset_source, match_date, match_id FROM silver_matches WHERE tournament_id IS NOT NULL)",
              ["tournament_id", "league_name", "dataset_source", "match_date", "match_id"], "tournament_id",
              "match_date DESC NULLS LAST, match_id DESC NULLS LAST")
    + ")\nSELECT n.tournament_id, n.league_name, n.dataset_source, lp.country FROM newest n "
    "LEFT JOIN league_params lp ON n.tournament_id = lp.tournament_id"
)

_LATEST_SEASON = (
    "qualifying AS (SELECT * FROM {src} WHERE total_minutes >= 450 AND league_name IS NOT NULL),\n"
    "seasons AS (SELECT league_name AS ls_league, max(TRY_CAST(season_id AS BIGINT)) AS ls_season FROM qualifying GROUP BY 1),\n"
    "latest_rows AS (SELECT q.* FROM qualifying q JOIN seasons s ON q.league_name = s.ls_league "
    "AND TRY_CAST(q.season_id AS BIGINT) = s.ls_season)"
)

FIT_CANDIDATES = (
    f"WITH {_CTE_PLAYER_SEASON},\n" + _LATEST_SEASON.format(src="player_season") + "\n"
    "SELECT DISTINCT player_name, team_name, league_name, season_id, position, avg_rating FROM latest_rows "
    "WHERE league_name <> '1RFEF'"
)

SCOUTING_POOL = (
    f"WITH {_CTE_SCOUTING},\n" + _LATEST_SEASON.format(src="scouting") + "\n"
    "SELECT player_name, team_name, league_name, season_id, coalesce(tm_position, position) AS position, "
    "position AS sofascore_position, avg_rating, age, nationality, market_value_eur FROM latest_rows"
)

FIT_SCORES = (
    f"WITH {_CTE_PLAYER_SEASON},\n"
    "parts AS (SELECT ps.player_id, ps.team_name, ps.league_name, ps.dataset_source, ps.tournament_id, ps.season_id, "
    "CASE ps.position WHEN 'F' THEN 3.0 WHEN 'M' THEN 2.0 ELSE 1.0 END AS p_need, "
    "least((coalesce(ps.goals_p90, 0.0) + coalesce(ps.assists_p90, 0.0)) * 3.0 "
    "+ (CASE WHEN ps.avg_rating IS NULL OR ps.avg_rating = 0 THEN 6.5 ELSE ps.avg_rating END - 6.0) * 0.5, 4.0) AS p_output, "
    "least((coalesce(lp.league_quality, 1.2) - 1.0) * 2.0, 2.0) AS p_league, "
    "least(CAST(coalesce(ps.total_minutes, 0) AS DOUBLE) / 2000.0, 1.0) AS p_exp "
    "FROM player_season ps LEFT JOIN league_params lp ON ps.tournament_id = lp.tournament_id)\n"
    "SELECT player_id, team_name, league_name, dataset_source, tournament_id, season_id, "
    f"{_round('p_need', 2)} AS need, {_round('p_output', 2)} AS output, {_round('p_league', 2)} AS league, "
    f"{_round('p_exp', 2)} AS experience, {_round('least(p_need + p_output + p_league + p_exp, 10.0)', 1)} AS fit_score FROM parts"
)

WAGE_COVERAGE = (
    f"WITH {_CTE_SCOUTING},\n"
    "tagged AS (SELECT league_name, coalesce(wage_source, 'none') AS wage_source, player_id FROM scouting)\n"
    "SELECT league_name, wage_source, count(*) AS rows, count(DISTINCT player_id) AS players FROM tagged GROUP BY ALL "
    "UNION ALL SELECT 'ALL', wage_source, count(*), count(DISTINCT player_id) FROM tagged GROUP BY wage_source"
)

STATEMENTS.update({
    "club_matches": CLUB_MATCHES,
    "dim_team": DIM_TEAM,
    "dim_league": DIM_LEAGUE,
    "fit_candidates": FIT_CANDIDATES,
    "scouting_pool": SCOUTING_POOL,
    "fit_scores": FIT_SCORES,
    "wage_coverage": WAGE_COVERAGE,
})

_AS_OF = "DATE '2026-08-01'"

STALE_TABLES = (
    "WITH newest AS ("
    "SELECT 'fixtures_raw' AS table_name, max(ingested_date) AS newest_date FROM fixtures_raw "
    "UNION ALL SELECT 'squad_snapshots', max(ingested_date) FROM squad_snapshots "
    "UNION ALL SELECT 'wage_reports', max(ingested_date) FROM wage_reports "
    "UNION ALL SELECT 'wage_estimates_raw', max(prediction_date) FROM wage_estimates_raw)\n"
    f"SELECT table_name, newest_date, CAST({_AS_OF} - newest_date AS BIGINT) AS age_days, "
    f"newest_date IS NULL OR {_AS_OF} - newest_date > 100 AS stale FROM newest"
)

MATCH_RATE_REGRESSIONS = (
    f"WITH {_CTE_SCOUTING},\n"
    "rates AS (SELECT league_name, count(*) AS rows, "
    f"{_round('count(tm_player_id) * 100.0 / count(*)', 1)} AS linked_pct "
    "FROM scouting WHERE total_minutes >= 450 GROUP BY league_name HAVING count(*) >= 20)\n"
    f"SELECT r.league_name, r.rows, r.linked_pct, b.baseline_pct, {_round('b.baseline_pct - r.linked_pct', 1)} AS drop "
    "FROM rates r JOIN link_baseline b ON r.league_name = b.league_name "
    f"WHERE {_round('b.baseline_pct - r.linked_pct', 1)} > 5"
)

WAGE_TRAINING_SET = (
    f"WITH {_CTE_WAGES},\n"
    "values_cut AS ("
    + _latest(f"(SELECT *, {_norm('name')} AS vn, {_norm('club_name')} AS vc FROM squad_snapshots WHERE market_value_eur > 0)",
              ["vn", "vc", "market_value_eur"], "vn, vc", "ingested_date DESC NULLS LAST, market_value_eur DESC NULLS LAST")
    + ")\nSELECT DISTINCT ln(w.wage_eur_weekly) AS ln_wage, ln(v.market_value_eur) AS ln_value, w.position_group "
    "FROM silver_wages w JOIN values_cut v "
    f"ON {_norm('w.player_name')} = v.vn AND {_norm('w.club_name')} = v.vc "
    "WHERE w.wage_eur_weekly > 0 AND w.position_group IS NOT NULL"
)

_CTE_RESOLVED_BODY = (
    f"{_CTE_VALUATIONS},\n"
    "team_keys AS (SELECT nk, lk, min(team_id) AS rid FROM ("
    f"SELECT home_team_id AS team_id, {_norm('home_team_name')} AS nk, {_norm('league_name')} AS lk FROM silver_matches "
    f"UNION ALL SELECT away_team_id, {_norm('away_team_name')}, {_norm('league_name')} FROM silver_matches) GROUP BY nk, lk),\n"
    f"club_keys AS (SELECT {_norm('club_name')} AS nk, {_norm('league_name')} AS lk, min(club_id) AS rid FROM silver_values GROUP BY ALL),\n"
    "resolved AS (SELECT a.*, t.rid AS resolved_team_id, c.rid AS resolved_club_id FROM club_aliases a "
    f"LEFT JOIN team_keys t ON {_norm('a.sofascore_team_name')} = t.nk AND {_norm('a.league_name')} = t.lk "
    f"LEFT JOIN club_keys c ON {_norm('a.tm_club_name')} = c.nk AND {_norm('a.league_name')} = c.lk)"
)

_CTE_RESOLVED = f"{_CTE_MATCHES},\n{_CTE_RESOLVED_BODY}"

RESOLVE_CLUB_IDS = f"WITH {_CTE_RESOLVED}\nSELECT * FROM resolved"

LINK_CANDIDATES = (
    f"WITH {_CTE_PLAYERS},\n{_CTE_RESOLVED_BODY},\n"
    "mf_names AS (SELECT player_id, min(player_name) AS nm FROM silver_players GROUP BY player_id),\n"
    "mf_teams AS (SELECT DISTINCT player_id, team_id FROM silver_players WHERE team_id <> ''),\n"
    "tm_names AS (SELECT player_id, min(name) AS nm FROM silver_values GROUP BY player_id),\n"
    "tm_clubs AS (SELECT DISTINCT player_id, club_id FROM silver_values WHERE club_id <> ''),\n"
    "links AS (SELECT DISTINCT resolved_team_id AS t, resolved_club_id AS c FROM resolved "
    "WHERE resolved_team_id IS NOT NULL AND resolved_club_id IS NOT NULL)\n"
    "SELECT DISTINCT mt.player_id AS sofascore_player_id, mn.nm AS sofascore_player_name, "
    "tc.player_id AS tm_player_id, tn.nm AS tm_player_name "
    "FROM mf_teams mt JOIN links l ON mt.team_id = l.t JOIN tm_clubs tc ON tc.club_id = l.c "
    "JOIN mf_names mn ON mn.player_id = mt.player_id JOIN tm_names tn ON tn.player_id = tc.player_id"
)

INGEST_SUMMARY = (
    "WITH fetched AS (SELECT match_id, ingested_at, bool_or(minutes_played IS NOT NULL OR total_passes IS NOT NULL "
    "OR touches IS NOT NULL OR rating IS NOT NULL) AS has_stats, count(*) AS n FROM player_match_raw GROUP BY ALL),\n"
    "runs AS (SELECT ingested_at FROM fixtures_raw UNION SELECT ingested_at FROM player_match_raw "
    "UNION SELECT ingested_at FROM shots_raw UNION SELECT ingested_at FROM team_match_raw)\n"
    "SELECT r.ingested_at, "
    "coalesce((SELECT count(*) FROM fixtures_raw x WHERE x.ingested_at = r.ingested_at), 0) AS match_rows, "
    "coalesce((SELECT count(*) FROM player_match_raw x WHERE x.ingested_at = r.ingested_at), 0) AS player_rows, "
    "coalesce((SELECT count(*) FROM shots_raw x WHERE x.ingested_at = r.ingested_at), 0) AS shot_rows, "
    "coalesce((SELECT count(*) FROM team_match_raw x WHERE x.ingested_at = r.ingested_at), 0) AS team_stat_rows, "
    "coalesce((SELECT CAST(sum(n) AS BIGINT) FROM fetched f WHERE f.ingested_at = r.ingested_at AND NOT f.has_stats), 0) "
    "AS dropped_player_rows FROM runs r"
)

STATEMENTS.update({
    "stale_tables": STALE_TABLES,
    "match_rate_regressions": MATCH_RATE_REGRESSIONS,
    "wage_training_set": WAGE_TRAINING_SET,
    "resolve_club_ids": RESOLVE_CLUB_IDS,
    "link_candidates": LINK_CANDIDATES,
    "ingest_summary": INGEST_SUMMARY,
})

SEASON_CATALOG = (
    "WITH docs AS (SELECT tournament_id, body FROM feed_documents WHERE doc_kind = 'seasons'),\n"
    "items AS (SELECT d.tournament_id, unnest(CAST(json_extract(d.body, '$.seasons') AS JSON[])) AS s FROM docs d)\n"
    "SELECT DISTINCT i.tournament_id, coalesce(lp.league_name, 'tournament_' || i.tournament_id) AS league_name, "
    "json_extract_string(i.s, '$.id') AS season_id, json_extract_string(i.s, '$.name') AS season_name "
    "FROM items i LEFT JOIN league_params lp ON i.tournament_id = lp.tournament_id"
)

STATEMENTS["season_catalog"] = SEASON_CATALOG

# A competition page's club link: slug, club id and anchor text.
_CLUB_LINK = r'<a[^>]*href="/([^/"]+)/startseite/verein/(\d+)[^"]*"[^>]*>(.*?)</a>'

EXTRACT_CLUBS = (
    "WITH pages AS (SELECT doc_id, league_code, body FROM feed_documents WHERE doc_kind = 'competition'),\n"
    f"links AS (SELECT doc_id, league_code, unnest(regexp_extract_all(body, '{_CLUB_LINK}', 0)) AS a, "
    "generate_subscripts(regexp_extract_all(body, '" + _CLUB_LINK + "', 0), 1) AS pos FROM pages),\n"
    "parts AS (SELECT doc_id, league_code, pos, "
    f"regexp_extract(a, '{_CLUB_LINK}', 2) AS club_id, regexp_extract(a, '{_CLUB_LINK}', 1) AS club_slug, "
    f"trim(regexp_replace(regexp_extract(a, '{_CLUB_LINK}', 3), '<[^>]*>', '', 'g')) AS club_name FROM links)\n"
    "SELECT doc_id, league_code, club_id, club_slug, club_name FROM ("
    "SELECT *, row_number() OVER (PARTITION BY doc_id, club_id ORDER BY pos) AS rn_ FROM parts) WHERE rn_ = 1"
)

STATEMENTS["extract_clubs"] = EXTRACT_CLUBS
