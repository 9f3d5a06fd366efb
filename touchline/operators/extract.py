"""Payload extraction: landed JSON and HTML documents into raw rows.

Documents are parsed once into VARIANT with ``try_parse_json``; typed leaves
come out through ``try_variant_get``, which truncates a JSON number such as
3.7 to 3 for a whole-number column, reads the string "3" as 3 and gives NULL
for the string "3.7" or a missing key.  An unparseable document yields NULL
and therefore no rows.  HTML pages are cut with regular expressions, all in
native Spark expressions, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.common import latest, round_half_up, utc_date
from touchline.sources.schemas import PLAYER_DOUBLE_STATS, PLAYER_LONG_STATS, TEAM_STATS, VALUATION_COLUMNS, WAGE_COLUMNS


def vget(v: Column, path: str, dtype: str) -> Column:
    return F.try_variant_get(v, path, dtype)


def documents_of(documents: DataFrame, kind: str) -> DataFrame:
    return documents.filter(F.col("doc_kind") == kind)


def parsed(documents: DataFrame, kind: str) -> DataFrame:
    """Documents of one kind with their body parsed (NULL when invalid)."""
    return documents_of(documents, kind).withColumn("_v", F.try_parse_json("body"))


def unparseable(documents: DataFrame, kinds: list[str]) -> DataFrame:
    """JSON documents of the given kinds whose body is not valid JSON."""
    return documents.filter(F.col("doc_kind").isin(kinds) & F.try_parse_json("body").isNull()).select(
        "doc_id", "doc_kind", "ingested_at"
    )


def _event_fields(e: Column) -> list[Column]:
    return [
        vget(e, "$.id", "string").alias("event_id"),
        vget(e, "$.startTimestamp", "bigint").alias("start_ts"),
        vget(e, "$.roundInfo.round", "bigint").alias("round"),
    ]


def _event_filter(status: Column, start: Column, since: int | None) -> Column:
    cond = F.coalesce(status == "finished", F.lit(False))
    if since is not None:
        cond = cond & (F.coalesce(start, F.lit(0)) >= since)
    return cond


def finished_event_rows(documents: DataFrame, round_start: int = 1, since: int | None = None) -> DataFrame:
    """Finished events of round documents, keeping the event payload."""
    docs = parsed(documents, "round")
    ev = docs.select(
        "doc_id", "tournament_id", "season_id", "ingested_at",
        F.explode(vget(F.col("_v"), "$.events", "array<variant>")).alias("_e"),
    )
    ev = ev.select("*", *_event_fields(F.col("_e")), vget(F.col("_e"), "$.status.type", "string").alias("_status"))
    keep = _event_filter(F.col("_status"), F.col("start_ts"), since) & F.coalesce(F.col("round") >= round_start, F.lit(False))
    return ev.filter(keep).drop("_status")


def finished_events(documents: DataFrame, round_start: int = 1, since: int | None = None) -> DataFrame:
    """One row per finished event listed in a round document."""
    return finished_event_rows(documents, round_start, since).select(
        "doc_id", "event_id", "start_ts", "round", "tournament_id", "season_id", "ingested_at"
    )


def cup_tree_ids(documents: DataFrame) -> DataFrame:
    """Every event id under cupTrees > rounds > blocks > events, in order."""
    docs = parsed(documents, "cuptree")
    trees = vget(F.col("_v"), "$.cupTrees", "array<struct<rounds:array<struct<blocks:array<struct<events:array<string>>>>>>>")
    empty = F.array().cast("array<string>")

    def blocks(r):
        return F.flatten(F.coalesce(F.transform(r["blocks"], lambda b: F.coalesce(b["events"], empty)), F.array(empty)))

    def rounds(t):
        return F.flatten(F.coalesce(F.transform(t["rounds"], blocks), F.array(empty)))

    ids = F.flatten(F.coalesce(F.transform(trees, rounds), F.array(empty)))
    return docs.filter(F.col("_v").isNotNull()).select(
        "doc_id", "tournament_id", "season_id", "ingested_at", F.filter(ids, lambda x: x.isNotNull()).alias("ids")
    )


def cup_event_rows(documents: DataFrame, cap: int = 50, since: int | None = None) -> DataFrame:
    """Finished cup events listed by bracket documents, with the event payload."""
    trees = cup_tree_ids(documents).filter(F.size("ids") <= cap)
    listed = trees.select(
        F.col("doc_id"), "tournament_id", "season_id", "ingested_at",
        F.explode(F.array_distinct("ids")).alias("event_id"),
    )
    events = parsed(documents, "event").select(
        F.col("doc_id").alias("event_doc_id"), F.col("ingested_at").alias("_e_at"),
        vget(F.col("_v"), "$.event", "variant").alias("_e"),
    ).filter(F.col("_e").isNotNull())
    events = events.select("*", *[c.alias("_ev_" + n) for c, n in zip(_event_fields(F.col("_e")), ["event_id", "start_ts", "round"])],
                           vget(F.col("_e"), "$.status.type", "string").alias("_status"))
    newest = latest(events.withColumn("_e_json", F.to_json("_e")).drop("_e"), ["_ev_event_id"],
                    [("_e_at", "desc"), ("event_doc_id", "desc")])
    j = listed.join(newest, listed["event_id"] == newest["_ev_event_id"])
    j = j.filter(_event_filter(F.col("_status"), F.col("_ev_start_ts"), since))
    return j.select(
        "doc_id", "event_id", "event_doc_id", F.col("_ev_start_ts").alias("start_ts"), F.col("_ev_round").alias("round"),
        "tournament_id", "season_id", "ingested_at", F.parse_json("_e_json").alias("_e"),
    )


def cup_events(documents: DataFrame, cap: int = 50, since: int | None = None) -> DataFrame:
    """One row per (bracket document, finished cup event); brackets listing more
    than ``cap`` ids, repeats included, yield nothing."""
    return cup_event_rows(documents, cap, since).select("doc_id", "event_id", "event_doc_id", "start_ts", "round")


def _league_names(leagues: DataFrame) -> DataFrame:
    return leagues.select(F.col("tournament_id").alias("_ln_tid"), F.col("league_name").alias("_ln_name"))


def flatten_matches(events: DataFrame, leagues: DataFrame) -> DataFrame:
    """Selected events (with ``_e`` payload and document context) into the
    15-column raw match row."""
    e = F.col("_e")
    start = vget(e, "$.startTimestamp", "bigint")
    names = _league_names(leagues)
    j = events.join(names, events["tournament_id"] == names["_ln_tid"], "left")
    return j.select(
        vget(e, "$.id", "string").alias("match_id"),
        F.when(F.coalesce(start, F.lit(0)) == 0, F.lit(None)).otherwise(utc_date(F.timestamp_seconds(start))).alias("match_date"),
        vget(e, "$.roundInfo.round", "bigint").alias("match_round"),
        "tournament_id", "season_id",
        F.coalesce(F.col("_ln_name"), F.concat(F.lit("tournament_"), F.col("tournament_id"))).alias("league_name"),
        utc_date(F.col("ingested_at")).alias("ingested_date"),
        "ingested_at",
        F.coalesce(vget(e, "$.homeTeam.id", "string"), F.lit("")).alias("home_team_id"),
        vget(e, "$.homeTeam.name", "string").alias("home_team_name"),
        F.coalesce(vget(e, "$.awayTeam.id", "string"), F.lit("")).alias("away_team_id"),
        vget(e, "$.awayTeam.name", "string").alias("away_team_name"),
        vget(e, "$.status.type", "string").alias("status"),
        vget(e, "$.homeScore.current", "bigint").alias("home_score"),
        vget(e, "$.awayScore.current", "bigint").alias("away_score"),
    )


def landed_matches(documents: DataFrame, leagues: DataFrame, round_start: int = 1, since: int | None = None, cap: int = 50) -> DataFrame:
    """Match rows from round documents and from cup brackets with their events."""
    cols = ["tournament_id", "season_id", "ingested_at", "_e"]
    rounds = finished_event_rows(documents, round_start, since).select(*cols)
    cups = cup_event_rows(documents, cap, since).select(*cols)
    return flatten_matches(rounds.unionByName(cups), leagues)


def _match_context(matches: DataFrame) -> DataFrame:
    """One context row per match id: the newest flattened match row."""
    m = latest(matches.select("match_id", "match_date", "match_round", "league_name", "home_team_id",
                              "home_team_name", "away_team_id", "away_team_name", "ingested_at"),
               ["match_id"], [("ingested_at", "desc")])
    return m.select(*[F.col(c).alias(f"_mc_{c}") for c in m.columns])


def _with_context(docs: DataFrame, matches: DataFrame) -> DataFrame:
    ctx = _match_context(matches)
    return docs.join(ctx, docs["match_id"] == ctx["_mc_match_id"], "left")


def context_out() -> list:
    """The eight match-context columns of an extracted detail row."""
    return [
        "match_id", F.col("_mc_match_date").alias("match_date"), F.col("_mc_match_round").alias("match_round"),
        "tournament_id", "season_id", F.col("_mc_league_name").alias("league_name"),
        utc_date(F.col("ingested_at")).alias("ingested_date"), "ingested_at",
    ]

# Player column -> lineup statistics key.
LINEUP_KEYS = {
    "rating": "rating", "expected_goals": "expectedGoals", "expected_assists": "expectedAssists",
    "minutes_played": "minutesPlayed", "goals": "goals", "goal_assists": "goalAssist",
    "total_passes": "totalPass", "accurate_passes": "accuratePass",
    "total_long_balls": "totalLongBalls", "accurate_long_balls": "accurateLongBalls",
    "total_crosses": "totalCross", "accurate_crosses": "accurateCross", "key_passes": "keyPass",
    "total_shots": "totalShots", "shots_on_target": "onTargetScoringAttempt",
    "aerial_won": "aerialWon", "aerial_lost": "aerialLost", "duel_won": "duelWon", "duel_lost": "duelLost",
    "challenge_lost": "challengeLost", "total_tackle": "totalTackle", "won_tackle": "wonTackle",
    "interceptions": "interceptionWon", "total_clearance": "totalClearance",
    "ball_recovery": "ballRecovery", "dispossessed": "dispossessed", "was_fouled": "wasFouled",
    "fouls": "fouls", "touches": "touches", "possession_lost": "possessionLostCtrl",
    "unsuccessful_touch": "unsuccessfulTouch", "yellow_cards": "yellowCards",
    "red_cards": "redCards", "saves": "saves",
}


def flatten_lineups(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """One 51-column row per listed player (players, then substitutes; home,
    then away), with statistics typed from the lineup payload."""
    docs = parsed(documents, "lineups")
    v = F.col("_v")

    def side(name: str, is_home: bool) -> Column:
        members = F.concat(
            F.coalesce(vget(v, f"$.{name}.players", "array<variant>"), F.array().cast("array<variant>")),
            F.coalesce(vget(v, f"$.{name}.substitutes", "array<variant>"), F.array().cast("array<variant>")),
        )
        team = vget(v, f"$.{name}.team", "variant")
        return F.transform(members, lambda p: F.struct(p.alias("p"), team.alias("t"), F.lit(is_home).alias("is_home")))

    rows = docs.select(
        "doc_id", "match_id", "tournament_id", "season_id", "ingested_at",
        F.inline(F.concat(side("home", True), side("away", False))),
    )
    rows = _with_context(rows, matches)
    p = F.col("p")
    stats = []
    for col in PLAYER_DOUBLE_STATS + PLAYER_LONG_STATS:
        dtype = "double" if col in PLAYER_DOUBLE_STATS else "bigint"
        stats.append(vget(p, f"$.statistics.{LINEUP_KEYS[col]}", dtype).alias(col))
    return rows.select(
        *context_out(),
        F.coalesce(vget(p, "$.player.id", "string"), F.lit("")).alias("player_id"),
        vget(p, "$.player.name", "string").alias("player_name"),
        F.coalesce(vget(F.col("t"), "$.id", "string"), F.lit("")).alias("team_id"),
        vget(F.col("t"), "$.name", "string").alias("team_name"),
        vget(p, "$.position", "string").alias("position"),
        F.col("is_home"),
        F.coalesce(vget(p, "$.substitute", "boolean"), F.lit(False)).alias("is_substitute"),
        F.coalesce(vget(p, "$.captain", "boolean"), F.lit(False)).alias("captain"),
        vget(p, "$.shirtNumber", "bigint").alias("shirt_number"),
        *stats,
    )


# Team column -> statistics item key, for values read from homeValue/awayValue.
TEAM_DIRECT_KEYS = {
    "possession_pct": "ballPossession", "total_shots": "totalShotsOnGoal", "shots_on_target": "shotsOnGoal",
    "shots_off_target": "shotsOffGoal", "blocked_shots": "blockedScoringAttempt", "shots_on_woodwork": "hitWoodwork",
    "shots_inside_box": "totalShotsInsideBox", "shots_outside_box": "totalShotsOutsideBox",
    "big_chances": "bigChanceCreated", "big_chances_scored": "bigChanceScored", "big_chances_missed": "bigChanceMissed",
    "corners": "cornerKicks", "offsides": "offsides", "fouls": "fouls", "yellow_cards": "yellowCards",
    "red_cards": "redCards", "total_passes": "passes", "accurate_passes": "accuratePasses",
    "touches_in_opp_box": "touchesInOppBox", "final_third_entries": "finalThirdEntries",
    "total_tackles": "totalTackle", "won_tackles": "wonTacklePercent", "interceptions": "interceptionWon",
    "clearances": "totalClearance", "ball_recoveries": "ballRecovery", "errors_leading_to_shot": "errorsLeadToShot",
    "goalkeeper_saves": "goalkeeperSaves", "dispossessed": "dispossessed",
}

# (made, total) columns -> item key whose text reads "n/m (p%)".
TEAM_PAIR_KEYS = {
    ("accurate_long_balls", "total_long_balls"): "accurateLongBalls",
    ("accurate_crosses", "total_crosses"): "accurateCross",
    ("ground_duels_won", "total_ground_duels"): "groundDuelsPercentage",
    ("aerial_duels_won", "total_aerial_duels"): "aerialDuelsPercentage",
    ("dribbles_completed", "total_dribbles"): "dribblesPercentage",
    ("final_third_acc", "final_third_total"): "finalThirdPhaseStatistic",
}


def pivot_team_stats(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """A home and an away row of 40 statistics per statistics document.

    The ``ALL`` period is used, else the first; within it the first item
    with a key wins across groups.  A period without groups gives two rows
    without values, a document without periods none.
    """
    docs = parsed(documents, "statistics")
    item_t = "array<struct<key:string,home:string,away:string,homeValue:variant,awayValue:variant>>"
    none = F.array().cast(item_t)
    periods = vget(F.col("_v"), "$.statistics", f"array<struct<period:string,groups:array<struct<statisticsItems:{item_t}>>>>")
    chosen = F.coalesce(F.get(F.filter(periods, lambda p: p["period"] == "ALL"), 0), F.get(periods, 0))
    items = F.flatten(F.transform(F.col("_p")["groups"], lambda g: F.coalesce(g["statisticsItems"], none)))
    base = docs.select("doc_id", "match_id", "tournament_id", "season_id", "ingested_at", chosen.alias("_p")).filter("_p IS NOT NULL")
    base = base.withColumn("_items", F.coalesce(items, none)).drop("_p")

    def of_side(side: str) -> Column:
        own = F.transform("_items", lambda i: F.struct(i["key"].alias("key"), i[side].alias("text"), i[f"{side}Value"].alias("value")))
        return F.struct(F.lit(side).alias("side"), own.alias("_own"))

    rows = base.select("*", F.inline(F.array(of_side("home"), of_side("away")))).drop("_items")

    def first(key: str) -> Column:
        return F.get(F.filter(F.col("_own"), lambda i: i["key"] == key), 0)

    def pair(text: Column, which: int) -> Column:
        both = F.regexp_extract(text, r"^\s*(\d+)\s*/\s*(\d+)", which)
        alone = F.regexp_extract(text, r"^\s*(\d+)\s*$", 1)
        if which == 1:
            val = F.when(both != "", both).when(alone != "", alone)
        else:
            val = F.when(both != "", both)
        return val.cast("bigint")

    cols = {col: vget(first(key)["value"], "$", "bigint") for col, key in TEAM_DIRECT_KEYS.items()}
    for (made, total), key in TEAM_PAIR_KEYS.items():
        cols[made], cols[total] = (pair(first(key)["text"], which) for which in (1, 2))
    rows = rows.select("match_id", "tournament_id", "season_id", "ingested_at", "side", *[v.alias(k) for k, v in cols.items()])
    rows = _with_context(rows, matches)
    team = lambda what: F.when(F.col("side") == "home", F.col(f"_mc_home_team_{what}")).otherwise(F.col(f"_mc_away_team_{what}"))
    return rows.select(*context_out(), team("id").alias("team_id"), team("name").alias("team_name"), "side", *TEAM_STATS)


def flatten_shots(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """One 27-column row per shot-map element."""
    docs = parsed(documents, "shotmap")
    rows = docs.select("doc_id", "match_id", "tournament_id", "season_id", "ingested_at",
                       F.explode(vget(F.col("_v"), "$.shotmap", "array<variant>")).alias("s"))
    rows = _with_context(rows, matches)
    s = F.col("s")
    return rows.select(
        *context_out(),
        F.coalesce(vget(s, "$.id", "string"), F.lit("")).alias("shot_id"),
        F.coalesce(vget(s, "$.player.id", "string"), F.lit("")).alias("player_id"),
        vget(s, "$.player.name", "string").alias("player_name"),
        vget(s, "$.goalMouthLocation", "string").alias("goal_mouth_location"),
        vget(s, "$.bodyPart", "string").alias("body_part"),
        vget(s, "$.shotType", "string").alias("shot_type"),
        vget(s, "$.situation", "string").alias("situation"),
        vget(s, "$.isHome", "boolean").alias("is_home"),
        vget(s, "$.time", "bigint").alias("minute"),
        vget(s, "$.addedTime", "bigint").alias("added_time"),
        vget(s, "$.timeSeconds", "bigint").alias("time_seconds"),
        vget(s, "$.playerCoordinates.x", "double").alias("x"),
        vget(s, "$.playerCoordinates.y", "double").alias("y"),
        vget(s, "$.blockCoordinates.x", "double").alias("block_x"),
        vget(s, "$.blockCoordinates.y", "double").alias("block_y"),
        vget(s, "$.goalMouthCoordinates.x", "double").alias("goal_mouth_x"),
        vget(s, "$.goalMouthCoordinates.y", "double").alias("goal_mouth_y"),
        vget(s, "$.goalMouthCoordinates.z", "double").alias("goal_mouth_z"),
        vget(s, "$.xg", "double").alias("xg"),
    )


def season_catalog(documents: DataFrame, leagues: DataFrame) -> DataFrame:
    """Distinct (tournament, season id, season name) over seasons documents."""
    docs = parsed(documents, "seasons")
    rows = docs.select("tournament_id", F.explode(vget(F.col("_v"), "$.seasons", "array<variant>")).alias("s"))
    names = _league_names(leagues)
    rows = rows.join(names, rows["tournament_id"] == names["_ln_tid"], "left")
    return rows.select(
        "tournament_id",
        F.coalesce(F.col("_ln_name"), F.concat(F.lit("tournament_"), F.col("tournament_id"))).alias("league_name"),
        vget(F.col("s"), "$.id", "string").alias("season_id"),
        vget(F.col("s"), "$.name", "string").alias("season_name"),
    ).distinct()


CLUB_LINK = r'<a[^>]*href="/([^/"]+)/startseite/verein/(\d+)[^"]*"[^>]*>(.*?)</a>'


def extract_clubs(documents: DataFrame) -> DataFrame:
    """Club id, slug and name from competition pages; the first link on a
    page with an id wins."""
    pages = documents_of(documents, "competition")
    links = pages.select("doc_id", "league_code", F.posexplode(F.regexp_extract_all("body", F.lit(CLUB_LINK), 0)).alias("pos", "a"))
    links = links.select(
        "doc_id", "league_code", "pos",
        F.regexp_extract("a", CLUB_LINK, 2).alias("club_id"),
        F.regexp_extract("a", CLUB_LINK, 1).alias("club_slug"),
        F.trim(F.regexp_replace(F.regexp_extract("a", CLUB_LINK, 3), "<[^>]*>", "")).alias("club_name"),
    )
    first = links.groupBy("doc_id", "club_id").agg(
        F.min_by(F.struct("league_code", "club_slug", "club_name"), F.col("pos")).alias("f")
    )
    return first.select("doc_id", "f.league_code", "club_id", "f.club_slug", "f.club_name")


def _blank_null(c: Column) -> Column:
    t = F.trim(F.regexp_replace(c, "<[^>]*>", ""))
    return F.when(t == "", F.lit(None)).otherwise(t)


SQUAD_CONTEXT = ["club_id", "season_id", "league_code", "ingested_at"]


def extract_squad_rows(documents: DataFrame) -> DataFrame:
    """One row of text fields per player row of a squad page."""
    return squad_rows(documents).drop(*SQUAD_CONTEXT)


def squad_rows(documents: DataFrame) -> DataFrame:
    """Text fields of every player row of a squad page, with the page's club, season, league and time.

    Cells after the name block are read from the end of the row, so a row
    with one extra cell before the height is not shifted.
    """
    pages = documents_of(documents, "squad")
    rows = pages.select("doc_id", *SQUAD_CONTEXT, F.explode(F.split("body", r'(?=<tr><td class="zentriert">)')).alias("r"))
    rows = rows.filter(F.col("r").rlike(r"/profil/spieler/\d+"))
    posrela = F.regexp_extract("r", r'(?s)<td class="posrela">(.*?)</table></td>', 1)
    after = F.regexp_extract("r", r"(?s)</table></td>(.*)$", 1)
    cells = F.regexp_extract_all(after, F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1)
    rows = rows.select("doc_id", *SQUAD_CONTEXT, "r", posrela.alias("pr"), cells.alias("c"))
    n = F.size("c")

    def cell(i_from_end: int) -> Column:
        return F.get(F.col("c"), n - i_from_end)

    titles = F.regexp_extract_all(F.get(F.col("c"), 1), F.lit(r'title="([^"]*)"'), 1)
    transfer = F.regexp_extract(cell(3), r'title="([^"]*)"', 1)
    has_title = cell(3).rlike(r'title="')
    has_fee = transfer.contains(": Ablöse ")
    value_link = F.regexp_extract(cell(1), r"(?s)<a[^>]*>(.*?)</a>", 1)
    return rows.select(
        "doc_id",
        F.regexp_extract("r", r"/profil/spieler/(\d+)", 1).alias("player_id"),
        _blank_null(F.regexp_extract("r", r'/profil/spieler/\d+"[^>]*>(.*?)</a>', 1)).alias("name"),
        _blank_null(F.regexp_extract("pr", r"(?s)</tr>\s*<tr>\s*<td[^>]*>(.*?)</td>", 1)).alias("position"),
        _blank_null(F.regexp_extract("r", r'(?s)rn_nummer">(.*?)</div>', 1)).alias("jersey"),
        _blank_null(F.get(F.col("c"), 0)).alias("birth_text"),
        _blank_null(F.get(titles, 0)).alias("nationality"),
        _blank_null(F.array_join(titles, ", ")).alias("nationality_all"),
        _blank_null(cell(6)).alias("height"),
        _blank_null(cell(5)).alias("foot"),
        _blank_null(cell(4)).alias("joined"),
        F.when(~has_title, F.lit(None)).when(has_fee, F.split(transfer, ": Ablöse ").getItem(0)).otherwise(transfer).alias("signed_from"),
        F.when(has_title & has_fee, F.split(transfer, ": Ablöse ").getItem(1)).alias("fee"),
        _blank_null(cell(2)).alias("expiry"),
        F.when(cell(1).rlike("<a"), F.trim(value_link)).otherwise(F.lit("")).alias("value"),
        *SQUAD_CONTEXT,
    )


def parse_money(text: Column) -> Column:
    """Money text to whole euros, exactly in decimal and truncated.

    'mill.' or 'm' is millions, 'mil' or 'k' thousands, the comma (or point)
    the decimal mark.  '-', '0', '€0' and an empty value cell (no link) are 0;
    other text is NULL.
    """
    t = F.lower(F.regexp_replace(text, r"[€\s ]", ""))
    m = r"^(\d+(?:[.,]\d+)?)(mill\.|mil|m|k)?$"
    number = F.regexp_replace(F.regexp_extract(t, m, 1), ",", ".").try_cast("decimal(24,6)")
    unit = F.regexp_extract(t, m, 2)
    factor = (
        F.when(unit.isin("mill.", "m"), F.lit(1000000)).when(unit.isin("mil", "k"), F.lit(1000)).otherwise(F.lit(1))
    ).cast("decimal(24,6)")
    parsed_value = F.floor(number * factor).cast("bigint")
    return F.when(text.isNull(), F.lit(None)).when(t.isin("-", "0", ""), F.lit(0).cast("bigint")).when(t.rlike(m), parsed_value)


def type_squad_rows(rows: DataFrame) -> DataFrame:
    """Valuation fields of :func:`squad_rows`: money, day/month/year dates and the age in brackets are typed."""
    age = F.regexp_extract("birth_text", r"\((\d+)\)", 1)
    return rows.select(
        "doc_id", "player_id", "name", F.col("jersey").alias("jersey_number"), "position", "nationality", "nationality_all",
        "height", "foot", "signed_from", F.col("fee").alias("signing_fee"), "club_id", F.col("league_code").alias("tm_league_code"),
        F.col("season_id").try_cast("bigint").alias("season_id"),
        F.when(age != "", age.cast("bigint")).alias("age"),
        parse_money(F.col("value")).alias("market_value_eur"),
        F.try_to_date(F.regexp_extract("birth_text", r"(\d{1,2}/\d{1,2}/\d{4})", 1), "d/M/yyyy").alias("date_of_birth"),
        F.try_to_date("joined", "d/M/yyyy").alias("joined_date"),
        F.try_to_date("expiry", "d/M/yyyy").alias("contract_expiry"),
        utc_date(F.col("ingested_at")).alias("ingested_date"), "ingested_at",
    )


def valuation_rows(documents: DataFrame, leagues: DataFrame) -> DataFrame:
    """Complete raw valuation rows of all squad pages, each with its ``doc_id``.

    A club's name comes from the first competition page that lists it, a
    league's name from the league table; both are NULL if unknown.
    """
    clubs = extract_clubs(documents).groupBy(F.col("club_id").alias("_club")).agg(
        F.min_by(F.struct("club_slug", "club_name"), F.col("doc_id")).alias("_c")
    )
    names = leagues.groupBy(F.col("tm_league_code").alias("_code")).agg(F.min("league_name").alias("league_name"))
    rows = type_squad_rows(squad_rows(documents))
    rows = rows.join(clubs, rows["club_id"] == clubs["_club"], "left").join(names, rows["tm_league_code"] == names["_code"], "left")
    columns = {"club_slug": F.col("_c.club_slug").alias("club_slug"), "club_name": F.col("_c.club_name").alias("club_name")}
    return rows.select("doc_id", *[columns.get(name, F.col(name)) for name, _ in VALUATION_COLUMNS])


WAGE_ARRAY = r"(?s)var data = \[(.*?)\];"


def wage_fields(documents: DataFrame) -> DataFrame:
    """Fields of every player in the first ``var data = [...]`` array of each wage page."""
    pages = documents_of(documents, "wages")
    blocks = pages.select("doc_id", "tournament_id", "ingested_at", F.explode(F.regexp_extract_all(
        F.regexp_extract("body", WAGE_ARRAY, 1), F.lit(r"(?s)\{(.*?)\}"), 1)).alias("b"))

    def field(name: str) -> Column:
        return F.regexp_extract("b", rf"(?s)'{name}':\s*\"(.*?)\"", 1)

    name = F.trim(F.regexp_replace(field("name"), "<[^>]*>", ""))
    annual = F.regexp_extract("b", r"formatMoney\(\"?([0-9.]+)\"?\)", 1).try_cast("decimal(24,2)")
    age = F.regexp_extract("b", r"'age':\s*(?:Math\.round\()?\"?([0-9.]+)", 1).try_cast("double")
    pos, detail = field("position"), field("position_detail")
    group = F.when(pos == "F", "ATT").when(pos == "M", "MID").when(pos == "D", "DEF").when(pos == "GK", "GK").otherwise("MID")
    club = F.trim(F.regexp_replace(field("club"), "<[^>]*>", ""))
    out = blocks.select(
        "doc_id", "tournament_id", "ingested_at", name.alias("player_name"), club.alias("club_name"), group.alias("position_group"),
        F.when(detail != "", detail).otherwise(pos).alias("primary_position"), field("country").alias("nationality"),
        round_half_up(age, 0).cast("bigint").alias("age"),
        (field("active") == "True").alias("active"), (field("loan") == "True").alias("on_loan"), annual.alias("_annual"),
    ).filter((F.col("player_name") != "") & (F.col("_annual") > 0))
    return out.withColumns({
        "wage_eur_weekly": round_half_up(F.col("_annual").cast("double") / F.lit(52.0), 2),
        "wage_eur_annual": F.floor("_annual").cast("bigint"),
    })


def extract_wages(documents: DataFrame) -> DataFrame:
    """Name, club, position group and wage of every player on a wage page."""
    return wage_fields(documents).select("doc_id", "player_name", "club_name", "position_group", "wage_eur_weekly", "wage_eur_annual")


def wage_rows(documents: DataFrame, leagues: DataFrame) -> DataFrame:
    """Complete raw wage rows of all wage pages, each with its ``doc_id`` and annual wage."""
    rows, names = wage_fields(documents), _league_names(leagues)
    rows = rows.join(names, rows["tournament_id"] == names["_ln_tid"], "left").withColumns({
        "league_name": F.col("_ln_name"), "league_tier": F.lit(1).cast("bigint"), "ingested_date": utc_date(F.col("ingested_at")),
    })
    return rows.select("doc_id", *[name for name, _ in WAGE_COLUMNS], "wage_eur_annual")


def wage_pages_without_data(documents: DataFrame) -> DataFrame:
    """Wage pages that carry no data array: reported as failed."""
    return documents_of(documents, "wages").filter(~F.col("body").rlike(WAGE_ARRAY)).select(
        "doc_id", "ingested_at", F.lit("no data array").alias("reason")
    )
