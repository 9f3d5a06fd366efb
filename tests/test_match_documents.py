"""Match-feed documents become the rows that hand-written bodies call for.

All documents, players and clubs are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from touchline.operators import extract, quality

AT = dt.datetime(2026, 7, 1, 12)
START = 1767225600  # 2026-01-01 00:00 UTC


def _docs(spark, docs):
    rows = [(i, kind, "17", "5", match, body if isinstance(body, str) else json.dumps(body), AT) for i, (kind, match, body) in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id bigint, doc_kind string, tournament_id string, season_id string, match_id string, body string, ingested_at timestamp")


def _event(event_id, status="finished", round_=3, start=START, **more):
    return {"id": event_id, "status": {"type": status}, "roundInfo": {"round": round_}, "startTimestamp": start,
            "homeTeam": {"id": 1, "name": "Alpha"}, "awayTeam": {"name": "Beta"}, "homeScore": {"current": "2"}, "awayScore": {}, **more}


def _matches(spark, docs):
    leagues = spark.createDataFrame([("8", "Other")], "tournament_id string, league_name string")
    return extract.flatten_matches(extract.finished_event_rows(docs), leagues)


def test_only_finished_events_of_rounds_count(spark):
    docs = _docs(spark, [
        ("round", None, {"events": [_event(10), _event("11", status="postponed"), _event(12, round_=0), _event(13, start=None)]}),
        ("round", None, {"events": []}), ("round", None, "not json"), ("event", None, {"event": _event(14)}),
    ])
    got = {r.event_id: r for r in extract.finished_events(docs).collect()}
    assert got.keys() == {"10", "13"} and got["10"].start_ts == START and got["13"].start_ts is None
    assert [r.event_id for r in extract.finished_events(docs, since=START).collect()] == ["10"]
    rows = {r.match_id: r for r in _matches(spark, docs).collect()}
    ten = rows["10"]
    assert (ten.match_date, ten.match_round, ten.league_name, ten.status) == (dt.date(2026, 1, 1), 3, "tournament_17", "finished")
    assert (ten.home_team_id, ten.home_team_name, ten.away_team_id, ten.away_team_name) == ("1", "Alpha", "", "Beta")
    assert (ten.home_score, ten.away_score, rows["13"].match_date) == (2, None, None)


def test_cup_events_need_a_short_bracket_and_their_newest_document(spark):
    tree = lambda ids: {"cupTrees": [{"rounds": [{"blocks": [{"events": ids}, {}]}]}]}
    docs = _docs(spark, [
        ("cuptree", None, tree([20, 21, 22])), ("cuptree", None, tree(list(range(100, 151)))),
        ("event", None, {"event": _event(20, status="inprogress")}), ("event", None, {"event": _event(20)}),
        ("event", None, {"event": _event(21, status="canceled")}), ("event", None, {"event": _event(100)}),
    ])
    assert [(r.doc_id, r.event_id, r.event_doc_id) for r in extract.cup_events(docs).collect()] == [(0, "20", 3)]


def test_lineups_and_shots_carry_their_match(spark):
    players = [{"player": {"id": 7, "name": "Ann"}, "position": "F", "shirtNumber": "9", "captain": True,
                "statistics": {"minutesPlayed": 90, "rating": "7.5", "goals": 1}}]
    docs = _docs(spark, [
        ("round", None, {"events": [_event(10)]}),
        ("lineups", "10", {"home": {"players": players, "substitutes": [{"player": {"name": "Bo"}, "substitute": True}]}, "away": {}}),
        ("lineups", "99", {"away": {"team": {"id": 5, "name": "Gamma"}, "players": [{"player": {"id": 8}}]}}),
        ("shotmap", "10", {"shotmap": [{"id": 1, "player": {"id": 7}, "isHome": True, "time": 12, "xg": 0.25, "playerCoordinates": {"x": 10}}]}),
    ])
    matches = _matches(spark, docs)
    rows = {(r.match_id, r.player_id): r for r in extract.flatten_lineups(docs, matches).collect()}
    assert rows.keys() == {("10", "7"), ("10", ""), ("99", "8")}
    ann, bo, away = rows["10", "7"], rows["10", ""], rows["99", "8"]
    assert (ann.match_date, ann.is_home, ann.captain, ann.is_substitute, ann.shirt_number) == (dt.date(2026, 1, 1), True, True, False, 9)
    assert (ann.minutes_played, ann.rating, ann.goals, ann.saves, ann.team_id) == (90, 7.5, 1, None, "")
    assert (bo.player_name, bo.is_substitute, bo.minutes_played) == ("Bo", True, None)
    assert (away.match_date, away.is_home, away.team_id, away.team_name) == (None, False, "5", "Gamma")
    kept = quality.drop_statless_matches(extract.flatten_lineups(docs, matches))
    assert {(r.match_id, r.player_id) for r in kept.collect()} == {("10", "7"), ("10", "")}
    shot = extract.flatten_shots(docs, matches).first()
    assert (shot.shot_id, shot.player_id, shot.minute, shot.xg, shot.x, shot.y, shot.match_round) == ("1", "7", 12, 0.25, 10.0, None, 3)


def test_run_logs_give_one_outcome_each(spark):
    good = "====\n  LigaA  [tournament=17 season=5]\n====\nSummary: 380 matches | 15,200 player rows | 9,001 shots | 760 team-stat rows\nRemoved from queue: LigaA"
    bad = "====\n  LigaB  [tournament=8 season=6]\n====\nfetching\n  HTTP 403 for page 2 \nTraceback"
    docs = _docs(spark, [("run_log", None, good), ("run_log", None, bad), ("run_log", None, "Queue is empty")])
    got = sorted(map(tuple, quality.run_log_outcomes(docs).collect()))
    assert got == [(0, "LigaA", "17", "5", True, 380, 15200, 9001, 760, None), (1, "LigaB", "8", "6", False, None, None, None, None, "HTTP 403 for page 2")]
    totals = quality.run_totals(quality.run_log_outcomes(docs)).first()
    assert tuple(totals) == (1, 1)
