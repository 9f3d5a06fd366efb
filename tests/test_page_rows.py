"""Complete raw rows from made-up squad and wage pages, statistics documents and club names."""

from __future__ import annotations

import datetime as dt
import json

from touchline.operators import extract, silver
from touchline.sources.schemas import RAW_SCHEMAS

AT = dt.datetime(2026, 7, 1, 23, 30)


def _docs(spark, *rows):
    names = RAW_SCHEMAS["feed_documents"].names
    return spark.createDataFrame([tuple({"ingested_at": AT, **r}.get(n) for n in names) for r in rows], RAW_SCHEMAS["feed_documents"])


def _leagues(spark):
    return spark.createDataFrame([("17", "First League", "X", 1.0, 1.0, "GB1")], RAW_SCHEMAS["league_params"])


def test_squad_page_gives_complete_valuation_rows(spark):
    row = ('<tr><td class="zentriert"><div class="rn_nummer">7</div></td><td class="posrela"><table><tr><td><img></td><td>'
           '<a href="/x/profil/spieler/11">Ono Pli</a></td></tr><tr><td>Portero</td></tr></table></td><td class="zentriert">11/12/1993 (32)</td>'
           '<td class="zentriert"><img title="Dunmark"><img title="Quessa"></td><td class="zentriert">1,91m</td><td class="zentriert">derecho</td>'
           '<td class="zentriert">13/09/2025</td><td class="zentriert"><a title="SC Dord: Ablöse €1.5m"></a></td><td class="zentriert">30/06/2030</td>'
           '<td class="rechts hauptlink"><a>3,50 mill. €</a></td></tr>')
    clubs = '<a href="/ono-town/startseite/verein/30">Ono Town</a>'
    docs = _docs(spark, {"doc_id": 1, "doc_kind": "squad", "club_id": "30", "league_code": "GB1", "season_id": "2025", "body": f"<table>{row}</table>"},
                 {"doc_id": 2, "doc_kind": "competition", "league_code": "GB1", "body": clubs})
    rows = extract.valuation_rows(docs, _leagues(spark))
    assert rows.drop("doc_id").columns == RAW_SCHEMAS["squad_snapshots"].names
    got = silver.latest_valuations(rows.drop("doc_id")).collect()[0]
    assert (got.jersey_number, got.nationality, got.nationality_all, got.height, got.foot) == ("7", "Dunmark", "Dunmark, Quessa", "1,91m", "derecho")
    assert (got.signed_from, got.signing_fee, got.joined_date, got.market_value_eur) == ("SC Dord", "€1.5m", dt.date(2025, 9, 13), 3500000)
    assert (got.club_slug, got.club_name, got.league_name, got.season_id) == ("ono-town", "Ono Town", "First League", 2025)


def test_player_on_loan_keeps_no_wage(spark):
    block = lambda name, loan: (f"{{'name': \"{name}\", 'annual_gross_eur': accounting.formatMoney(\"52000\"), 'position': \"D\", 'position_detail': \"\", "
                                f"'age': Math.round(\"24\"), 'club': \"Ono Town\", 'country': \"Quessa\", 'active': \"True\", 'loan': \"{loan}\"}}")
    page = f"<script>var data = [{block('Stays', 'False')}, {block('Lent', 'True')}];</script>"
    rows = extract.wage_rows(_docs(spark, {"doc_id": 1, "doc_kind": "wages", "tournament_id": "17", "body": page}), _leagues(spark))
    assert {r.player_name: r.on_loan for r in rows.collect()} == {"Stays": False, "Lent": True}
    kept = silver.latest_wages(rows.select(*RAW_SCHEMAS["wage_reports"].names)).collect()
    assert [(r.player_name, r.primary_position, r.age, r.nationality, r.league_name, r.wage_eur_weekly, r.active) for r in kept] == [
        ("Stays", "D", 24, "Quessa", "First League", 1000.0, True)]


def test_statistics_without_groups_give_two_rows(spark):
    item = {"key": "accurateCross", "home": "3/9 (33%)", "away": "4", "homeValue": 3, "awayValue": 4}
    corners = {"key": "cornerKicks", "home": "5", "away": "6", "homeValue": 5, "awayValue": 6}
    bodies = {"full": {"statistics": [{"period": "1ST"}, {"period": "ALL", "groups": [{"statisticsItems": [item]}, {"statisticsItems": [corners]}]}]},
              "bare": {"statistics": [{"period": "ALL"}]}, "none": {"statistics": []}}
    docs = _docs(spark, *[{"doc_id": i, "doc_kind": "statistics", "match_id": m, "tournament_id": "17", "body": json.dumps(b)}
                          for i, (m, b) in enumerate(bodies.items())])
    matches = spark.createDataFrame([("full", "h", "a")], "match_id string, home_team_id string, away_team_id string").selectExpr(
        "*", "date'2026-01-01' match_date", "1L match_round", "'L' league_name", "'H' home_team_name", "'A' away_team_name", "timestamp'2026-01-02' ingested_at")
    got = {(r.match_id, r.side): (r.team_id, r.corners, r.accurate_crosses, r.total_crosses) for r in extract.pivot_team_stats(docs, matches).collect()}
    assert got == {("full", "home"): ("h", 5, 3, 9), ("full", "away"): ("a", 6, 4, None),
                   ("bare", "home"): (None,) * 4, ("bare", "away"): (None,) * 4}
