"""Extraction of landed documents: wage pages, including blocks that must be
skipped and pages without data."""

from __future__ import annotations

import datetime as dt

from touchline.operators import extract


def _block(name, annual, position, club):
    club_cell = f"\"<a href='/c'>{club}</a>\"" if club is not None else '""'
    return (f"{{'name': \"<a href='/p'><img src='f.svg'>{name}</a>\", 'annual_gross_eur': accounting.formatMoney(\"{annual}\"), "
            f"'position': \"{position}\", 'age': Math.round(\"24\"), 'club': {club_cell}, 'loan': \"False\"}}")


def _docs(spark, bodies):
    ts = dt.datetime(2026, 7, 1)
    rows = [(i, "wages", None, None, None, None, None, b, ts) for i, b in enumerate(bodies)]
    schema = ("doc_id bigint, doc_kind string, tournament_id string, season_id string, match_id string, "
              "club_id string, league_code string, body string, ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_extract_wages_blocks_and_failures(spark):
    # Invented players and clubs for the test.
    first = ", ".join([
        _block("Femi Doprilu", 1703197, "GK", "Nugal 1908"),
        _block("  Kanu Cinu ", 265238, "F", "Nugal 1908"),
        _block("Zero Wage", 0, "M", "Nugal 1908"),
        _block("", 50000, "D", "Nugal 1908"),
        _block("Odd Pos", 52000, "WB", None),
    ])
    second = _block("Ignored Later", 99999, "F", "Other")
    page = f"<html><script>var data = [{first}];\nvar data = [{second}];</script></html>"
    docs = _docs(spark, [page, "<html>no script here</html>"])
    got = sorted(map(tuple, extract.extract_wages(docs).collect()))
    assert got == sorted([
        (0, "Femi Doprilu", "Nugal 1908", "GK", 32753.79, 1703197),
        (0, "Kanu Cinu", "Nugal 1908", "ATT", 5100.73, 265238),
        (0, "Odd Pos", "", "MID", 1000.0, 52000),
    ])
    failed = [r.doc_id for r in extract.wage_pages_without_data(docs).collect()]
    assert failed == [1]
