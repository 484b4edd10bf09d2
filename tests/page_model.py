"""A plain-Python model of the box-score page rules, used to check the Spark parsers.

It reads pages with the standard library's HTML parser (not regular
expressions), so it is an independent reading of the same layout rules.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

PAIR = re.compile(r"^\s*(\d+)\s*-\s*(\d+)\s*$")


class _Tables(HTMLParser):
    """Cells per table: (raw text or None when nested tags, hrefs, span texts)."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.tables: list[list[dict]] = []
        self.rows: list[list[list[dict]]] = []
        self.links: list[dict] = []
        self._cell = None
        self._row = None
        self._link = None
        self._span = None

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "table":
            self.tables.append([])
            self.rows.append([])
        elif tag == "tr" and self.tables:
            self._row = []
        elif tag == "td" and self.tables:
            self._cell = {"text": "", "nested": False, "hrefs": [], "spans": [], "pos": None}
        elif self._cell is not None:
            self._cell["nested"] = True
            if tag == "a" and "href" in attrs:
                self._cell["hrefs"].append(attrs["href"])
            if tag == "span":
                self._span = {"text": "", "cls": attrs.get("class")}
        if tag == "a" and attrs.get("class") == "team-name":
            self._link = {"uid": attrs.get("data-clubhouse-uid", ""), "abbrev": None, "in_abbrev": False}
        elif tag == "span" and self._link is not None and attrs.get("class") == "abbrev":
            self._link["in_abbrev"] = True
            self._link["abbrev"] = ""

    def handle_endtag(self, tag):
        if tag == "td" and self._cell is not None:
            c = self._cell
            cell = {"text": None if c["nested"] else c["text"].replace("\t", "").replace("\n", ""),
                    "hrefs": c["hrefs"], "spans": c["spans"], "pos": c["pos"]}
            self.tables[-1].append(cell)
            if self._row is not None:
                self._row.append(cell)
            self._cell = None
        elif tag == "tr" and self._row is not None:
            self.rows[-1].append(self._row)
            self._row = None
        elif tag == "span" and self._span is not None and self._cell is not None:
            self._cell["spans"].append(self._span["text"])
            if self._span["cls"] == "pos":
                self._cell["pos"] = self._span["text"]
            self._span = None
        elif tag == "span" and self._link is not None and self._link["in_abbrev"]:
            self._link["in_abbrev"] = False
        elif tag == "a" and self._link is not None:
            self.links.append(self._link)
            self._link = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell["text"] += data
        if self._span is not None:
            self._span["text"] += data
        if self._link is not None and self._link["in_abbrev"]:
            self._link["abbrev"] += data

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def read(html: str) -> _Tables:
    parser = _Tables()
    parser.feed(html)
    return parser


def count(text):
    if text is None:
        return None
    if text == "--":
        return 0
    try:
        return int(text.strip())
    except ValueError:
        return None


def pair(text):
    if text is None:
        return None, None
    if text == "-----":
        return 0, 0
    m = PAIR.match(text)
    return (int(m.group(1)), int(m.group(2))) if m else (None, None)


def _player_id(cell):
    for href in cell["hrefs"]:
        m = re.search(r"id/([^/\"]*)", href)
        if m:
            try:
                return int(m.group(1))
            except ValueError:
                return None
    return None


def _side(cells):
    texts = [c["text"] for c in cells]
    if "TEAM" not in texts:
        return None
    team = texts.index("TEAM")
    dnp = [i for i, t in enumerate(texts) if t is not None and ("DNP-" in t or "Did not play" in t)]
    played = dnp[0] - 1 if dnp else team
    if played < 14 or played % 14:
        return None
    rows = []
    for i in range(played // 14):
        c = cells[i * 14:(i + 1) * 14]
        t = [x["text"] for x in c]
        fg, fg3, ft = pair(t[2]), pair(t[3]), pair(t[4])
        rows.append({"player_id": _player_id(c[0]), "mp": count(t[1]),
                     "fgm": fg[0], "fga": fg[1], "fg3m": fg3[0], "fg3a": fg3[1],
                     "ftm": ft[0], "fta": ft[1],
                     **{k: count(v) for k, v in zip(
                         ["oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"], t[5:14])},
                     "dnp_reason": None})
    n_dnp = math.ceil((team - played) / 2)
    for j in range(n_dnp):
        c = cells[played + 2 * j:played + 2 * j + 2]
        reason = c[1]["text"] if len(c) > 1 else None
        rows.append({"player_id": _player_id(c[0]), "dnp_reason": reason,
                     **{k: None for k in ["mp", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb",
                                          "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts"]}})
    for k, r in enumerate(rows):
        r["starter_flg"] = k < 5
    return rows


def player_page(html: str):
    """Lines of a usable player page (list of dicts with side), or None."""
    t = read(html)
    if len(t.tables) < 3:
        return None
    sides = [_side(t.tables[1]), _side(t.tables[2])]
    if sides[0] is None or sides[1] is None:
        return None
    return [{"side": s, **r} for s, rows in enumerate(sides) for r in rows]


MATCHUP_POS = {"fg": 1, "fg3": 3, "ft": 5, "reb": 7, "oreb": 8, "dreb": 9, "ast": 11, "stl": 12,
               "blk": 13, "tov": 14, "pf": 15, "tech_fl": 16, "flag_fl": 17, "largest_lead": 18}


def matchup_page(html: str):
    """The two team rows of a usable matchup page, or None."""
    t = read(html)
    if len(t.tables) < 2 or not t.links:
        return None
    rows = t.rows[1]
    if len(rows) not in (17, 18) or any(len(r) != 3 for r in rows):
        return None
    head = [c["text"] for c in t.tables[0]]
    half = math.ceil(len(head) / 2)
    out = []
    for side in (0, 1):
        link = t.links[side] if side < len(t.links) else None
        tid = None
        if link is not None:
            try:
                tid = int(link["uid"][12:])
            except ValueError:
                tid = None
        pts = head[half - 1] if side == 0 else head[-1]

        def stat(name):
            return rows[MATCHUP_POS[name] - 1][side + 1]["text"]

        def num(text):
            try:
                return int(text.strip())
            except (ValueError, AttributeError):
                return None

        fg, fg3, ft = pair(stat("fg")), pair(stat("fg3")), pair(stat("ft"))
        row = {"side": side, "team_abbr": link["abbrev"] if link else None, "team_id": tid,
               "pts": num(pts), "fgm": fg[0], "fga": fg[1], "fg3m": fg3[0], "fg3a": fg3[1],
               "ftm": ft[0], "fta": ft[1]}
        for k in ["reb", "oreb", "dreb", "ast", "stl", "blk", "tov", "pf", "tech_fl", "flag_fl"]:
            row[k] = num(stat(k))
        row["largest_lead"] = num(stat("largest_lead")) if len(rows) == 18 else None
        out.append(row)
    return out
