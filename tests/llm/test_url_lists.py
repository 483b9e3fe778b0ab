"""Dated domain lists against a plain walk through the events; all of them are made up for the test."""

import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from sanitas.llm.url_lists import judge_captures

CAPTURES = "page_id long, url string, fetched_at timestamp, domain string, entries string"
EVENTS = "list_name string, domain string, action string, at timestamp, host string"
DOMAINS = ["com", "bad.com", "a.bad.com", "worse.org", "b.worse.org", "fine.net"]
START = datetime(2024, 1, 1)


def entries(url, fetched, events):
    """List entries active at a fetch.  At one instant a removal comes last."""
    host = (urlsplit(url).hostname or "") if url else ""
    state = {}
    for name, domain, action, at, _ in sorted((e for e in events if None not in e[:4]), key=lambda e: (e[3], e[2])):
        if fetched and at <= fetched:
            state[name, domain.lower()] = action
    return sorted(k for k, action in state.items() if action == "add" and (host == k[1] or host.endswith("." + k[1])))


def test_verdicts_equal_a_plain_walk(spark):
    rng = random.Random(3)

    def day():
        return START + timedelta(days=rng.randrange(12))

    events = [(rng.choice("xy"), rng.choice(DOMAINS[1:5]).upper(), rng.choice(["add", "add", "remove"]), day(), "h") for _ in range(60)]
    events += [events[0], (None, "com", "add", START, "h"), ("x", None, "add", START, "h"), ("x", "com", "add", None, "h")]
    pages = [(i, f"https://me@{rng.choice(['', 'w.', 'a.'])}{rng.choice(DOMAINS)}:80/p", day(), "d", "e") for i in range(200)]
    pages += [pages[0], (900, None, START, "d", "e"), (901, "no url", START, "d", "e"), (902, "http://bad.com", None, "d", "e")]
    pages += [(903, "http://bad.com/" + "x" * 200_000, START + timedelta(days=30), "d", "e")]
    found = judge_captures(spark.createDataFrame(pages, CAPTURES), spark.createDataFrame(events, EVENTS)).collect()
    wanted = [(i, url, entries(url, at, events)) for i, url, at, *_ in pages]
    assert sorted((r.page_id, r.allowed, r.blocked_by, tuple(r.first_entry or ())) for r in found) == sorted(
        (i, not held, len(held), held[0] if held else ()) for i, _, held in wanted)
    assert 20 < sum(bool(held) for *_, held in wanted) < 180


def test_empty_tables(spark):
    captures, events = spark.createDataFrame([(1, "http://bad.com", START, "d", "e")], CAPTURES), spark.createDataFrame([], EVENTS)
    assert [r.allowed for r in judge_captures(captures, events).collect()] == [True]
    assert judge_captures(captures.where("false"), events).collect() == []
