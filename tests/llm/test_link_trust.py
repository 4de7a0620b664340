"""URL rules and host scores against plain versions of the same walk."""

from __future__ import annotations

import pytest

from txfraud.llm import link_trust

RULES = {"net/": "block", "good.net/en/": "allow", "a.org/x/": "allow"}


def link(*hosts: str) -> str:
    return "".join(f'<p><a class="x" href="https://{h}/p">x</a>' for h in hosts)


# Invented pages: one site links to a blocked one, another is linked from a trusted one.
PAGES = [
    (1, "http://WWW.Good.net/en/1?q=/no", link("friend.com")),
    (2, "http://good.net/de/1", None),
    (3, "https://bad.net/", link("friend.com")),
    (4, "https://accomplice.com/a#b", link("worse.net", "worse.net") + "<a href='/own'>x</a>"),
    (5, "https://friend.com", "<A HREF=//Plain.com>x</A><a <a href='mailto:x@y.z'>"),
    (6, "https://plain.com/b", ""),
    (7, None, link("bad.net")),
    (8, "no address", None),
    (9, "http://notgood.net/en/", None),
    (9, "http://notgood.net/en/", None),
    (10, "http://a.org/x", None),
    (11, "http://worse.net/", None),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, u, h, "clash", 0.5) for i, u, h in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, verdict string, trust double").repartition(3)


def test_rules_hosts_and_paths(pages):
    found = sorted(tuple(r) for r in link_trust.judge_pages(pages, RULES).collect())
    assert found[0][:4] == (1, "www.good.net", "/en/1", "good.net/en/")
    assert [(r[0], r[1], r[2], r[3]) for r in found[1:]] == [
        (2, "good.net", "/de/1", "net/"), (3, "bad.net", "/", "net/"), (4, "accomplice.com", "/a", None),
        (5, "friend.com", "", None), (6, "plain.com", "/b", None), (7, "", "", None), (8, "", "", None),
        (9, "notgood.net", "/en/", "net/"), (9, "notgood.net", "/en/", "net/"), (10, "a.org", "/x", None),
        (11, "worse.net", "/", "net/"),
    ]
    verdicts = {r[0]: r[4] for r in found}
    assert verdicts == {1: "allow", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "allow",
                        9: "block", 10: "allow", 11: "block"}


def test_links_between_hosts(pages):
    own = pages.select(link_trust.url_host("url").alias("host"), "html")
    assert {tuple(r) for r in link_trust.page_links(own).collect()} == {
        ("www.good.net", "friend.com", 1), ("bad.net", "friend.com", 1), ("accomplice.com", "worse.net", 2),
        ("friend.com", "plain.com", 1),
    }


def test_links_to_parent_domains(spark):
    hosts = spark.createDataFrame([("a.b.c.org",), ("b.c.org",), ("x.org",), ("10.0.0.1",), ("",)], "host string")
    found = {tuple(r)[:2] for r in link_trust.domain_links(hosts).collect()}
    up = {("a.b.c.org", "b.c.org"), ("b.c.org", "c.org")}
    assert found == up | {(b, a) for a, b in up}


def walk(seeds: dict[str, float], links: dict[tuple[str, str], int], steps: int) -> dict[str, float]:
    hosts = {h for pair in links for h in pair} | set(seeds)
    out = {h: sum(n for (a, _), n in links.items() if a == h) for h in hosts}
    whole, seeded = dict.fromkeys(hosts, 0.15), {h: 0.15 * seeds.get(h, 0.0) for h in hosts}
    fresh = dict(whole), dict(seeded)
    for _ in range(steps):
        whole, seeded = (
            {h: first[h] + sum(0.85 * n / out[a] * now[a] for (a, b), n in links.items() if b == h) for h in hosts}
            for first, now in zip(fresh, (whole, seeded))
        )
    return {h: seeded[h] / whole[h] for h in hosts}


@pytest.mark.parametrize("part_links", [10_000, 2])
def test_scores_equal_a_plain_walk(spark, monkeypatch, part_links):
    monkeypatch.setattr(link_trust, "PART_LINKS", part_links)
    links = {("a", "b"): 3, ("a", "c"): 1, ("b", "c"): 2, ("c", "a"): 1, ("d", "c"): 5, ("hub", "a"): 1} | {
        ("hub", f"h{k}"): k + 1 for k in range(9)
    }
    trusted, blocked = {"a": 1.0, "hub": 0.5}, {"c": 1.0, "h3": 0.25, "alone": 0.75}
    hosts = sorted({*trusted, *blocked})
    seeds = spark.createDataFrame([(h, trusted.get(h, 0.0), blocked.get(h, 0.0)) for h in hosts], "host string, trusted double, blocked double")
    table = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "src string, dst string, links long")
    found = {r.host: (r.trust, r.distrust) for r in link_trust.host_scores(seeds, table, steps=7).collect()}
    trust = walk(dict.fromkeys(hosts, 0.0) | trusted, links, 7)
    distrust = walk(dict.fromkeys(hosts, 0.0) | blocked, {(b, a): n for (a, b), n in links.items()}, 7)
    assert found.keys() == trust.keys()
    for h, scores in found.items():
        assert scores == pytest.approx((trust[h], distrust[h]), abs=1e-12)


def test_no_pages_and_no_python(pages):
    assert link_trust.judge_pages(pages.limit(0), RULES).collect() == []
    plan = link_trust.judge_pages(pages, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
