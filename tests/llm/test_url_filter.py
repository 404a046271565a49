"""Rules on odd URLs, and templates that learn from the pages that rules decide."""

import random
from collections import defaultdict

from salesweek.llm.url_filter import Rule, judge_urls

RULES = (Rule("net/", "block"), Rule("ok.net/en/", "allow"), Rule("shop.com/ads/", "block"), Rule("shop.com/help/", "allow"))
SCHEMA = "page_id long, url string, host string"


def judge(spark, urls, rules=RULES):
    rows = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], SCHEMA)
    return {r["page_id"]: r for r in judge_urls(rows, rules).collect()}


def test_rules_and_parts(spark):
    cases = [
        ("http://A.Net/x?y#z", "a.net", "/x", "net/", "block"),
        ("https://ok.net/en/1", "ok.net", "/en/1", "ok.net/en/", "allow"),
        ("https://www.ok.net/de/1", "www.ok.net", "/de/1", "net/", "block"),
        ("https://notnet/x", "notnet", "/x", None, "allow"),
        ("https://a.net", "a.net", "", None, "allow"),
        ("https://a.org?u=b.net/", "a.org", "", None, "allow"),
        ("no scheme.net/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
        ("x://y://z/ä\nb", "y:", "//z/ä\nb", None, "allow"),
        ("https://\u00c4B.net/", "\u00c4b.net", "/", "net/", "block"),
    ]
    found = judge(spark, [c[0] for c in cases])
    assert [tuple(found[n][k] for k in ("host", "path", "rule", "verdict")) for n in range(len(cases))] == [
        c[1:] for c in cases]


def test_templates_learn_from_labelled_pages(spark):
    names = [chr(97 + a) + chr(97 + b) for a in range(6) for b in range(6)]
    ads = [f"http://shop.com/ads/{n}/banner" for n in names]
    unlabelled = [f"http://shop.com/news/{n}" for n in range(40)]
    deep = ["http://shop.com/a/b/c/d/e/f/g/1", "http://shop.com/ads/new/banner"]
    found = judge(spark, ads + unlabelled + deep)
    assert {found[n]["template"] for n in range(len(ads))} == {"/ads/*/banner"}
    assert {found[len(ads) + n]["template"] for n in range(40)} == {"/news/*"}
    assert {found[len(ads) + n]["verdict"] for n in range(40)} == {"allow"}
    assert found[len(ads) + 40]["template"] == "/a/b/c/d/e/f/g/*"
    assert found[len(ads) + 41]["verdict"] == "block"


def test_templates_without_labels_follow_siblings_and_hosts_of_the_site(spark):
    sections = [f"bets.com/{name}/" for name in ("slots", "poker", "bingo", "dice", "lotto")]
    hosts = [f"{name}.mall.co.uk/promo/" for name in ("a", "b", "c", "d", "e")]
    rules = [Rule(name, "block") for name in (*sections, *hosts, "news.com/ads/")]
    unruled = {
        "http://bets.com/roulette/1": "block",  # five blocked siblings
        "http://f.mall.co.uk/promo/1": "block",  # blocked on five hosts of the site
        "http://f.mall.co.uk/help/1": "allow",
        "http://other.co.uk/promo/1": "allow",  # another site
        "http://news.com/world/1": "allow",  # one blocked sibling says little, however many pages it has
    }
    urls = [*unruled, *(f"http://{name}{n}" for name in (*sections, *hosts) for n in range(2)),
            *(f"http://news.com/ads/{n}" for n in range(50))]
    found = judge(spark, urls, rules)
    assert [found[n]["rule"] for n in range(len(unruled))] == [None] * len(unruled)
    assert {url: found[n]["verdict"] for n, url in enumerate(unruled)} == unruled


def test_branches_far_below_the_root_are_judged_apart(spark):
    start = "deep.com/a/b/c/d/e"
    rules = [Rule(f"{start}/bad/", "block"), Rule(f"{start}/good/", "allow")]
    names = [chr(97 + a) + chr(97 + b) for a in range(5) for b in range(5)]
    found = judge(spark, [f"http://{start}/{kind}/{name}/x" for kind in ("bad", "good") for name in names], rules)
    assert {(r["template"], r["verdict"]) for r in found.values()} == {
        ("/a/b/c/d/e/bad/*/x", "block"), ("/a/b/c/d/e/good/*/x", "allow")}


def test_empty_table(spark):
    assert judge(spark, []) == {}


def test_same_templates_as_a_plain_tree(spark):
    rng = random.Random(4)
    paths = {"/".join(["", *(f"{rng.choice('abcdefgh')}{chr(97 + rng.randrange(26)) * rng.randrange(2)}" for _ in range(rng.randint(0, 4)))])
             for _ in range(3_000)}

    def templates(group, start):
        """``group``: path to its remaining segments."""
        wide = len({rest[0] for rest in group.values() if rest}) > 20
        below = defaultdict(dict)
        for path, rest in group.items():
            if rest:
                below["*" if wide else rest[0]][path] = rest[1:]
            else:
                yield path, start
        for segment, part in below.items():
            yield from templates(part, f"{start}/{segment}")

    expected = dict(templates({p: p.removeprefix("/").split("/") for p in paths}, ""))
    urls = [f"http://x.com{p}" for p in paths]
    assert {r["path"]: r["template"] for r in judge(spark, urls).values()} == expected
    assert any("*" in t for t in expected.values())


def test_long_shared_paths_take_no_more_rounds(spark):
    trap = "http://trap.com" + "/again" * 1_000
    found = judge(spark, [trap + end for end in ("/a", "/b", "/c", "")] + [f"{trap}/{chr(97 + n)}{chr(97 + m)}/x" for n in range(5) for m in range(6)])
    assert {r["template"] for r in found.values()} == {"/again" * 1_000 + "/*/x", "/again" * 1_000 + "/*", "/again" * 1_000}
