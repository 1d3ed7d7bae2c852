"""Web-server and page-view log checks on small made-up lines."""

from shoplens.plans import weblogs as W


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_common_log_format_lines(spark):
    # Made-up log lines; the bad ones are corrupted on purpose for the test.
    good = '10.0.0.1 - - [10/Mar/2026:16:31:55 +0000] "GET /login HTTP/1.1" 200 5120'
    no_protocol = 'host.example - bob [10/Mar/2026:16:31:55 -0700] "GET /a?b=1" 304 -'
    bad = ['', good[:-5], good.replace("[", ""), good.replace(" 200 ", " 20x "), good + " x",
           'h - - [10/Mar/2026:16:31:55] "GET / HTTP/1.1" 200 1']
    got = W.access_log_parse(lines(spark, [good, no_protocol] + bad)).collect()
    assert len(got) == 2
    first = got[0].asDict()
    assert first == {"host": "10.0.0.1", "user": "-", "password": "-",
                     "timestamp": "10/Mar/2026:16:31:55 +0000", "method": "GET",
                     "endpoint": "/login", "protocol": "HTTP/1.1", "code": 200, "size": 5120}
    assert (got[1].password, got[1].protocol, got[1].size) == ("bob", "", 0)


def test_top_errors_ties_by_endpoint(spark):
    log = W.access_log_parse(lines(spark, [
        f'h - - [10/Mar/2026:16:31:55 +0000] "GET {p} HTTP/1.1" {c} 1'
        for p, c in [("/b", 404), ("/a", 404), ("/b", 404), ("/a", 404), ("/c", 404),
                     ("/c", 200)]]))
    got = W.access_log_top_errors(log, 404, 2).orderBy("rank").collect()
    assert [(r.rank, r.endpoint, r["count"]) for r in got] == [(1, "/a", 2), (2, "/b", 2)]


def page_view(province="7", url="http://x", fields=24, extra=""):
    parts = ["t", url] + ["f"] * 21 + [province] + ["e"] * (fields - 24)
    return "\t".join(parts) + extra


def test_page_view_rules_in_order_and_accounting(spark):
    # Made-up page-view lines, each broken on purpose to hit one rule.
    values = [page_view(), page_view("+7"), page_view("-3"), page_view("7", extra="\t\t"),
              page_view(fields=23 + 1)[:-2], page_view(url="  "), page_view(province=" "),
              page_view(province=" 7"), page_view(province="x12"), page_view(province="3.0"),
              page_view(province="９"), page_view(province="99999999999"),
              "\t".join(["t", "u"] + [""] * 30)]
    df = lines(spark, values)
    views = {r.province_id: r.views for r in W.page_views_by_province(df).collect()}
    rejects = {r.reason: r.lines for r in W.page_view_rejects(df).collect()}
    assert views == {7: 3, -3: 1}
    assert rejects == {"too_few_fields": 2, "blank_url": 1, "blank_province": 1,
                       "bad_province": 5}
    assert sum(views.values()) + sum(rejects.values()) == len(values)
