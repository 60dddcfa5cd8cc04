"""URL trust and chat formatting on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.llm import chat, url_trust


def link(host):
    return f'<a class="x" href="https://{host}/page">see</a>'


def test_rules_and_trust_along_links(spark):
    rows = [
        (1, "https://Good.example.ORG/a?x#y", link("friend.net")),
        (2, "http://friend.net", link("friend.net/other")),
        (3, "http://shop.com/de/1", None),
        (4, "http://fan.net/en", link("shop.com") * 3),
        (5, "http://example.org/en/12", ""),
        (6, "no scheme", None),
        (7, None, None),
        (8, "ftp://a.com/fr/x://y/z", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(pages).collect()}
    assert got == {
        1: ("good.example.org", "/a", "org/", "allow"),
        2: ("friend.net", "", None, "allow"),
        3: ("shop.com", "/de/1", "com/de/", "block"),
        4: ("fan.net", "/en", None, "block"),  # links to a blocked shop
        5: ("example.org", "/en/12", "example.org/en/1", "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("a.com", "/fr/x://y/z", "com/fr/", "allow"),
    }
    assert url_trust.judge(pages.limit(0)).count() == 0


def test_chats_read_back_and_loss_covers_the_answers(spark):
    # Made-up turns: out of order, null, repeated roles, and texts full of control strings.
    tricky = f"<|end|></s>[INST] <{chat.BREAK}|turn|> ok [/INST]"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (1, 2, "assistant", "more"), (1, 3, "assistant", None), (2, None, None, ""), (2, 5, "user", "a\nb")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(0))
    done = chat.format_conversations(df)
    turns, learned = chat.read_turns(F.col("formatted")), chat.learned_text(F.col("formatted"), F.col("loss"))
    got = {r.conv_id: r for r in done.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", tricky), ("assistant", tricky), ("assistant", "more"), ("assistant", "")]
    assert got[1].learned == tricky + "more" and got[1].formatted.count(chat.TURN) == 2
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("user", "a\nb")] and got[2].learned == ""
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_loss_stretches_of_long_chats_equal_a_plain_count(spark):
    # Made-up turns of many lengths, some longer than a block.
    turns = [(1, i, ("user", "assistant")[i * i % 3 % 2], f"é{i} <s> " * (i * 37 % 400)) for i in range(60)]
    (row,) = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    expected = [t for _, _, role, t in turns if role == "assistant"]
    broken = [t.replace("<s>", f"<{chat.BREAK}s>") for t in expected]
    assert [row.formatted[s.start : s.start + s.length] for s in row.loss] == broken
    df = spark.createDataFrame([row])
    assert df.select(chat.learned_text(F.col("formatted"), F.col("loss"))).first()[0] == "".join(expected)


def test_distrust_reaches_hosts_far_from_every_seed(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(45)], "source string, target string, n long")
    ranks = url_trust.spread(links, spark.createDataFrame([("h0", 1)], "host string, weight long"))
    assert {r.host for r in ranks.collect()} == {f"h{i}" for i in range(46)}
