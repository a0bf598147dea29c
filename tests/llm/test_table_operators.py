"""Mixing, address filters, archives and page languages on small rows."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

from pyspark.sql import functions as F

from ledgerwatch.llm import language, mixing, urls, warc


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, " ".join("w" * (1 + i % 37))) for i in range(800)] + [(900, "s1", None), (901, "s9", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, again = (sorted(mixing.mix_documents(docs).collect()) for _ in range(2))
    assert first == again and len(first) == len(rows)
    taken, target, size = {}, {}, {}
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source], size[r.source] = r.target, r.source_size
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 37 and target[s] <= 2 * size[s] for s in target)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_longest_rule_wins(spark):
    cases = [("http://A.Example.NET/en/1?x=/de/", "example.net/en/", "allow"), ("http://net/x", "net/", "block"),
             ("https://a.example.com/de/", "example.com/de/", "block"), ("https://notexample.com/de/", None, "allow"),
             ("ftp://x.org/fr/#y", "org/fr/", "allow"), ("x.net/", None, "allow"), (None, None, "allow"), ("", None, "allow")]
    pages = spark.createDataFrame([(i, url) for i, (url, _, _) in enumerate(cases)], "page_id long, url string")
    labelled = pages.limit(0).select("url", F.lit(True).alias("blocked"))
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, labelled).collect()}
    assert got == {i: case[1:] for i, case in enumerate(cases)}


def test_mined_combination_needs_all_tokens(spark):
    hosts = [("win.bets.org", True), ("win.news.org", False), ("top.bets.org", False)] * 30
    labelled = spark.createDataFrame([(f"http://{h}/p/{i}", bad) for i, (h, bad) in enumerate(hosts)], "url string, blocked boolean")
    pages = spark.createDataFrame([(1, "http://win.bets.org/q"), (2, "http://win.news.org/q"), (3, "http://top.bets.org/q")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_host_is_judged_alike_at_every_size(spark):
    bad = [(f"http://spam.bets.org/p/{i}", True) for i in range(urls.MIN_PAGES)]
    weak = [(f"http://rare.shop.org/p/{i}", True) for i in range(urls.MIN_PAGES - 1)]
    pages = spark.createDataFrame([(1, "http://spam.bets.org/q"), (2, "http://rare.shop.org/q"), (3, "http://h3.news.org/q")], "page_id long, url string")
    for others in (20, 6000):
        rest = [(f"http://h{i % 50}.news.org/p/{i}", False) for i in range(others)]
        labelled = spark.createDataFrame(bad + weak + rest, "url string, blocked boolean")
        assert {r.page_id: r.verdict for r in urls.judge_urls(pages, labelled).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_archives_return_every_payload(spark):
    payloads = [b"", None, b"short", b"short", b"x" * 100, b"x" * 100, b"x" * 100, b"a\r\n\r\nWARC/1.1\r\n" * 300, bytes(range(256)) * 40]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n" if i % 2 else None, p) for i, p in enumerate(payloads)],
                                  "record_id long, uri string, payload binary")
    plan = warc.plan_records(pages)
    files = warc.write_archives(warc.payload_chunks(pages, plan, 1000), warc.scratch_path(spark, "warc-test"), file_bytes=100)
    found = {}
    for r in sorted(warc.read_archives(spark, files, 700).collect(), key=lambda r: (r.record_id, r.chunk_no)):
        record = found.setdefault(r.record_id, [b"", r.record_type, r.refers_to, r.declared_digest])
        record[0] += bytes(r.chunk)
        if r.is_last and r.record_type == "response":
            assert r.digest_so_far == r.declared_digest and r.bytes_so_far == len(record[0])
    for i, payload in enumerate(payloads):
        revisit = i in (5, 6)
        assert found[i] == [b"" if revisit else payload or b"", "revisit" if revisit else "response", 4 if revisit else None,
                            hashlib.sha256(payload or b"").hexdigest()]


def test_language_from_text_and_markup(spark):
    english, german = "the house and the garden with this thing ", "der Hund und die Katze mit einem kleinen Haus "
    docs = spark.createDataFrame([("en", english * 5), ("de", german * 5), (None, "x")], "lang string, text string")
    pages = spark.createDataFrame(
        [(i, f"http://a{i % 2}.example.org/{i}", f"<html lang='{'de' if i % 2 else 'en'}'><script>the</script><p>{german if i % 2 else english}")
         for i in range(40)] + [(40, "http://a1.example.org/", "<html lang=de>"), (41, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in language.identify(pages, docs).collect()}
    assert all(got[i].lang == ("de" if i % 2 else "en") for i in range(40)) and got[40].lang == "de"
    assert len(got) == 42 and all(0 < r.probability <= 1 for r in got.values())


def test_mined_rules_are_the_shortest_ones(spark):
    # Made-up addresses as tokens: blocked pages share words of which none suffices alone.
    rng = random.Random(5)
    pages = [{f"t{k}" for k in range(7) if rng.random() < 0.5} for _ in range(160)]
    rows = [(sorted(p), {"t0", "t1"} <= p or {"t2", "t3", "t4"} <= p or rng.random() < 0.1) for p in pages]
    least, share = 5, 0.8
    expected = set()
    for size in range(1, 8):
        for combination in combinations([f"t{k}" for k in range(7)], size):
            hits = [blocked for tokens, blocked in rows if set(combination) <= set(tokens)]
            covered = any(set(rule) < set(combination) for rule in expected)
            if sum(hits) >= least and sum(hits) >= share * len(hits) and not covered:
                expected.add(combination)
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean"), least, share)
    assert {len(rule) for rule in expected} >= {2, 3} and {tuple(r.antecedent) for r in mined.collect()} == expected


def test_many_shared_words_are_not_combined_in_every_way(spark):
    words = [f"w{k:02}" for k in range(20)]
    rows = [(words, True)] * 5 + [([w, f"other{w}"], False) for w in words for _ in range(2)]
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, blocked boolean")).collect()
    assert len(mined) == 190 and all(len(r.antecedent) == 2 for r in mined)


def test_rows_with_one_id_are_mixed_as_one_document(spark):
    rows = [(1, "a", "one two three"), (1, "a", "four"), (1, "b", "five six"), (None, "b", "seven"), *((i, "a", "w " * 9) for i in range(2, 40))]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted((r.doc_id or 0, r.source, r.size) for r in mixed) == sorted((i or 0, s, len(t.split())) for i, s, t in rows)
    assert len({r.copies for r in mixed if (r.doc_id, r.source) == (1, "a")}) == 1
