"""Host rules against plain Python, on small odd tables."""

import re

import pytest

from lodgewise.llm import hosts

WORD = re.compile("[^\x20\x09-\x0d]+")


def _measures(text):
    """The measures by their definitions, word by word."""
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


TEXTS = [None, "", " \n\t", "a b c a b c a", "é x #$ | <b>\nline two\nline two\n\nline two ", "one\x1ctwo three\x0bfour\r\nfive",
         "la " * 60, " ".join(f"word{i}" for i in range(80)), "same same same same"]


def test_measures_equal_their_definitions():
    for text in TEXTS:
        assert hosts.measure_text((text or "").encode()) == _measures(text), text


def test_a_bad_host_loses_all_documents_and_a_small_one_gets_the_benefit_of_the_doubt(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "### " * 10 + " ".join(f"word{i}" for i in range(60))
    # made-up hosts: most have some bad documents, one hardly anything else
    rows = [(f"h{h}", good if i % 4 else bad) for h in range(30) for i in range(20)] + [("spam", bad)] * 40 + [("spam", good)] * 2
    rows += [("small", bad), (None, bad), (None, None), ("h1", ""), ("h1", "la " * 60)]
    # extra columns with the names that the operator itself uses
    table = spark.createDataFrame([(i, t, h, "x", 1.0) for i, (h, t) in enumerate(rows)],
                                  "doc_id long, text string, source string, host string, short_rate double").repartition(5)
    got = {r.doc_id: r for r in hosts.judge_documents(table).collect()}
    assert len(got) == len(rows)
    for i, (host, text) in enumerate(rows):
        n, *_, repeated = _measures(text)
        failed = n < 50 or 100 * repeated > 50 * n
        assert got[i].base_failed == failed
        assert got[i].kept == (not failed and host != "spam"), (host, got[i])
        assert (got[i].host_rate is None) == (host is None)


def test_prior_is_strong_where_hosts_are_alike_and_weak_where_they_differ():
    alike = hosts.beta_prior(1000, 10, 100_000, 100, 0.0)
    apart = hosts.beta_prior(1000, 10, 100_000, 500, 200.0)
    assert sum(alike) > 1e5 and alike[0] / sum(alike) == pytest.approx(0.1)
    assert sum(apart) < 1 and apart[0] == pytest.approx(apart[1])


def test_no_documents(spark):
    assert hosts.judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).isEmpty()
