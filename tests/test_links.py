"""Links between articles and their importance, against plain Python."""

from __future__ import annotations

import pytest

from quarry.operators import links
from quarry.plans import ranking
from quarry.sources.dumps import parse_article_lines
from quarry.sources.tables import read_table


def plain_scores(rows):
    """Every page's links by substring search, and scores by plain repetition."""
    pages = sorted({t for t, _ in rows if t})
    out = {p: {v for v in pages if v != p and any(t == p and f" {v} " in f" {x} " for t, x in rows if x)} for p in pages}
    score = dict.fromkeys(pages, 1 / max(len(pages), 1))
    for _ in range(250):
        idle = sum(score[p] for p in pages if not out[p])
        new = dict.fromkeys(pages, (0.15 + 0.85 * idle) / max(len(pages), 1))
        for p in pages:
            for v in out[p]:
                new[v] += 0.85 * score[p] / len(out[p])
        score = new
    return {p: (len(out[p]), sum(p in o for o in out.values()), score[p]) for p in pages}


def check(result, rows):
    got = {r.title: (r.n_links, r.n_linked_from, r.score) for r in result.collect()}
    want = plain_scores(rows)
    assert got.keys() == want.keys()
    for title, figures in want.items():
        assert got[title][:2] == figures[:2] and got[title][2] == pytest.approx(figures[2], rel=1e-8)


def test_titles_between_spaces_count(spark):
    rows = [("Red", "Red Fox and  Sea"), ("Red Fox", "the Red"), ("Red", "a Fox"), ("Sea", None), ("Fox", ""), ("", "Red"),
            (" Sea", "Sea, red\tFox"), ("Red", "a Fox"), ("Loop", "Red Fox Loop"), ("Fox", "Loop")]
    articles = spark.createDataFrame(rows, "title string, text string")
    check(links.page_scores(articles, links.page_links(articles)), rows)
    none = articles.where("title = ''")
    assert links.page_scores(none, links.page_links(none)).count() == 0


def test_job_scores_every_page_of_the_dump(spark, tiny):
    parsed = parse_article_lines(read_table(spark, tiny, "article_dump").select("line"))
    rows = [(r.title, r.text) for r in parsed.select("title", "text").collect() if r.title is not None]
    check(ranking.article_importance_job(spark, tiny), rows)


def test_titles_of_many_lengths_in_a_long_text(spark):
    """The work depends on the titles that may occur, not on every run of words as long as a title."""
    words = [f"w{i}" for i in range(20_000)]
    inside = [" ".join(words[9 * n:10 * n]) for n in range(1, 200)]
    rows = [("Long", " ".join(words)), *((t, None) for t in inside), ("w7 w9", None), ("absent w5", None)]
    found = links.page_links(spark.createDataFrame(rows, "title string, text string")).collect()
    assert sorted(tuple(r) for r in found) == sorted(("Long", t) for t in inside)
