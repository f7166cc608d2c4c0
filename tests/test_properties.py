"""Laws that hold over the stored tables: rankings agree, results ignore partitioning."""

from __future__ import annotations

from quarry.operators import clustering as cl
from quarry.operators import mentions, threads, words
from quarry.sources.tables import read_table, read_vocabulary


def test_rankings_agree(spark, tiny):
    arts = read_table(spark, tiny, "articles")
    vocab = read_vocabulary(spark, tiny)
    full = {r.term: r.n_articles for r in mentions.rank_terms(spark, arts, vocab).collect()}
    fused = {r.term: r.n_articles for r in mentions.rank_terms_fused(arts, vocab).collect()}
    index = {r.term: r.n_articles for r in
             mentions.rank_terms_from_index(mentions.inverted_index(arts, vocab)).collect()}
    assert fused == index == {t: n for t, n in full.items() if n > 0}
    distinct = {r.term: r.n_articles for r in
                mentions.rank_terms_from_set_index(mentions.inverted_index_set(spark, arts, vocab)).collect()}
    assert all(distinct[t] <= fused[t] for t in distinct) and set(distinct) == set(fused)


def test_results_ignore_partitioning(spark, tiny):
    lines = read_table(spark, tiny, "corpus_lines").select("value")
    one = {tuple(r) for r in words.word_count(lines.coalesce(1)).collect()}
    many = {tuple(r) for r in words.word_count(lines.repartition(7)).collect()}
    assert one == many
    vocab = read_vocabulary(spark, tiny)
    postings = read_table(spark, tiny, "postings")
    a = cl.centres_of(cl.seed_centres(threads.post_vectors(postings.coalesce(1), vocab), vocab))
    b = cl.centres_of(cl.seed_centres(threads.post_vectors(postings.repartition(5), vocab), vocab))
    assert a == b


def test_unanswered_and_scored_cover_questions(spark, tiny):
    postings = read_table(spark, tiny, "postings")
    questions = {r.id for r in threads.filter_questions(postings).collect()}
    scored = {r.question_id for r in threads.best_answer_score(postings).collect()}
    unanswered = {r.question_id for r in threads.unanswered_questions(postings).collect()}
    assert scored | unanswered == questions and not scored & unanswered


def test_orphans_and_pairs_partition_answers(spark, tiny):
    postings = read_table(spark, tiny, "postings")
    answers = {r.id for r in threads.filter_answers(postings).collect()}
    paired = {r.answer_id for r in threads.join_question_answers(postings).collect()}
    orphans = {r.answer_id for r in threads.orphan_answers(postings).collect()}
    assert paired | orphans == answers and not paired & orphans
    lengths = sum(len(r.answers) for r in threads.group_threads(postings).collect())
    assert lengths == len(paired)
