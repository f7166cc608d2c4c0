"""Question-and-answer threads over typed postings.

A question is a post_type 1 post; its answers are the post_type 2 posts
whose parent_id equals its id. Rows with the same id are identical repeats
and count once; since repeats are whole-row copies, de-duplication is a
``distinct`` over the columns needed, which Spark runs as a hash aggregate
(a ``first`` per string column would force a sort-based aggregate).

Design for skew: one question may hold a large share of all answers.
Per-question results aggregate answers by parent_id before any join (Spark
combines inside each task first, so the hot question shrinks to one row per
task). Joins that need every answer get a shuffle of their own on both sides,
which lets adaptive execution split a hot question over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.chunks import CHUNK_ROWS, chunked
from quarry.sources.tables import Vocabulary

QUESTION = 1
ANSWER = 2


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """One row per id: the set of distinct rows (repeats of an id are identical rows)."""
    return postings.distinct()


def filter_questions(postings: DataFrame) -> DataFrame:
    """Question posts, one row per id, all columns unchanged."""
    return postings.where(F.col("post_type") == QUESTION).distinct()


def filter_answers(postings: DataFrame) -> DataFrame:
    """Answer posts that name a parent, one row per id, whether or not the parent exists."""
    return (postings.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull())
            .distinct())


def _questions(postings: DataFrame, *cols: str) -> DataFrame:
    # Hash-partitioned by id first, so the de-duplication needs no sort and
    # joins on the question id reuse this partitioning without another shuffle.
    return (postings.where(F.col("post_type") == QUESTION).select("id", *cols)
            .repartition("id").distinct())


def _answers(postings: DataFrame) -> DataFrame:
    return (postings.where((F.col("post_type") == ANSWER) & F.col("parent_id").isNotNull())
            .select("id", "parent_id", "score"))


def best_answer_by_parent(postings: DataFrame) -> DataFrame:
    """(parent_id, max_answer_score) for every parent id named by an answer.

    Repeats do not change a maximum, so no de-duplication is needed here.
    """
    return _answers(postings).groupBy("parent_id").agg(F.max("score").alias("max_answer_score"))


def join_question_answers(postings: DataFrame) -> DataFrame:
    """One row per question and answer pair; unanswered questions and orphans drop out."""
    q = (postings.where(F.col("post_type") == QUESTION)
         .select(F.col("id").alias("question_id"), "tag", F.col("score").alias("question_score")).distinct())
    a = _answers(postings).dropDuplicates(["id"]).select(
        F.col("id").alias("answer_id"), F.col("parent_id").alias("question_id"),
        F.col("score").alias("answer_score"))
    return q.join(a, "question_id").select("question_id", "answer_id", "tag", "question_score", "answer_score")


def group_threads(postings: DataFrame) -> DataFrame:
    """(question_id, tag, score, answers): each answered question with its answers sorted by id.

    The nested array of the largest thread must fit in one row; ``thread_chunks`` has
    no such limit.
    """
    answers = (_answers(postings).dropDuplicates(["id"])
               .groupBy("parent_id")
               .agg(F.array_sort(F.collect_list(F.struct("id", "score"))).alias("answers")))
    q = _questions(postings, "tag", "score")
    return q.join(answers, q["id"] == answers["parent_id"], "inner").select(
        F.col("id").alias("question_id"), "tag", "score", "answers")


def thread_chunks(postings: DataFrame, size: int = CHUNK_ROWS) -> DataFrame:
    """(question_id, chunk, tag, score, answers): as ``group_threads``, with at most ``size`` answers in a row.

    A question's rows in order of ``chunk`` hold all its answers by id.
    """
    chunks = chunked(_answers(postings).dropDuplicates(["id"]), "parent_id", ["id"], F.struct("id", "score"), size)
    q = _questions(postings, "tag", "score")
    return q.join(chunks, q["id"] == chunks["parent_id"]).select(
        F.col("id").alias("question_id"), "chunk", "tag", "score", F.col("values").alias("answers"))


def best_answer_score(postings: DataFrame) -> DataFrame:
    """(question_id, tag, score, high_score): best answer score floored at 0 per answered question."""
    best = best_answer_by_parent(postings)
    q = _questions(postings, "tag", "score")
    return q.join(best, q["id"] == best["parent_id"], "inner").select(
        F.col("id").alias("question_id"), "tag", "score",
        F.greatest(F.col("max_answer_score"), F.lit(0)).cast("bigint").alias("high_score"))


def unanswered_questions(postings: DataFrame) -> DataFrame:
    """(question_id, tag, score, accepted_id) of questions without any answer."""
    parents = _answers(postings).select(F.col("parent_id").alias("id")).distinct()
    return (_questions(postings, "tag", "score", "accepted_id")
            .join(parents, "id", "left_anti")
            .select(F.col("id").alias("question_id"), "tag", "score", "accepted_id"))


def orphan_answers(postings: DataFrame) -> DataFrame:
    """(answer_id, parent_id, score) of answers whose parent is no question id."""
    question_ids = postings.where(F.col("post_type") == QUESTION).select(F.col("id").alias("parent_id"))
    return (_answers(postings).dropDuplicates(["id"]).join(question_ids, "parent_id", "left_anti")
            .select(F.col("id").alias("answer_id"), "parent_id", "score"))


def thread_answer_stats(postings: DataFrame) -> DataFrame:
    """Per answered question: answer count, best raw score, accepted answer's score.

    ``accepted_score`` is the score of the answer whose id is the question's
    accepted_id, if that answer belongs to the question; ``accepted_is_best``
    tells whether it equals the best score (null without an accepted score).
    """
    answers = _answers(postings).dropDuplicates(["id"])
    stats = answers.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.max("score").alias("max_answer_score"))
    q = _questions(postings, "accepted_id")
    # Looked up by answer id alone (the answers are already partitioned by
    # it); an accepted answer of another question gives no score. Testing the
    # parent in the join itself would make it a second join key and force
    # both sides to be shuffled again.
    accepted = (q.where(F.col("accepted_id").isNotNull())
                .join(answers.select(F.col("id").alias("accepted_id"),
                                     F.col("parent_id").alias("accepted_parent"),
                                     F.col("score").alias("score_of_accepted")),
                      "accepted_id", "inner")
                .select(F.col("id").alias("question_id"),
                        F.when(F.col("accepted_parent") == F.col("id"),
                               F.col("score_of_accepted")).alias("accepted_score")))
    base = q.join(stats, q["id"] == stats["parent_id"], "inner").select(
        F.col("id").alias("question_id"), "n_answers", "max_answer_score")
    out = base.join(accepted, "question_id", "left")
    return out.select(
        "question_id", F.col("n_answers").cast("bigint"), "max_answer_score", "accepted_score",
        F.when(F.col("accepted_score").isNotNull(),
               F.col("accepted_score") == F.col("max_answer_score")).alias("accepted_is_best"))


def encode_tags(postings: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(question_id, tag, pos) for questions whose tag equals a vocabulary term exactly."""
    q = _questions(postings, "tag")
    return (q.select(F.col("id").alias("question_id"), "tag",
                     vocab.pos_of(F.col("tag")).alias("pos"))
            .where(F.col("pos").isNotNull()))


def tag_score_summary(postings: DataFrame, vocab: Vocabulary, spark=None) -> DataFrame:
    """Per vocabulary term: questions, answered questions, median floored best score.

    The median is exact: the middle value, or for an even count the two
    middle values summed, halved and truncated toward zero.
    """
    q = _questions(postings, "tag").select("id", vocab.pos_of(F.col("tag")).alias("pos")) \
        .where(F.col("pos").isNotNull())
    best = best_answer_by_parent(postings)
    # greatest() skips nulls, so unanswered questions must stay null explicitly.
    joined = q.join(best, q["id"] == best["parent_id"], "left").select(
        "pos", F.when(F.col("max_answer_score").isNotNull(),
                      F.greatest(F.col("max_answer_score"), F.lit(0))).alias("high"))
    per_pos = joined.groupBy("pos").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count("high").alias("n_answered"),
        F.median("high").alias("median_raw"))
    session = spark or postings.sparkSession
    # per_pos has at most one row per vocabulary position, so it is the
    # broadcast side of the outer join that keeps every term.
    return (vocab.frame(session).join(F.broadcast(per_pos), "pos", "left")
            .select("term",
                    F.coalesce("n_questions", F.lit(0)).cast("bigint").alias("n_questions"),
                    F.coalesce("n_answered", F.lit(0)).cast("bigint").alias("n_answered"),
                    F.col("median_raw").cast("bigint").alias("median_high_score")))


def post_vectors(postings: DataFrame, vocab: Vocabulary, spread: int = 50_000,
                 score: str = "high_score") -> DataFrame:
    """(id, x, y): answered questions with a vocabulary tag as points.

    x is the tag's position times ``spread``; y is the best answer score
    floored at 0 (``score='high_score'``) or the question's own score
    (``score='score'``).
    """
    if spread <= 0:
        raise ValueError("spread must be positive")
    if score not in ("high_score", "score"):
        raise ValueError("score must be 'high_score' or 'score'")
    scored = best_answer_score(postings)
    return (scored.select(F.col("question_id").alias("id"),
                          vocab.pos_of(F.col("tag")).alias("pos"), F.col(score).alias("y"))
            .where(F.col("pos").isNotNull())
            .select("id", (F.col("pos").cast("bigint") * F.lit(spread)).alias("x"),
                    F.col("y").cast("bigint")))


def tag_variants(postings: DataFrame, vocab: Vocabulary, spark=None) -> DataFrame:
    """Per vocabulary term: questions tagged with it exactly, and those that differ only in case or spaces.

    Exact matching (``encode_tags``) drops the variants ('java', ' Python');
    this report shows how many questions that costs per language.
    """
    q = _questions(postings, "tag").where(F.col("tag").isNotNull())
    folded = F.lower(F.trim(F.col("tag")))
    lowered: dict[str, int] = {}
    for pos, term in vocab.entries:
        lowered.setdefault(term.strip().lower(), pos)
    pairs = []
    for key, pos in lowered.items():
        pairs += [F.lit(key), F.lit(pos)]
    folded_pos = F.try_element_at(F.create_map(*pairs), folded) if pairs else F.lit(None).cast("int")
    per_pos = (q.select(vocab.pos_of(F.col("tag")).alias("exact_pos"), folded_pos.alias("pos"))
               .where(F.col("pos").isNotNull())
               .groupBy("pos")
               .agg(F.count_if(F.col("exact_pos") == F.col("pos")).alias("n_exact"),
                    F.count_if(F.col("exact_pos").isNull()).alias("n_variant")))
    session = spark or postings.sparkSession
    return (vocab.frame(session).join(F.broadcast(per_pos), "pos", "left")
            .select("term", F.coalesce("n_exact", F.lit(0)).cast("bigint").alias("n_exact"),
                    F.coalesce("n_variant", F.lit(0)).cast("bigint").alias("n_variant")))


def repeated_posting_ids(postings: DataFrame) -> DataFrame:
    """(id, post_type, copies) for ids stored more than once (copies of one post)."""
    return (postings.groupBy("id", "post_type").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("id", "post_type", F.col("copies").cast("bigint")))


def tagged_high_scores(postings: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(question_id, tag, pos, high_score): answered questions with a vocabulary tag, one row per id and tag."""
    best = best_answer_by_parent(postings)
    q = _questions(postings, "tag").select("id", "tag", vocab.pos_of(F.col("tag")).alias("pos")).where("pos IS NOT NULL")
    return q.join(best, q["id"] == best["parent_id"]).select(
        F.col("id").alias("question_id"), "tag", "pos",
        F.greatest(F.col("max_answer_score"), F.lit(0)).cast("bigint").alias("high_score"))


def first_answer_advantage(postings: DataFrame, vocab: Vocabulary) -> DataFrame:
    """(term, n_questions, n_first_best, expected_first_best) per vocabulary term, zeros included.

    Over questions with two answers or more: how often the first answer, the one with the
    lowest id, has the highest score, and how often a random one would. Answers are first
    grouped by question and score, so that a question with very many is small when its
    scores are compared.
    """
    by_score = (_answers(postings).distinct().groupBy("parent_id", "score")
                .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id")))
    per_question = by_score.groupBy("parent_id").agg(
        F.sum("n").alias("n_answers"), F.max(F.struct("score", "n")).alias("best"),
        F.min(F.struct("first_id", "score")).alias("first")).where("n_answers >= 2")
    q = _questions(postings, "tag").select("id", vocab.pos_of(F.col("tag")).alias("pos")).where("pos IS NOT NULL")
    per_pos = q.join(per_question, q["id"] == per_question["parent_id"]).groupBy("pos").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_if(F.expr("first.score = best.score")).alias("n_first_best"),
        F.sum(F.expr("best.n / n_answers")).alias("expected"))
    return vocab.frame(postings.sparkSession).join(F.broadcast(per_pos), "pos", "left").select(  # a row per term
        "term", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_questions", "n_first_best")],
        F.coalesce("expected", F.lit(0.0)).alias("expected_first_best"))
