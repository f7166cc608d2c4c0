"""Term-ranking jobs over a folder of tables (``articles``, ``article_dump``, ``vocabulary``).

Each function takes a session and the folder holding the tables and returns
the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import keyness, mentions
from quarry.plans import jobs
from quarry.sources.dumps import ingest_articles as ingest_article_dump
from quarry.sources.storage import run_folder
from quarry.sources.tables import read_table, read_vocabulary

DEFAULT_TERM = "Java"


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "articles").select("title", "text")


def filter_mentions(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Article rows mentioning ``term`` as a whole space-delimited token."""
    return mentions.filter_mentions(_articles(spark, root), term)


def term_article_count(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Number of article rows mentioning ``term``."""
    return mentions.term_article_count(_articles(spark, root), term)


def join_articles_terms(spark: SparkSession, root: str) -> DataFrame:
    """(term, pos, title) per article row and vocabulary term it mentions."""
    return mentions.join_articles_terms(_articles(spark, root), read_vocabulary(spark, root))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """Bag inverted index: (term, title, text) per mentioning article row."""
    return mentions.inverted_index(_articles(spark, root), read_vocabulary(spark, root))


def inverted_index_sql(spark: SparkSession, root: str) -> DataFrame:
    """Set inverted index built in SQL with the registered mention function."""
    return mentions.inverted_index_set(spark, _articles(spark, root), read_vocabulary(spark, root))


def sql_has_token(spark: SparkSession, root: str) -> DataFrame:
    """(title, term, has_token) for every article row and vocabulary term, via SQL."""
    return mentions.has_token_pairs(spark, _articles(spark, root), read_vocabulary(spark, root))


def rank_terms(spark: SparkSession, root: str) -> DataFrame:
    """All vocabulary terms ranked by mentioning articles, zeros included."""
    return mentions.rank_terms(spark, _articles(spark, root), read_vocabulary(spark, root))


def rank_terms_from_index(spark: SparkSession, root: str) -> DataFrame:
    """Ranking read off the bag inverted index."""
    return mentions.rank_terms_from_index(inverted_index(spark, root))


def rank_terms_fused(spark: SparkSession, root: str) -> DataFrame:
    """Ranking of mentioned terms computed straight from the articles."""
    return mentions.rank_terms_fused(_articles(spark, root), read_vocabulary(spark, root))


def index_titles_nested(spark: SparkSession, root: str) -> DataFrame:
    """(term, titles): sorted titles of mentioning article rows per term."""
    return mentions.index_titles_nested(_articles(spark, root), read_vocabulary(spark, root))


def title_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Sorted titles of mentioning article rows per term, in arrays of bounded size."""
    return mentions.title_chunks(_articles(spark, root), read_vocabulary(spark, root))


def rank_terms_from_set_index(spark: SparkSession, root: str) -> DataFrame:
    """Ranking by distinct mentioning articles, read off the set index."""
    return mentions.rank_terms_from_set_index(inverted_index_sql(spark, root))


def term_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Article counts of vocabulary term pairs mentioned together."""
    return mentions.term_cooccurrence(_articles(spark, root), read_vocabulary(spark, root))


def term_token_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences and mentioning articles per vocabulary term."""
    return mentions.term_token_frequency(spark, _articles(spark, root), read_vocabulary(spark, root))


def ingest_articles(spark: SparkSession, root: str) -> DataFrame:
    """Parse ``article_dump`` into articles; bad lines go to a quarantine table."""
    dump = read_table(spark, root, "article_dump").select("line")
    return ingest_article_dump(spark, dump, run_folder(spark, "ingest_articles")).rows


def rank_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse ``article_dump`` (quarantining bad lines) and rank every vocabulary term."""
    dump = read_table(spark, root, "article_dump").select("line")
    ranking, _ = jobs.rank_terms_job(spark, dump, read_vocabulary(spark, root),
                                     run_folder(spark, "rank_terms_job"))
    return ranking


def top_articles_per_term(spark: SparkSession, root: str) -> DataFrame:
    """The ten articles that mention each vocabulary term most often."""
    return mentions.top_articles_per_term(_articles(spark, root), read_vocabulary(spark, root))


def language_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse ``article_dump``, then find the words that set apart the articles on each term."""
    dump = read_table(spark, root, "article_dump").select("line")
    articles = ingest_article_dump(spark, dump, run_folder(spark, "language_keywords_job")).rows
    return keyness.term_keywords(articles, read_vocabulary(spark, root))


def refresh_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """Update ``articles`` from ``article_dump``, store the result, and compare both rankings."""
    dump = read_table(spark, root, "article_dump").select("line")
    return jobs.refresh_articles_job(spark, _articles(spark, root), dump, read_vocabulary(spark, root),
                                     run_folder(spark, "refresh_articles_job"))[0]


def article_importance_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse ``article_dump``, then score each article by the importance of those that name it."""
    dump = read_table(spark, root, "article_dump").select("line")
    return jobs.article_importance_job(spark, dump, run_folder(spark, "article_importance_job"))[0]
